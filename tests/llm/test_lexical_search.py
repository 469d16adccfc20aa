import math
import random
import re
from collections import Counter, defaultdict
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escheat.files import Folder
from escheat.llm.ball_tree import (
    FANOUT,
    BallTree,
    TopKHeap,
    encode_entry_keys,
    compute_tree_order,
)
from escheat.llm.lexical_search import build_index, load_index, save_index, search_index
from escheat.llm.queries import benchmark_search, read_table
from escheat.scratch import working_tables
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import SYLLABLES, make_edge_case_documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"


def brute_force_search(docs, items, top_k=10):
    """Score every document and return the top-k results for each item."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
            (text or "").translate(plain.ASCII_LOWERCASE_TABLE),
        )

    doc_term_freqs = [
        (doc_id, Counter(tokenize(text))) for doc_id, text, *_ in docs if tokenize(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def compute_score(term_freqs, query):
        length_norm = 100 - 90 + 90 * term_freqs.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                1_000_000_000
                * term_freqs[term]
                // (1000 * term_freqs[term] + 8 * length_norm)
            )
            for term in query & term_freqs.keys()
        )

    results = []
    for item_id, query in query_terms.items():
        scored = sorted(
            (-compute_score(term_freqs, query), doc_id is None, doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:top_k]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scored, 1)
            if neg_score
        ]
    return results


def build_ball_tree(matrix):
    coordinates, row_indices = np.nonzero(matrix.T)
    return BallTree(
        encode_entry_keys(coordinates, row_indices),
        matrix[row_indices, coordinates],
        len(matrix),
    )


@settings(deadline=None)
@given(
    st.integers(1, 600),
    st.integers(1, 12),
    st.sampled_from([2, 7, 10**6]),
    st.floats(0, 1),
    st.integers(0, 999),
)
def test_scores_never_exceed_node_upper_bound(
    n_vectors, n_dims, value_limit, density, seed
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, value_limit, (n_vectors, n_dims)) * (
        rng.random((n_vectors, n_dims)) <= density
    )
    tree = build_ball_tree(matrix)
    weights = rng.integers(0, 25_000, n_dims)
    for height in range(1, len(tree.radii) + 2):
        nodes = range(math.ceil(n_vectors / FANOUT**height))
        bounds = np.concatenate(
            [tree.children(np.arange(n_dims), weights, height, node) for node in nodes]
        )
        max_scores = np.maximum.reduceat(
            matrix @ weights, range(0, n_vectors, FANOUT ** (height - 1))
        )
        assert (
            (bounds == max_scores).all()
            if height == 1
            else (bounds >= max_scores).all()
        )


def test_radius_is_distance_to_farthest_vector():
    rng = np.random.default_rng(2)
    matrix = rng.integers(1, 10**6, (203, 9)) * (rng.random((203, 9)) < 0.3)
    for height, radii in enumerate(build_ball_tree(matrix).radii, 1):
        balls = np.split(matrix, range(FANOUT**height, len(matrix), FANOUT**height))
        positive_residuals = [
            np.maximum(ball - ball.sum(0) // len(ball), 0) for ball in balls
        ]
        slack = radii[0] - [
            np.linalg.norm(residuals, axis=1).max() for residuals in positive_residuals
        ]
        assert 0 <= slack.min() and slack.max() < 4
        assert radii[1].tolist() == [
            residuals.max() for residuals in positive_residuals
        ]


@settings(deadline=None)
@given(
    st.integers(1, 900),
    st.sampled_from([0, 1, 9, 3000]),
    st.sampled_from([2, 10**6]),
    st.integers(0, 999),
)
def test_tree_search_returns_exact_top_k_with_tie_breaking(
    n_vectors, n_dims, value_limit, seed
):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, value_limit, (n_vectors, n_dims + 1)) * (
        rng.random((n_vectors, n_dims + 1)) < 0.1
    )
    weights = rng.integers(0, 4, n_dims)
    tie_breakers = rng.permutation(n_vectors).tolist()
    top_k = TopKHeap(10)
    build_ball_tree(matrix).search(np.arange(n_dims), weights, tie_breakers, top_k)
    scored = zip((matrix[:, :n_dims] @ weights).tolist(), tie_breakers)
    assert sorted(top_k.heap) == sorted(result for result in scored if result[0])[-10:]


def test_tree_search_prunes_most_nodes_for_clustered_vectors():
    rng = np.random.default_rng(1)
    topic_mask = rng.integers(8, size=4000)[:, None] == np.arange(48) // 6
    matrix = rng.integers(1, 10**6, topic_mask.shape) * (
        rng.random(topic_mask.shape) < np.where(topic_mask, 0.8, 0.05)
    )
    matrix = matrix[
        compute_tree_order(*np.nonzero(matrix), matrix[matrix > 0], len(matrix))
    ]
    coordinates = np.arange(6)
    weights = np.full(6, 1000)
    top_k = TopKHeap(10)
    n_scored = build_ball_tree(matrix).search(
        coordinates, weights, range(len(matrix)), top_k
    )
    assert [score for score, _ in sorted(top_k.heap)] == sorted(
        matrix[:, :6] @ weights
    )[-10:]
    assert n_scored < 1.5 * topic_mask[:, 0].sum()


@pytest.mark.parametrize(
    ("tree_terms", "block_bytes", "top"), [(10**6, 10**6, 10), (900, 2_500, 3)]
)
def test_search_matches_brute_force_for_any_tree_and_block_size(
    spark, tree_terms, block_bytes, top
):
    rng = random.Random(1)
    docs = [
        (
            100 + n,
            generate_text(n, rng.randrange(60), rng.choice([*SYLLABLES])),
            None,
            None,
        )
        for n in range(700)
    ]
    duplicates = [
        (doc_id, "Tied_ONE, tied", None, None)
        for doc_id in [None, -(2**63), 2**63 - 1, *range(2000, 2400)]
    ]
    docs = (
        rng.sample(docs + duplicates, len(docs) + len(duplicates))
        + make_edge_case_documents()
        + [(None, "one two", None, None)]
    )
    items = [
        (n, generate_text(f"item {n}", 1 + n, rng.choice([*SYLLABLES])))
        for n in range(14)
    ]
    items += [
        items[3],
        (4, "two"),
        (None, "TIED tied"),
        (30, None),
        (31, "?!"),
        (32, "ÉÉ ünï"),
        (33, "nowhere"),
    ]
    items += [(34, "two")]
    conflicting_columns = ["*", "1 AS score", "2 AS rank", "3 AS query", "4 AS `a.b`"]
    index = build_index(table(spark, docs).selectExpr(*conflicting_columns), tree_terms)
    result_df = search_index(
        index,
        table(spark, items, ITEMS_SCHEMA).selectExpr(*conflicting_columns),
        top,
        block_bytes,
    )
    assert_same_rows(result_df.collect(), brute_force_search(docs, items, top))


@pytest.mark.parametrize(
    ("docs", "items"), [([], [(1, "one")]), ([(1, "one", None, None)], [])]
)
def test_empty_corpus_or_queries_return_no_rows(spark, docs, items):
    assert (
        search_index(
            build_index(table(spark, docs)), table(spark, items, ITEMS_SCHEMA)
        ).collect()
        == []
    )


def test_saved_index_survives_working_table_cleanup_and_interrupted_save(
    spark, tmp_path, monkeypatch
):
    docs = [(n, generate_text(n, 30), None, None) for n in range(40)]
    items = [(1, generate_text(7, 12))]
    with pytest.raises(FileNotFoundError):
        load_index(spark, tmp_path)
    with working_tables(spark):
        empty_index = build_index(table(spark, []))
        save_index(empty_index, tmp_path)
        save_index(build_index(table(spark, docs)), tmp_path)
        monkeypatch.setattr(Folder, "create_text", Mock(side_effect=InterruptedError))
        with pytest.raises(InterruptedError):
            save_index(empty_index, tmp_path)
    result_df = search_index(
        load_index(spark, tmp_path), table(spark, items, ITEMS_SCHEMA)
    )
    assert_same_rows(result_df.collect(), brute_force_search(docs, items))


def test_benchmark_search_query_matches_brute_force(spark, corpus):
    result_df = benchmark_search(spark, corpus)
    assert result_df.dtypes == [
        ("item_id", "bigint"),
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    docs, items = (
        read_table(spark, corpus, name).collect() for name in ("documents", "benchmark")
    )
    assert_same_rows(result_df.collect(), brute_force_search(docs, items))
