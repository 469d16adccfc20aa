"""Test the generic operators against brute force, with thresholds low enough to exercise their large-data paths."""

import random
import statistics

import pytest

from escheat.operators.assignment import greedy_assignment
from escheat.operators.components import connected_components
from escheat.operators.joins import absent_from
from escheat.operators.ranking import exact_median, with_rank
from escheat.operators.spelling import trigram_similarity_join, substring_join
from escheat.plans.match_review import one_to_one_matches
from escheat.session import temporary_settings
from tests.compare import assert_same_rows, group_rows, least_reachable, fetch_sql_rows


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs still span multiple partitions."""
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def reference_greedy_assignment(pairs, sort_key, left_key, right_key):
    matched_nodes, accepted = set(), []
    for pair in sorted(
        pairs,
        key=lambda pair: [(value is None, value or 0) for value in sort_key(pair)],
    ):
        nodes = {("left", left_key(pair)), ("right", right_key(pair))}
        if not nodes & matched_nodes:
            matched_nodes |= nodes
            accepted.append(pair)
    return accepted


def test_connected_components_on_chain_star_and_small_groups(spark, many_tasks):
    rng = random.Random(1)
    chain = rng.sample(range(1000), 1000)
    edges = [*zip(chain, chain[1:]), *((1500, leaf) for leaf in range(1000, 1500))]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(150)
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "one long, other long"), chunk_edges=40
    ).collect()
    expected_roots = least_reachable({node for edge in edges for node in edge}, edges)
    components = group_rows(actual, lambda row: row.root).values()
    assert_same_rows(
        [
            (row.node, min(component).node)
            for component in components
            for row in component
        ],
        expected_roots.items(),
    )


def test_greedy_assignment_matches_sequential_reference(spark):
    rng = random.Random(2)
    blocks = [
        ("large", 8, 60, 3),
        *((f"small {n}", 3, 7, 1 + n % 2) for n in range(300)),
    ]
    costs = {
        (
            block,
            rng.randrange(size),
            rng.choice([None, *range(size - 1)]),
        ): rng.randrange(n_costs)
        for block, size, n_pairs, n_costs in blocks
        for _ in range(n_pairs)
    }
    pairs = [(*key, cost) for key, cost in costs.items()]
    pairs_df = spark.createDataFrame(pairs, "block string, l int, r int, gap int")
    actual_df = greedy_assignment(pairs_df, ["block", "l"], ["block", "r"], "gap")
    assert_same_rows(
        actual_df.collect(),
        reference_greedy_assignment(
            pairs, lambda p: (p[3], p[1], p[2]), lambda p: p[:2], lambda p: p[::2]
        ),
    )


def check_assignment_and_get_component_sizes(spark, monkeypatch, pairs):
    """Check the assignment of (left, right, cost) pairs and return the component sizes of each sequential pass."""
    sizes_by_pass = []

    def connected_components_spy(edges):
        roots = connected_components(edges)
        sizes_by_pass.append(
            [
                row[1]
                for row in edges.join(roots, edges.one == roots.node)
                .groupBy("root")
                .count()
                .collect()
            ]
        )
        return roots

    monkeypatch.setattr(
        "escheat.operators.assignment.connected_components", connected_components_spy
    )
    actual_df = greedy_assignment(
        spark.createDataFrame(pairs, "l int, r int, gap int"), ["l"], ["r"], "gap"
    )
    assert_same_rows(
        actual_df.collect(),
        reference_greedy_assignment(
            pairs, lambda p: (p[2], *p[:2]), lambda p: p[0], lambda p: p[1]
        ),
    )
    return sizes_by_pass


def test_blank_name_does_not_merge_all_components(spark, monkeypatch):
    def make_competing_pairs(n):
        """Pair three persons with the same three records. The last group has a fourth record for the blank name."""
        records = range(4 if n == 1999 else 3)
        return [
            (4 * n + person, 4 * n + record, person + record)
            for person in range(3)
            for record in records
        ]

    pairs = [pair for n in range(2000) for pair in make_competing_pairs(n)]
    pairs += [(-1, record, 20) for record in {pair[1] for pair in pairs}]
    sizes_by_pass = check_assignment_and_get_component_sizes(spark, monkeypatch, pairs)
    assert len(sizes_by_pass) == 2 and all(
        len(sizes) > 1900 and max(sizes) < 100 for sizes in sizes_by_pass
    )


def test_assignment_runs_another_pass_when_top_candidates_are_taken(spark, monkeypatch):
    pairs = [(left, right, left + right) for left in range(90) for right in range(90)]
    assert len(check_assignment_and_get_component_sizes(spark, monkeypatch, pairs)) == 3


def test_large_tied_block_is_assigned_without_sequential_pass(spark, monkeypatch):
    monkeypatch.delattr("escheat.operators.assignment._walked")
    pairs_df = spark.range(1_000_000).selectExpr(
        "id div 1000 AS l", "id % 1000 AS r", "7 AS gap"
    )
    assert_same_rows(
        greedy_assignment(pairs_df, ["l"], ["r"], "gap").collect(),
        [(n, n, 7) for n in range(1000)],
    )


def test_one_to_one_matches(spark, tables):
    ranked_rows = fetch_sql_rows(
        tables,
        """SELECT *, row_number() OVER (ORDER BY gap, surname, given_names, nom_norm, prenom_norm, death_date)
           FROM (SELECT DISTINCT birth_date, surname, given_names, nom_norm, prenom_norm, death_date,
                        abs(len(surname) - len(nom_norm)) + abs(len(given_names) - len(prenom_norm)) AS gap
                 FROM pair)""",
    )
    pairs = [tuple(row.values()) for row in ranked_rows]
    expected = reference_greedy_assignment(
        pairs, lambda p: p[-1:], lambda p: p[:3], lambda p: (p[0], *p[3:6])
    )
    assert len(expected) < len(pairs)
    assert_same_rows(
        one_to_one_matches(spark, tables).collect(), [pair[:-1] for pair in expected]
    )


def test_rank_across_range_partitions(spark, many_tasks):
    values = random.Random(3).choices([None, *range(60)], k=300)
    ranked_df = with_rank(
        spark.createDataFrame([(value,) for value in values], "v int"), "v", "rank"
    )
    sorted_values = sorted(values, key=lambda value: (value is None, value))
    assert_same_rows(
        ranked_df.collect(),
        [(value, sorted_values.index(value) + 1) for value in values],
    )


def test_median_across_range_partitions(spark, many_tasks):
    rng = random.Random(4)
    rows = [
        (rng.choice([None, 0, 0, 0, *range(9)]), rng.randrange(50)) for _ in range(200)
    ]
    counts_df = (
        spark.createDataFrame([*rows, (0, None), (99, None)], "g int, v long")
        .groupBy("g", "v")
        .count()
    )
    expected = [
        (g, float(statistics.median(v for _, v in group)))
        for g, group in group_rows(rows, lambda r: r[0]).items()
    ]
    assert_same_rows(exact_median(counts_df, "v", ["g"]).collect(), expected)


def test_absent_from_uses_null_safe_equality(spark):
    batch_df = spark.createDataFrame(
        [("a", None), (None, "a"), (None, "a"), (None, None)], "x string, y string"
    )
    existing_df = spark.createDataFrame(
        [("a", None), ("a", None), (None, None)], batch_df.schema
    )
    assert absent_from(batch_df, existing_df, ["x", "y"]).collect() == [
        (None, "a"),
        (None, "a"),
    ]


def vocabulary(seed):
    """Generate synthetic words of 1 to 130 characters. Each seed misspells the same base words differently."""
    base_rng = random.Random(0)
    typo_rng = random.Random(seed)
    words = set()
    for length in [*range(1, 12)] * 12 + [*range(12, 130, 2)]:
        word = base_rng.choices("ABCDEÉ𝒜 \n", k=length)
        for _ in range(typo_rng.randint(0, 1 + length // 12)):
            pos = typo_rng.randint(0, len(word))
            word[pos : pos + typo_rng.randint(0, 1)] = typo_rng.choices(
                "AB", k=typo_rng.randint(0, 2)
            )
        words.add("".join(word) or "A")
    return sorted(words)


@pytest.mark.parametrize("threshold", [0.3, 0.6, 1.0])
def test_trigram_similarity_join_finds_every_pair(spark, threshold):
    def jaccard_similarity(*words):
        trigrams_a, trigrams_b = (
            {f" {word} "[i : i + 3] for i in range(len(word))} for word in words
        )
        return len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)

    left, right = vocabulary(1), vocabulary(2)
    expected = [
        (a, b, score)
        for a in left
        for b in right
        if (score := jaccard_similarity(a, b)) >= threshold
    ]
    input_dfs = spark.createDataFrame(zip(left), ["a"]), spark.createDataFrame(
        zip(right), ["b"]
    )
    assert expected
    assert_same_rows(trigram_similarity_join(*input_dfs, threshold).collect(), expected)


@pytest.mark.parametrize("max_broadcast_bytes", [0, 10**6])
def test_substring_join_finds_each_pair_once(spark, max_broadcast_bytes):
    texts = vocabulary(1)
    needles = sorted(
        {
            *vocabulary(2),
            *(text[3:40] for text in texts if len(text) > 3),
            *(f"Z{text}" for text in texts),
        }
    )
    needles_df = spark.createDataFrame(zip(needles), ["n"])
    texts_df = spark.createDataFrame(zip(texts), ["t"])
    actual_df = substring_join(needles_df, "n", texts_df, "t", max_broadcast_bytes)
    assert_same_rows(
        actual_df.select("n", "t").collect(),
        [(n, t) for n in needles for t in texts if n in t],
    )
