import random

import pytest
from pyspark.sql import functions as F

from escheat.llm.gray_index import gray_rank, find_spanning_links
from escheat.llm.simhash import drop_near_duplicates, simhash, add_component_ids
from escheat.scratch import materialize
from tests.compare import assert_same_rows, least_reachable
from tests.llm import plain
from tests.llm.corpus import make_edge_case_documents, generate_text, table

UINT64_MODULUS = 2**64


def to_signed(value):
    return value - UINT64_MODULUS * (value >= UINT64_MODULUS // 2)


@pytest.mark.parametrize("shingle_words", [1, 3])
def test_fingerprints_match_reference(odd, shingle_words):
    for text, actual in odd.select(
        "text", simhash(F.col("text"), shingle_words)
    ).collect():
        assert actual % UINT64_MODULUS == plain.fingerprint(text, shingle_words)


def test_gray_rank_sorts_in_gray_code_order(spark):
    ranks = [
        *range(40),
        *(2**63 + offset for offset in range(-3, 3)),
        UINT64_MODULUS - 1,
    ]
    codes = [to_signed(rank ^ rank >> 1) for rank in ranks]
    sorted_df = table(
        spark, [(code,) for code in reversed(codes)], "code long"
    ).orderBy(gray_rank(F.col("code")))
    assert [row.code for row in sorted_df.collect()] == codes


@pytest.mark.parametrize(
    ("max_distance", "page_size", "fanout"),
    [(3, 16, 4), (3, 4096, 32), (0, 50, 8), (6, 64, 32)],
)
def test_index_components_match_all_pairs_comparison(
    spark, many_tasks, max_distance, page_size, fanout
):
    rng = random.Random(max_distance)

    def flip_random_bits(value, n_bits, bit_width=64):
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    fingerprints = [
        0,
        UINT64_MODULUS - 1,
        2**63,
        *(rng.getrandbits(64) for _ in range(300)),
    ]
    for _ in range(600):
        fingerprints.append(
            flip_random_bits(
                rng.choice(fingerprints),
                rng.randint(max(1, max_distance - 1), max_distance + 1),
            )
        )
    fingerprints = {
        *fingerprints,
        *(flip_random_bits(fingerprints[5], 6, bit_width=22) for _ in range(450)),
    }

    fingerprints_df = materialize(
        table(
            spark, [(to_signed(value),) for value in fingerprints], "fingerprint long"
        )
    )
    links = [
        (src % UINT64_MODULUS, dst % UINT64_MODULUS)
        for src, dst in find_spanning_links(
            fingerprints_df, max_distance, page_size, fanout
        ).collect()
    ]
    assert least_reachable(fingerprints, links) == plain.fingerprint_components(
        fingerprints, max_distance
    )


def test_dense_cluster_is_connected_with_few_links(spark):
    links = find_spanning_links(spark.range(4096).toDF("fingerprint"), 3).collect()
    assert len(links) < 4 * 4096
    assert set(least_reachable(range(4096), links).values()) == {0}


def test_components_are_transitive_and_use_min_doc_id(spark):
    rows = [
        (9, 0b0, 2),
        (4, 0b111, 2),
        (2, 0b111111, 2),
        (7, None, 2),
        (7, None, 2),
        (None, 0b1, 2),
    ]
    rows += [
        (1, 0b1111 << 20, 1),
        (None, -1, None),
        *((100 + n, 0xFF << 40, 100) for n in range(2000)),
    ]
    input_df = table(spark, rows, "doc_id long, fingerprint long, leader long")
    assert_same_rows(
        add_component_ids(input_df).collect(), [(*row, row[2]) for row in rows]
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    original = generate_text("original", 3000)
    near_duplicates = [
        (41, original.upper(), None, None),
        (40, original + " more", None, None),
        (None, original, None, None),
    ]
    deduplicated_rows = drop_near_duplicates(
        table(spark, make_edge_case_documents() + near_duplicates)
    ).collect()
    blank_duplicates = [
        row
        for row in make_edge_case_documents()
        if not plain.words(row[1]) and row[0] != 20
    ]
    assert_same_rows(
        deduplicated_rows,
        {*make_edge_case_documents(), near_duplicates[1]} - {*blank_duplicates},
    )
