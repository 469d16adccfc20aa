import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from escheat.llm import decontamination
from escheat.llm.decontamination import decontaminate, find_contamination
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import make_edge_case_documents, generate_text, table

ITEMS_SCHEMA = "item_id long, text string"
QUESTION = "Which of the ten words in this made-up question is the longest?"


@pytest.mark.parametrize(("window_words", "max_bytes"), [(10, 1 << 20), (4, 64)])
def test_contamination_matches_reference_at_any_hash_set_load(
    spark, window_words, max_bytes
):
    rng = random.Random(window_words)

    def make_random_text(n_words):
        return "".join(
            rng.choice(["a", "B", "é"]) + rng.choice([" ", ", ", "_", "\n"])
            for _ in range(n_words)
        )

    items = [(n, make_random_text(rng.randrange(5, 16))) for n in range(14)]
    items += [
        items[0],
        (100, items[1][1]),
        (None, "ONE"),
        (30, None),
        (31, "?!"),
        (32, "É"),
        (33, generate_text("long", 80_000)[-90:]),
    ]
    docs = table(
        spark,
        make_edge_case_documents()
        + [(n, make_random_text(n), None, None) for n in range(0, 400, 4)],
    )
    docs = docs.withColumn("original", F.col("text"))
    actual = find_contamination(
        docs, table(spark, items, ITEMS_SCHEMA), window_words, max_bytes
    ).collect()
    for row in actual:
        assert (row.n_words, row.n_hit, row.item_ids) == plain.measure_contamination(
            row.original, items, window_words
        )
    assert len(actual) == docs.count() and sum(row.n_hit > 0 for row in actual) > 10


def test_hash_collision_is_not_a_match(spark):
    # These two words have the same CRC-32.
    docs = table(spark, [("plumless",), ("buckeroo",)], "word string").withColumn(
        "text", F.col("word")
    )
    result_df = find_contamination(docs, table(spark, [(1, "buckeroo")], ITEMS_SCHEMA))
    assert_same_rows(
        result_df.select("word", "n_hit").collect(), [("plumless", 0), ("buckeroo", 1)]
    )


def test_removes_only_contaminated_documents_or_spans(spark):
    contaminated = (
        50,
        f"𝒜 before: {QUESTION.upper()} between {QUESTION} after",
        None,
        None,
    )
    docs = table(spark, [*make_edge_case_documents(), contaminated])
    benchmark = table(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    assert_same_rows(
        decontaminate(docs, benchmark).collect(), make_edge_case_documents()
    )
    cleaned = (50, "𝒜 before: [removed]? between [removed]? after", None, None)
    assert_same_rows(
        decontaminate(docs, benchmark, "spans").collect(),
        [*make_edge_case_documents(), cleaned],
    )


def test_empty_benchmark_removes_nothing(spark, odd):
    assert_same_rows(
        decontaminate(odd, table(spark, [], ITEMS_SCHEMA)).collect(),
        make_edge_case_documents(),
    )


def test_oversized_benchmark_scans_corpus_once_without_copying_it(spark, monkeypatch):
    items = [(n, generate_text(f"item {n}", 34)) for n in range(600)]
    rows = [
        (n, f"{generate_text(n, 900)} {items[n][1] if n % 20 == 0 else ''}")
        for n in range(400)
    ]
    assert sum(len(text) for _, text in items) > 10 * 8192
    rows_read = spark.sparkContext.accumulator(0)
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda value: broadcast_values.append(value) or original_broadcast(value),
    )

    @F.arrow_udf("string")
    def count_reads(texts: pa.Array) -> pa.Array:
        rows_read.add(len(texts))
        return texts

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_files = set(checkpoint_dir.rglob("*.parquet"))
    docs = table(spark, rows, "doc_id long, text string").withColumn(
        "text", count_reads("text")
    )
    actual = sorted(
        find_contamination(docs, table(spark, items, ITEMS_SCHEMA), 30, 8192).collect()
    )
    assert rows_read.value == len(rows) and [
        slots.nbytes for _, slots in broadcast_values
    ] == [8192]
    bytes_written = sum(
        path.stat().st_size
        for path in set(checkpoint_dir.rglob("*.parquet")) - existing_files
    )
    assert bytes_written < sum(len(text) for _, text in rows) / 2
    assert [row[1:4] for row in actual[:41:10]] == [
        plain.measure_contamination(text, items, 30) for _, text in rows[:41:10]
    ]
    assert [row.item_ids for row in actual] == [
        [str(n)] * (n % 20 == 0) for n, _ in rows
    ]


def test_small_match_set_is_removed_without_shuffle_or_second_search(
    spark, odd, capsys
):
    decontaminate(odd, table(spark, [(1, QUESTION)], ITEMS_SCHEMA)).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning" not in plan and "EvalPython" not in plan


@pytest.mark.parametrize(
    ("remove", "left"), [("documents", []), ("spans", [(1, "See: [removed]?")])]
)
def test_prompt_shared_by_all_items_does_not_cause_join_fanout(
    spark, monkeypatch, remove, left
):
    joined_dfs = []
    original_join = decontamination.skew_join
    monkeypatch.setattr(
        decontamination,
        "skew_join",
        lambda *args: joined_dfs.append(original_join(*args)) or joined_dfs[-1],
    )
    benchmark = table(spark, [(n, f"{QUESTION} {n}") for n in range(500)], ITEMS_SCHEMA)
    docs = table(
        spark, [(1, f"See: {QUESTION}"), (2, "clean")], "doc_id long, text string"
    )
    assert_same_rows(
        decontaminate(docs, benchmark, remove).collect(), [*left, (2, "clean")]
    )
    # The question has 13 words, which yields four windows.
    assert max(df.count() for df in joined_dfs) == 4
