"""Tests common to all document operators: extra columns pass through, and empty input produces empty output."""

import pytest
from pyspark.sql import functions as F

from escheat.llm.alignment import align_tokens, score_links
from escheat.llm.decontamination import decontaminate, find_contamination
from escheat.llm.discriminant import SHRINKAGE_GRID, Discriminant
from escheat.llm.frames import stratified_sample
from escheat.llm.language import identify_languages
from escheat.llm.mixing import mix_sources
from escheat.llm.quality import evaluate_quality, add_text_statistics
from escheat.llm.quality_classifier import add_style_features, score_quality
from escheat.llm.secret_model import train_randomness_model
from escheat.llm.secret_scan import find_secrets, redact_secrets
from escheat.llm.sharding import Topology, assign_shards
from escheat.llm.simhash import simhash, add_component_ids
from tests.compare import assert_same_rows
from tests.llm.corpus import make_edge_case_documents, table
from tests.llm.test_alignment import files

# Column names the operators use internally, plus names that are tricky to resolve in Spark (dots, case-only differences).
CONFLICTING_COLUMNS = """
    _given0 _given1 _key_hash bucket count draw first found leader lines member middle pattern root scope scopes symbols
    copy digest home row scan stretches verdict windows words a.b TWICE twice
""".split()


def benchmark(docs):
    return docs.sparkSession.sql("SELECT 1 AS item_id, 'found nowhere' AS text")


def make_stub_randomness_model(docs):
    return train_randomness_model(
        docs.sparkSession.sql("SELECT '' AS sample, true AS is_random")
    )


def searched(docs):
    """Run decontamination and the contamination search, preserving `text` under an alias since the search drops it."""
    cleaned_df = decontaminate(docs, benchmark(docs), "spans").withColumnRenamed(
        "text", "original"
    )
    result_df = find_contamination(
        cleaned_df.select("*", F.col("original").alias("text")), benchmark(docs)
    )
    return result_df.withColumnRenamed("original", "text")


OPERATORS = {
    "quality": lambda docs: score_quality(
        add_style_features(docs), Discriminant((), 0.5, SHRINKAGE_GRID[0])
    ),
    "n_best": lambda docs: score_links(align_tokens(docs, *files())),
    "language": lambda docs: identify_languages(docs, {"aa": b" kaki mimu "}),
    "shard": lambda docs: assign_shards(docs, Topology.uniform(1, 2, 2)),
    "secrets": lambda docs: redact_secrets(
        find_secrets(docs, make_stub_randomness_model(docs))
    ),
    "kept": lambda docs: evaluate_quality(add_text_statistics(docs)),
    "component_id": lambda docs: add_component_ids(
        docs.select("*", simhash(F.col("text")).alias("fingerprint"))
    ),
    "n_hit": searched,
    "taken": lambda docs: mix_sources(
        docs.selectExpr("*", "array(source) sources", "length(text) size"), {"s0": 900}
    ),
}


@pytest.mark.parametrize("added", OPERATORS)
def test_preserves_extra_columns_and_overwrites_existing_output_column(odd, added):
    extra_columns = [
        F.create_map(F.lit("name"), F.lit(name)).alias(name)
        for name in CONFLICTING_COLUMNS
    ]
    result_df = OPERATORS[added](
        odd.select("*", *extra_columns, F.lit("stale").alias(added.upper()))
    )
    n_columns = len(odd.columns) + len(CONFLICTING_COLUMNS)
    assert (
        result_df.columns[:n_columns] == [*odd.columns, *CONFLICTING_COLUMNS]
        and added.upper() not in result_df.columns
    )
    rows = result_df.collect()
    assert_same_rows(
        [row[:n_columns] for row in rows],
        [
            (*row, *({"name": name} for name in CONFLICTING_COLUMNS))
            for row in make_edge_case_documents()
        ],
    )
    assert "stale" not in [row[added] for row in rows]


@pytest.mark.parametrize("added", OPERATORS)
def test_empty_input_returns_no_rows(spark, added):
    assert OPERATORS[added](table(spark, [])).select(added).collect() == []


def test_stratified_sample_caps_each_stratum_and_deduplicates(spark):
    df = spark.range(30_000).selectExpr(
        "if(id < 5, 'rare', 'common') AS kind", "least(id, 20004) AS value"
    )
    sample_df = stratified_sample(df, "kind", 200, seed=1)
    strata = {
        row.kind: (row["count"], row.weight)
        for row in sample_df.groupBy("kind", "weight").count().collect()
    }
    assert strata["rare"] == (5, 1.0)
    assert 190 <= strata["common"][0] <= 200 and strata["common"][0] * strata["common"][
        1
    ] == pytest.approx(20_000)
    assert_same_rows(
        stratified_sample(df.repartition(3), "kind", 200, seed=1).collect(),
        sample_df.collect(),
    )
