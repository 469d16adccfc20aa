"""Test that name agreement counts are exact and that partition size is independent of input size."""

from collections import Counter

from pyspark.sql import functions as F

from escheat.operators import scoring

SKEWED_BIRTH_DATE_EXPR = (
    "date_from_unix_date(int(if(id % 2 = 0, 0, id % 499))) AS birth_date"
)


def test_counts_are_exact_when_birth_date_spans_partitions(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 100)
    df = spark.range(700).selectExpr(
        "string(id % 7)", "(id % 5) || ' ' || (id % 3)", SKEWED_BIRTH_DATE_EXPR
    )
    people = [
        (birth_date, surname, *given_names.split())
        for surname, given_names, birth_date in df.collect()
    ]
    expected = Counter(
        tuple(a == b for a, b in zip(left[1:], right[1:]))
        for left in people
        for right in people
        if left[0] == right[0]
    )
    input_dfs = df.toDF("surname", "given_names", "birth_date"), df.toDF(
        "nom_norm", "prenom_norm", "birth_date"
    )
    assert scoring.count_agreements(*input_dfs) == expected


def test_skewed_birth_date_does_not_create_oversized_partition(spark, monkeypatch):
    monkeypatch.setattr(scoring, "ROWS_PER_TASK", 500)
    df = spark.range(20_000).selectExpr(
        SKEWED_BIRTH_DATE_EXPR,
        *(f"string(id) AS {name}" for name in scoring.AGREEMENTS),
    )
    counts_df = (
        scoring._repartition_by_birth_date(df)
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 2500
