from pyspark.sql import functions as F

from escheat.llm import queries
from escheat.llm.queries import read_table, read_repartitioned_documents
from tests.compare import assert_same_rows


def test_repartitioning_preserves_all_rows(spark, corpus):
    assert_same_rows(
        read_repartitioned_documents(spark, corpus).collect(),
        read_table(spark, corpus, "documents").collect(),
    )


def test_small_table_is_repartitioned_evenly(spark, sample):
    partition_sizes = [
        n
        for _, n in read_repartitioned_documents(spark, sample)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        len(partition_sizes) >= min(2, spark.sparkContext.defaultParallelism)
        and max(partition_sizes) - min(partition_sizes) <= 1
    )


def test_skips_shuffle_when_table_has_a_split_per_core(
    spark, sample, monkeypatch, capsys
):
    monkeypatch.setattr(queries, "_SPLIT_BYTES", 1024)
    read_repartitioned_documents(spark, sample).explain()
    assert "Exchange" not in capsys.readouterr().out
