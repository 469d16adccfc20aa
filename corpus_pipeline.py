"""Pipeline from raw documents to sharded training data: filter, deduplicate, decontaminate, mix and shard.

Each stage reads the previous stage's output and accepts texts of any length. Every stage except the last returns
exactly its input columns, regardless of their names. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py TABLES OUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.llm.decontamination import decontaminate
from escheat.llm.frames import PassthroughColumns
from escheat.llm.mixing import mix_sources, explode_copies
from escheat.llm.quality import drop_low_quality_documents
from escheat.llm.queries import (
    EIGHT_SHARDS,
    MIX_EPOCHS,
    mix_targets,
    read_table,
    read_repartitioned_documents,
)
from escheat.llm.sharding import assign_shards
from escheat.llm.simhash import drop_near_duplicates
from escheat.llm.texts import words
from escheat.scratch import materialize_step
from escheat.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short, repetitive or outliers for their language and source.

    A null language or source is treated as a regular value. Duplicate rows count once in the baseline statistics
    and are kept or dropped together.
    """
    return drop_low_quality_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping a single row with the lowest id from each group of near-duplicates.

    Null ids sort last, and a row hash breaks ties on id. Null texts and texts with no words form one group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item. Null and empty texts are kept.

    Only the text is compared, so duplicate rows are kept or dropped together and ids may be null or non-unique.
    """
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target source mix, returning one row per sampled copy with its original id.

    A null source is treated as a regular value, and texts with no words are dropped. Rows with a null or non-unique
    id are separate documents. Duplicate rows are all counted, and are sampled or dropped together.
    """
    passthrough = PassthroughColumns(docs)
    sized_df = passthrough.rows.withColumns(
        {
            "size": F.size(words(passthrough["text"])),
            "sources": F.array(passthrough["source"]),
        }
    )
    return passthrough.restore(
        explode_copies(mix_sources(sized_df, mix_targets, MIX_EPOCHS))
    )


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Copies of a document go to the same shard, in widely spaced slots.

    Rows with the same id count as copies, and a null id is treated as a regular value. The text is not used.
    """
    return assign_shards(docs, EIGHT_SHARDS, shuffle_by="doc_id")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", mix_to_weights),
    ("sharding", place_on_shards),
]


def _run_stages(n_stages: int, spark: SparkSession, sf_dir: str) -> DataFrame:
    if not n_stages:
        return read_repartitioned_documents(spark, sf_dir)
    _, stage = STAGES[n_stages - 1]
    return materialize_step(
        spark, lambda: stage(spark, _run_stages(n_stages - 1, spark, sf_dir), sf_dir)
    )


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory.

    Once a stage is written, its intermediate tables and the previous stage's output are deleted.
    """
    return _run_stages(len(STAGES), spark, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into sharded training data."
    )
    parser.add_argument(
        "tables", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder, which gets one subfolder per shard")
    options = parser.parse_args()
    run(build_session(), options.tables).write.partitionBy("shard").parquet(options.out)


if __name__ == "__main__":
    main()
