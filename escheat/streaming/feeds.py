"""Helpers for reading a feed as a stream and processing all available data.

Rows may arrive months late or more than once, and late data must not be dropped, so the streams use no
watermark. Each micro-batch is processed with batch joins, which let Spark split skewed keys, and is merged
idempotently into stored tables. The checkpoint is therefore only an optimization: with a new one,
the feed is reprocessed without losing or duplicating rows.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.files import Folder
from escheat.schemas import Table
from escheat.scratch import materialize, working_tables
from escheat.session import SHUFFLE_PARTITIONS, shuffle_partitions, temporary_settings
from escheat.sources.binding import bind_source
from escheat.sources.catalog import CATALOG, Data, Sources, scan
from escheat.sources.store import StoredTable

# Split a backlog into BATCHES micro-batches, or more if they would exceed MAX_FILES_PER_BATCH.
BATCHES, MAX_FILES_PER_BATCH = 3, 1000
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _find_parquet_folder(
    spark: SparkSession, sources: Sources, table: Table
) -> str | None:
    """Return the feed's location if it is a flat or partitioned Parquet folder, otherwise None."""
    location = sources.locate(spark, table)
    if (
        not isinstance(location, str)
        or location.startswith(CATALOG)
        or location.rstrip("/").endswith(".csv")
    ):
        return None
    return (
        location
        if Folder(spark, location).exists()
        and not StoredTable(spark, location).exists()
        else None
    )


def open_feed(spark: SparkSession, data: Data, table: Table, out_dir: str) -> DataFrame:
    """Return a feed as a streaming DataFrame with its declared schema.

    A Parquet folder is streamed in place, so subsequent runs read only new files.
    Any other source is snapshotted to files in ``out_dir``, with a new snapshot whenever its data has changed.
    """
    sources = Sources.of(data)
    if stream_path := _find_parquet_folder(spark, sources, table):
        parquet_df = spark.read.parquet(stream_path)
        schema = parquet_df.schema
        mapping = sources.mappings.get(table.name)
        n_files = len(parquet_df.inputFiles())
    else:
        source_df = scan(spark, data, table)
        n_rows, checksum = source_df.agg(
            F.count("*"), F.sum(F.hash(*source_df.columns))
        ).first()
        snapshot_root = f"{out_dir}/feeds/{table.name}"
        snapshot_dir = f"{snapshot_root}/{n_rows}-rows-{checksum}"
        stream_path = f"{snapshot_root}/*"
        if not Folder(spark, snapshot_dir).holds("_SUCCESS"):
            source_df.write.mode("append").option(
                "maxRecordsPerFile", math.ceil(n_rows / BATCHES)
            ).parquet(snapshot_dir)
        schema = table.schema
        mapping = None
        n_files = Folder(spark, snapshot_dir).count("*.parquet")
    files_per_batch = min(math.ceil(n_files / BATCHES), MAX_FILES_PER_BATCH)
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_path)
    )
    return bind_source(stream, table, mapping)


def process_available_batches(
    stream: DataFrame,
    out_dir: str,
    batch_fn: Callable[[DataFrame], None],
    output_mode: str = "append",
) -> None:
    """Process all data that has arrived since the checkpoint in ``out_dir``, then stop.

    ``batch_fn`` is called with each micro-batch. It must be idempotent, because rows may be replayed.
    Its temporary tables are scoped to that micro-batch, so a large backlog doesn't fill the shared folder.
    """
    spark = stream.sparkSession

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch so it is computed once and the planner knows whether it is small enough to broadcast.
        with working_tables(spark):
            batch_fn(materialize(batch_df, spark))

    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(availableNow=True)
    )
    defaults = {
        **_STATE_STORE_DEFAULTS,
        SHUFFLE_PARTITIONS: str(shuffle_partitions(spark)),
    }
    missing_settings = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    with temporary_settings(spark, missing_settings):
        query = writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
