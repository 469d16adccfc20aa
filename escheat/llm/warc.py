"""Write web pages to ``.warc.gz`` archives with payload deduplication, and read them back.

Tasks stream their own files through PyArrow, so the folder must be on a file system that both Spark and PyArrow can
access: a shared mount, HDFS, S3, Google Cloud Storage or Azure. Every task attempt uses new file names, and Spark
commits the names from successful attempts to the ``_archives`` manifest table. Readers use that manifest, so a file
orphaned by a lost executor is never read. A folder without a manifest is treated as a third-party crawl, whose
records can also be listed and indexed.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from escheat.files import Folder, open_task_filesystem
from escheat.llm.texts import as_bytes, as_valid_text
from escheat.llm.warc_records import decode_record, encode_record, iter_gzip_members
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

ARCHIVE_BYTES = 1 << 30
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20
_ARCHIVE_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "n_bytes": pa.int64()}
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_PAYLOAD_SCHEMA = pa.schema({"payload_record": pa.string(), "payload": pa.binary()})


def _write_archive_files(
    records: Iterator[bytes], folder: fs.FileSystem, archive_bytes: int
) -> Iterator[dict]:
    for first_record in records:
        manifest_entry = {
            "archive": f"{uuid.uuid4().hex}.warc.gz",
            "n_records": 0,
            "n_bytes": 0,
        }
        with folder.open_output_stream(
            manifest_entry["archive"], compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                manifest_entry["n_bytes"] += stream.write(record)
                manifest_entry["n_records"] += 1
                if manifest_entry["n_bytes"] >= archive_bytes:
                    break
        yield manifest_entry


def _add_original_captures(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``capture`` and ``payload``, plus the ``original`` capture if the payload is a duplicate."""
    epoch_seconds = F.coalesce(F.unix_seconds("captured_at"), F.lit(0))
    utc_timestamp = F.timestamp_add(
        "SECOND", epoch_seconds, F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    capture = F.struct(
        F.isnull("page_id").alias("unnumbered"),
        F.col("page_id").cast("long").alias("page_id"),
        F.date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
        as_valid_text(F.col("url")).alias("url"),
    )
    captures_df = pages.select(
        capture.alias("capture"), as_bytes(F.col("html")).alias("payload")
    )
    # Deduplicate payloads by SHA-256, because SHA-1 collisions can be crafted.
    captures_df = captures_df.withColumn("content", F.sha2("payload", 256))
    grouped_by_hash = captures_df.where(
        F.length("payload") >= min_revisit_bytes
    ).groupBy("content")
    duplicates_df = grouped_by_hash.agg(
        F.min("capture").alias("first"), F.count("*").alias("copies")
    ).where("copies > 1")
    joined_df = skew_join(captures_df, materialize(duplicates_df), ["content"], "left")
    return joined_df.selectExpr(
        "capture", "payload", "IF(capture != first, first, NULL) AS original"
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record for each row of ``pages`` (``page_id``, ``url``, ``captured_at``, ``html``) to a new folder.

    Among pages that share a payload of at least ``min_revisit_bytes``, the first by id, time and URL is written as a
    response and the rest as revisits. Rows that duplicate the response in all four columns are also responses.
    Null ids sort last, null html is treated as empty and a null time as the Unix epoch. Characters not allowed in a
    URI are percent-encoded, and an empty URL reads back as null. Other columns are ignored. A file rolls over once it
    reaches ``archive_bytes``, so a page is never split across files. Empty input produces no archive files.
    """
    # Create the manifest folder first, so files from a failed write are never mistaken for a third-party crawl.
    Folder(pages.sparkSession, f"{folder}/_archives").create()
    uri = Folder(pages.sparkSession, folder).uri()

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            encode_record(**page) for batch in batches for page in batch.to_pylist()
        )
        for manifest_entry in _write_archive_files(
            records, open_task_filesystem(uri), archive_bytes
        ):
            yield pa.RecordBatch.from_pylist([manifest_entry], _ARCHIVE_SCHEMA)

    manifest_df = _add_original_captures(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_ARCHIVE_SCHEMA)
    )
    manifest_df.write.parquet(f"{folder}/_archives/list")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's committed files from its manifest: ``archive`` (file name), ``n_records`` and ``n_bytes``."""
    return spark.read.schema(from_arrow_schema(_ARCHIVE_SCHEMA)).parquet(
        f"{folder}/_archives/list"
    )


def _list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the relative path of each ``archive`` under a folder, without opening any file."""
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    depth = len(
        [segment for segment in Folder(spark, folder).uri().split("/") if segment]
    )
    return files_df.select(
        F.regexp_replace("path", f"^(?:[^/]+/+){{{depth}}}", "").alias("archive")
    )


def _read_archives(archives: DataFrame, folder: str, schema: pa.Schema) -> DataFrame:
    uri = Folder(archives.sparkSession, folder).uri()

    def read_file(filesystem: fs.FileSystem, archive: str) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        with filesystem.open_input_stream(
            archive, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for offset, length, record in iter_gzip_members(stream):
                if capture := decode_record(record):
                    rows.append(
                        capture
                        | {"archive": archive, "offset": offset, "length": length}
                    )
                    buffered_bytes += len(record)
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch["archive"].to_pylist():
                yield from read_file(open_task_filesystem(uri), archive)

    paths_df = archives.select("archive")
    return paths_df.repartitionByRange(max(1, paths_df.count()), "archive").mapInArrow(
        read_partition, from_arrow_schema(schema)
    )


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one metadata row per capture, verifying each payload against its digest. A corrupt file fails the read.

    A third-party crawl may use WARC 1.0 or 1.1, with one gzip member per record, in any subfolders. Records other
    than responses and revisits are skipped, and its page ids are null.

    Returns:
        ``page_id``, ``url``, ``date``, ``record_type``, ``refers_to`` (the original page of a revisit), the full
        payload's ``payload_bytes`` and ``payload_digest``, and the record's ``archive``, ``offset`` and ``length``.
    """
    list_fn = (
        list_archives if Folder(spark, folder).holds("_archives") else _list_archives
    )
    return _read_archives(list_fn(spark, folder), folder, _RECORD_SCHEMA)


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pages written by ``write_archives``, resolving each revisit's ``html`` from its original response."""
    records_df = materialize(
        _read_archives(
            list_archives(spark, folder),
            folder,
            pa.unify_schemas([_RECORD_SCHEMA, _PAYLOAD_SCHEMA]),
        )
    )
    responses_df = records_df.where("record_type = 'response'")
    revisits_df = records_df.where("record_type = 'revisit'").drop("payload")
    referenced_df = skew_join(
        responses_df,
        revisits_df.select("payload_record").distinct(),
        ["payload_record"],
        "semi",
    )
    resolved_df = skew_join(
        revisits_df,
        referenced_df.select("payload_record", "payload").distinct(),
        ["payload_record"],
        "left",
    )
    return responses_df.unionByName(resolved_df).selectExpr(
        "page_id", "url", "timestamp(date) AS captured_at", "string(payload) AS html"
    )
