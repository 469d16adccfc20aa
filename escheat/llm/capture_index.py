"""Build a CDXJ index of web archives, sorted by URL key and timestamp, and derive per-URL capture histories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.llm.run_merge import merge_runs
from escheat.llm.warc import read_records
from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

# Capture groups: host, port, path and query. The scheme, user info, leading "www" and fragment are ignored.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?([^/?#:]*)([^/?#]*)([^?#]*)\??([^#]*)"
_INDEX_ENTRY_FIELDS = {
    "page_id": "long",
    "url": "string",
    "record_type": "string",
    "refers_to": "long",
    "payload_bytes": "long",
    "payload_digest": "string",
    "crawl": "int",
    "archive": "string",
    "offset": "long",
    "length": "long",
}


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form, such as ``org,example)/a?x=1&y=2``, which its spellings share. Null gives ``-``."""
    host, port, path, query = (
        F.regexp_extract(F.lower(url), _URL_PATTERN, group) for group in range(1, 5)
    )
    sorted_query = F.array_join(F.sort_array(F.split(query, "&")), "&")
    key = F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), ","),
        F.when(port.isin(":80", ":443"), "").otherwise(port),
        F.lit(")/"),
        F.regexp_replace(path, "^/|/$", ""),
        F.when(query == "", "").otherwise(F.concat(F.lit("?"), sorted_query)),
    )
    return F.coalesce(key, F.lit("-"))


def index_runs(records: DataFrame) -> DataFrame:
    """Return a CDXJ ``line`` (URL key, 14-digit timestamp, JSON) per record, sorted within partitions (no shuffle)."""
    timestamp = F.rpad(F.regexp_replace("date", r"\D", ""), 14, "0")
    key = F.replace(url_key(F.col("url")), F.lit(" "), F.lit("%20"))
    line = F.concat_ws(" ", key, timestamp, F.to_json(F.struct(*_INDEX_ENTRY_FIELDS)))
    return records.select(line.alias("line")).sortWithinPartitions("line")


def build_merged_index(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """Build a sorted index over the archives of one or more crawls, with columns ``line`` and ``position``.

    Range partitioning uses the whole line, so a heavily skewed host, or even a single URL, spans several tasks.
    An entry's ``crawl`` is the index of its folder in ``folders``, and its ``archive`` is a path within that folder.
    """
    crawl_dfs = (
        read_records(spark, folder).withColumn("crawl", F.lit(i))
        for i, folder in enumerate(folders)
    )
    return merge_runs(materialize(union_all(map(index_runs, crawl_dfs))))


def build_capture_histories(index: DataFrame) -> DataFrame:
    """Parse a merged index into columns and add a zero-based ``capture_number`` within each URL key.

    Captures with the same URL key and timestamp are ordered lexicographically by page id. Captures without a URL
    share the key ``-``.
    """
    fields = F.split("line", " ", 3)
    entry = F.from_json(
        fields[2],
        ", ".join(f"`{name}` {dtype}" for name, dtype in _INDEX_ENTRY_FIELDS.items()),
    )
    parsed = index.select(
        fields[0].alias("url_key"),
        fields[1].alias("timestamp"),
        "position",
        entry.alias("entry"),
    )
    entries = materialize(parsed)
    url_stats = entries.groupBy("url_key").agg(
        F.min("position").alias("first"), F.count("*").alias("captures")
    )
    joined = skew_join(entries, url_stats.filter("captures > 1"), ["url_key"], "left")
    return joined.selectExpr(
        "url_key",
        "timestamp",
        "position",
        "coalesce(position - first, 0) AS capture_number",
        "entry.*",
    )
