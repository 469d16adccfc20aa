"""Check that WARC archives round-trip and that the merged index matches a reference sort."""

import gzip
import hashlib
import random
from datetime import UTC, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from escheat.llm.capture_index import (
    build_capture_histories,
    build_merged_index,
    url_key,
)
from escheat.llm.run_merge import loser_tree_merge, merge_runs
from escheat.llm.warc import list_archives, read_pages, read_records, write_archives
from escheat.llm.warc_records import decode_record, payload_digest
from tests.compare import assert_same_rows
from tests.llm.corpus import generate_text, table

PAGES_SCHEMA = "page_id long, url string, captured_at timestamp, html string"
MAY = datetime(2025, 5, 1, 12, tzinfo=UTC)
JUNE = datetime(2025, 6, 1, tzinfo=UTC)
# Synthetic pages, including one whose payload looks like a WARC record.
EDGE_CASE_PAGES = [
    (5, "http://example.org/a", MAY, "<p>é𝒜</p>"),
    (3, "http://example.org/b", JUNE, "<p>é𝒜</p>"),
    (None, "http://example.org/c", MAY, "<p>é𝒜</p>"),
    (7, None, MAY, None),
    (8, "http://example.org/d", None, ""),
    (
        9,
        "http://example.org/e",
        MAY,
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (
        9,
        "http://example.org/e",
        MAY,
        "x\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (0, "http://example.org/é f\r\nWARC-Type: revisit", MAY, generate_text(1, 200_000)),
]


@pytest.fixture(scope="module")
def archived(spark, tmp_path_factory):
    crawl_dir = tmp_path_factory.mktemp("a crawl")
    pages_df = table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA, 2).selectExpr(
        "*", "1 AS payload", "2 AS capture", "3 AS content"
    )
    write_archives(pages_df, str(crawl_dir), archive_bytes=600)
    return crawl_dir


def test_pages_round_trip(spark, archived):
    actual_df = read_pages(spark, str(archived)).selectExpr(
        "page_id", "url", "unix_seconds(captured_at)", "html"
    )
    encoded_urls = {0: "http://example.org/%C3%A9%20f%0D%0AWARC-Type:%20revisit"}
    expected = [
        (
            page_id,
            encoded_urls.get(page_id, url),
            int(captured_at.timestamp()) if captured_at else 0,
            html or "",
        )
        for page_id, url, captured_at, html in EDGE_CASE_PAGES
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_min_page_id_per_payload_is_written_as_response(spark, archived):
    records_df = read_records(spark, str(archived)).filter("NOT page_id <=> 0")
    assert_same_rows(
        records_df.select(
            "page_id", "record_type", "refers_to", "payload_bytes"
        ).collect(),
        [(3, "response", None, 13), (5, "revisit", 3, 13), (None, "revisit", 3, 13)]
        + [
            (7, "response", None, 0),
            (8, "revisit", 7, 0),
            (9, "response", None, 40),
            (9, "response", None, 40),
        ],
    )
    assert (
        records_df.filter("page_id = 8").first().payload_digest
        == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    )


def test_records_are_readable_by_offset_with_standard_gzip(spark, archived):
    assert list_archives(spark, str(archived)).count() > 2
    for row in read_records(spark, str(archived)).collect():
        record = gzip.decompress(
            (archived / row.archive).read_bytes()[row.offset : row.offset + row.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        table(spark, EDGE_CASE_PAGES[:5], PAGES_SCHEMA),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    assert (
        read_records(spark, str(tmp_path)).filter("record_type = 'revisit'").count()
        == 2
    )


def test_ignores_orphaned_task_files_and_detects_corruption(spark, tmp_path):
    write_archives(table(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA), str(tmp_path))
    [archive] = tmp_path.glob("*.warc.gz")
    (tmp_path / "abandoned.warc.gz").write_bytes(archive.read_bytes()[:-9])
    assert read_records(spark, str(tmp_path)).count() == 1
    # Intentionally corrupt the payload so the digest check fails.
    archive.write_bytes(
        gzip.compress(gzip.decompress(archive.read_bytes()).replace(b"<p>", b"<q>"))
    )
    with pytest.raises(PySparkException, match="digest"):
        read_records(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_archives(table(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert (
        build_capture_histories(build_merged_index(spark, [str(tmp_path)])).collect()
        == []
    )


def test_merges_crawls_into_chronological_capture_histories(spark, tmp_path):
    crawls = {
        "june": [
            (1, "https://WWW.Example.org:443/a/?y=2&x=1#top", JUNE, "new"),
            (2, "http://a.net", JUNE, "b"),
        ],
        "may": [(3, "http://example.org/a?x=1&y=2", MAY, "old"), (4, None, MAY, "c")],
    }
    for name, pages in crawls.items():
        write_archives(table(spark, pages, PAGES_SCHEMA), str(tmp_path / name))
    histories_df = build_capture_histories(
        build_merged_index(spark, [str(tmp_path / name) for name in crawls])
    )
    assert histories_df.orderBy("position").select(
        "url_key", "timestamp", "capture_number", "page_id"
    ).collect() == [
        ("-", "20250501120000", 0, 4),
        ("net,a)/", "20250601000000", 0, 2),
        ("org,example)/a?x=1&y=2", "20250501120000", 0, 3),
        ("org,example)/a?x=1&y=2", "20250601000000", 1, 1),
    ]


def make_third_party_record(kind, block=b"", version="1.0", **fields):
    """Build a synthetic WARC record as a third-party crawler might write it."""
    default_fields = {
        "Type": kind,
        "Record_ID": "<urn:x>",
        "Date": "2025-04-01T00:00:00Z",
        "Target_URI": "http://example.org/a",
    }
    content_type = fields.pop("content_type", "application/http;msgtype=response")
    field_lines = [
        f"WARC-{name.replace('_', '-')}: {value}"
        for name, value in (default_fields | fields).items()
    ]
    header_lines = [
        f"WARC/{version}",
        *field_lines,
        f"Content-Type: {content_type}",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(header_lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


OK = b"HTTP/1.1 200 OK\r\n\r\n"
BODY_DIGEST = payload_digest(b"body")


@pytest.mark.parametrize(
    "record, payload_bytes",
    [
        (make_third_party_record("response", OK + b"body"), 4),
        (
            make_third_party_record(
                "response",
                OK + b"body",
                Payload_Digest=f"sha1:{hashlib.sha1(b'body').hexdigest()}",
            ),
            4,
        ),
        (
            make_third_party_record(
                "response",
                OK + b"body",
                Payload_Digest=f"sha256:{hashlib.sha256(b'body').hexdigest()}",
            ),
            4,
        ),
        (make_third_party_record("response", b"body", content_type="text/dns"), 4),
        (
            make_third_party_record(
                "revisit", Payload_Digest=f"SHA1:{BODY_DIGEST.lower()}"
            ),
            None,
        ),
        (
            make_third_party_record(
                "response",
                b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n4\r\nbody\r\n0\r\n\r\n",
                Payload_Digest=f"sha1:{BODY_DIGEST}",
            ),
            14,
        ),
    ],
    ids=[
        "no digest",
        "hex digest",
        "other algorithm",
        "not http",
        "bare revisit",
        "chunked",
    ],
)
def test_normalizes_third_party_digests(record, payload_bytes):
    capture = decode_record(record)
    assert (capture["payload_digest"], capture["payload_bytes"]) == (
        BODY_DIGEST,
        payload_bytes,
    )


def test_merges_third_party_crawl_with_native_crawl(spark, tmp_path):
    native_dir = tmp_path / "own"
    third_party_dir = tmp_path / "their crawl"
    write_archives(
        table(spark, [(1, "http://example.org/a", MAY, "new")], PAGES_SCHEMA),
        str(native_dir),
    )
    revisit_fields = {
        "Date": "2025-07-01T00:00:00.123456Z",
        "Payload_Digest": f"sha1:{BODY_DIGEST}",
    }
    records_by_file = {
        "segment 1/é.warc.gz": [
            make_third_party_record("warcinfo", b"software: made up"),
            make_third_party_record("request", b"GET /a HTTP/1.1\r\n\r\n"),
            make_third_party_record(
                "response", OK + b"body", Target_URI="<http://www.example.org/a>"
            ),
            make_third_party_record(
                "response", OK, Target_URI="http://example.org/b c"
            ),
        ],
        "later.warc.gz": [
            make_third_party_record("revisit", version="1.1", **revisit_fields)
        ],
        "notes.warc.gz": [make_third_party_record("metadata")],
    }
    (third_party_dir / "segment 1").mkdir(parents=True)
    (third_party_dir / "crawl.log").write_text("not an archive")
    for name, records in records_by_file.items():
        (third_party_dir / name).write_bytes(b"".join(map(gzip.compress, records)))

    entries = (
        build_capture_histories(
            build_merged_index(spark, [str(native_dir), str(third_party_dir)])
        )
        .orderBy("position")
        .collect()
    )
    assert [
        (
            entry.url_key,
            entry.timestamp,
            entry.capture_number,
            entry.record_type,
            entry.page_id,
        )
        for entry in entries
    ] == [
        ("org,example)/a", "20250401000000", 0, "response", None),
        ("org,example)/a", "20250501120000", 1, "response", 1),
        ("org,example)/a", "20250701000000", 2, "revisit", None),
        ("org,example)/b%20c", "20250401000000", 0, "response", None),
    ]
    for entry in entries:
        compressed_record = (
            [native_dir, third_party_dir][entry.crawl] / entry.archive
        ).read_bytes()[entry.offset : entry.offset + entry.length]
        assert (
            decode_record(gzip.decompress(compressed_record))["payload_digest"]
            == entry.payload_digest
        )


def test_reading_output_of_failed_write_raises(spark, tmp_path):
    failing_df = table(spark, EDGE_CASE_PAGES[:1], PAGES_SCHEMA).withColumn(
        "html", F.raise_error(F.col("url")).cast("string")
    )
    with pytest.raises(PySparkException):
        write_archives(failing_df, str(tmp_path))
    (tmp_path / "abandoned.warc.gz").write_bytes(
        gzip.compress(make_third_party_record("response", OK))
    )
    with pytest.raises(PySparkException, match="_archives"):
        read_records(spark, str(tmp_path))


def test_url_key_handles_arbitrary_strings(spark):
    expected_keys = {
        "": ")/",
        "no url": "no url)/",
        "http://u:p@b.a.org:8080//x": "org,a,b:8080)//x",
        "?b&a": ")/?a&b",
    }
    urls_df = table(spark, [(url,) for url in expected_keys], "url string")
    assert dict(urls_df.select("url", url_key(F.col("url"))).collect()) == expected_keys


@given(st.lists(st.lists(st.integers(0, 20))))
def test_loser_tree_merge_matches_sort(runs):
    assert list(loser_tree_merge([iter(sorted(run)) for run in runs])) == sorted(
        sum(runs, [])
    )


@pytest.mark.parametrize("block_lines", [1, 4])
def test_distributed_merge_matches_sort(spark, block_lines):
    rng = random.Random(1)
    keys = ["hot"] * 20 + ["", "é", "𝒜", "￿", *map(str, range(36))]
    lines = [
        line
        for _ in range(25)
        for line in sorted(rng.choices(keys, k=rng.randrange(80)))
    ]
    merged_df = merge_runs(
        table(spark, [(line,) for line in [*lines, None]], "line string"),
        150,
        block_lines,
    )
    assert merged_df.collect() == [
        (line, position) for position, line in enumerate(sorted(lines))
    ]


def test_merge_distributes_hot_url_across_partitions(spark):
    lines = [(f"org,example)/ {second:014d}",) for second in range(3000)]
    partition_counts = (
        merge_runs(table(spark, lines, "line string"), 500)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    assert max(row["count"] for row in partition_counts) < 1000
