"""Test parallel reads of CSV files with multiline fields. All files, including malformed ones, are synthetic."""

import csv
import random

import pytest
from pyspark.sql import functions as F

from escheat import Sources, schemas
from escheat.session import temporary_settings
from escheat.sources.catalog import scan, fingerprint_sources
from escheat.sources.csv_files import open_csv
from escheat.sources.csv_records import split_records

CSV_FRAGMENTS = [
    '"',
    '""',
    ";",
    "\n",
    "\n\n",
    "\r\n",
    "\r",
    " ",
    "\\",
    "#",
    "é𝒜",
    "007",
    '";"',
    "\n1;looks;whole\n",
]


@pytest.fixture(autouse=True)
def small_splits(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.maxPartitionNum": "8",
    }
    with temporary_settings(spark, settings):
        yield


def test_records_round_trip_across_split_boundaries(spark, tmp_path):
    rng = random.Random(5)

    def random_field():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(5)))
        )

    rows = [(str(number), random_field(), random_field()) for number in range(20_000)]
    rows[40] = ("40", "a line without quotes\n" * 9000, '"\n' * 9000)
    for part, (line_end, encoding) in enumerate(
        [("\n", "utf-8"), ("\r\n", "utf-8-sig")]
    ):
        with open(
            tmp_path / f"part {part}.csv", "w", newline="", encoding=encoding
        ) as file:
            writer = csv.writer(
                file, delimiter=";", lineterminator=line_end, quoting=csv.QUOTE_NOTNULL
            )
            writer.writerows([("number", "file", "a.b"), *rows[part::2]])
    df = open_csv(spark, str(tmp_path))
    assert df.columns == ["number", "file", "a.b"]
    assert sorted(map(tuple, df.collect()), key=lambda row: int(row[0])) == rows


def test_malformed_records_do_not_corrupt_other_records(spark, tmp_path):
    lines = [
        "",
        "id;name",
        '1;5" pipe',
        "",
        '2;"two',
        "",
        'lines"',
        '3;"one',
        'more";field',
        "4",
        '5;"open',
        "6;end",
    ]
    (tmp_path / "faulty.csv").write_text("\n".join(lines))
    assert sorted(open_csv(spark, str(tmp_path), keep_malformed=True).collect()) == [
        ("1", '5" pipe', None, "faulty.csv"),
        ("2", "two\n\nlines", None, "faulty.csv"),
        ("3", "one\nmore", '3;"one\nmore";field', "faulty.csv"),
        ("4", None, "4", "faulty.csv"),
        ("5", "open\n6;end", None, "faulty.csv"),
    ]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        open_csv(spark, str(tmp_path)).collect()


def test_discovers_partition_columns_and_rejects_mismatched_headers(spark, tmp_path):
    for department, header in (("2A", "id;name"), ("2B", "ID;Name")):
        (tmp_path / f"department={department}").mkdir()
        (tmp_path / f"department={department}/owners.csv").write_text(
            f'{header}\n1;"a\nb"\n'
        )
    assert sorted(open_csv(spark, str(tmp_path)).collect()) == [
        ("1", "a\nb", "2A"),
        ("1", "a\nb", "2B"),
    ]
    (tmp_path / "department=2B/swapped.csv").write_text("name;id\nc;2\n")
    with pytest.raises(Exception, match="the header is not"):
        open_csv(spark, str(tmp_path)).collect()


def test_rejects_unclosed_quote_exceeding_size_limit(spark, tmp_path):
    (tmp_path / "runaway.csv").write_text(
        'id;name\n1;"never closed\n' + "2;plain\n" * 1000
    )
    with pytest.raises(
        Exception, match="stays open for over 3000 bytes in runaway.csv"
    ):
        split_records(
            spark.read.text(str(tmp_path), lineSep="\n"),
            F.col("_metadata.file_name"),
            3000,
        )


def test_source_fingerprint_changes_only_when_file_changes(spark, tmp_path):
    def compute_fingerprint():
        opened_sources = Sources(
            tables={"commune": scan(spark, tmp_path, schemas.COMMUNES)}
        )
        return fingerprint_sources(
            spark, Sources.of(tmp_path), opened_sources, [schemas.COMMUNES]
        )

    (tmp_path / "commune.csv").write_text('id_com;texte\n01;"a\nb"\n')
    initial_fingerprint = compute_fingerprint()
    assert compute_fingerprint() == initial_fingerprint
    (tmp_path / "commune.csv").write_text('id_com;texte\n01;"a\nb"\n02;c\n')
    assert compute_fingerprint() != initial_fingerprint
