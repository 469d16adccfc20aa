"""Tests for reading each source type and for loading extracts and death files."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from escheat import Sources, schemas
from escheat.plans import loading, reports, reports_sql
from escheat.session import temporary_settings
from escheat.sources.binding import MissingColumnError, bind_source
from escheat.sources.catalog import scan
from escheat.sources.csv_files import csv_writer, read_csv
from escheat.sources.store import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import death, write_tables


def write_header_only_extracts(extracts_dir):
    extracts_dir.mkdir()
    for table in schemas.LAND_TABLES:
        (extracts_dir / f"{table.name}.csv").write_text(";".join(table.required) + "\n")
    return extracts_dir


def test_bind_source_renames_casts_and_fills_missing_columns(spark):
    source_df = spark.createDataFrame(
        [(7, "Gall", None, date(950, 3, 4), "x")],
        "id int, `a.b` string, DPRNLP string, d date, z string",
    )
    bound_df = bind_source(
        source_df, schemas.OWNERS, {"id_dnupro": "id", "dnomlp": "a.b", "jdatnss": "d"}
    )
    assert bound_df.schema.simpleString() == schemas.OWNERS.schema.simpleString()
    assert bound_df.collect() == [("7", "Gall", None, "04/03/0950", None)]


@pytest.mark.parametrize("table", schemas.REPORT_SOURCES, ids=lambda table: table.name)
def test_bind_source_allows_missing_optional_columns_only(spark, table):
    mapping = {name: f"their_{name}" for name in table.required}
    source_df = spark.createDataFrame(
        [], ", ".join(f"{name} string" for name in mapping.values())
    )
    assert (
        bind_source(source_df, table, mapping).schema.simpleString()
        == table.schema.simpleString()
    )
    missing_column, _ = mapping.popitem()
    with pytest.raises(
        MissingColumnError,
        match=f"{table.name} has no source for column {missing_column}$",
    ):
        bind_source(source_df, table, mapping)


def test_unknown_column_and_table_names_raise(spark, awkward):
    owners_df = scan(spark, awkward, schemas.OWNERS)
    with pytest.raises(ValueError, match="no column surname"):
        bind_source(owners_df, schemas.OWNERS, {"surname": "dnomlp"})
    with pytest.raises(MissingColumnError, match="ccodem"):
        bind_source(owners_df, schemas.OWNERS, {"ccodem": "status"})
    with pytest.raises(ValueError, match="unknown source table owners"):
        Sources(tables={"owners": owners_df})


def test_report_from_csv_catalog_and_mapped_sources(spark, awkward, tmp_path):
    for table in (schemas.PARCELS, schemas.PARCEL_LINKS, schemas.OWNERS):
        csv_writer(scan(spark, awkward, table)).save(f"{tmp_path}/{table.name}.csv")
    scan(spark, awkward, schemas.COMMUNES).write.saveAsTable("towns")
    deaths_df = scan(spark, awkward, schemas.DEATHS).withColumnRenamed("nom", "family")
    sources = Sources(
        str(tmp_path),
        {"commune": "catalog:default.towns", "personnes_deces": deaths_df},
        {"personnes_deces": {"nom": "family"}},
    )
    assert_matches_sql(
        reports.deceased_owner_parcels(spark, sources),
        awkward,
        reports_sql.DECEASED_OWNER_PARCELS,
    )


def test_csv_round_trip_preserves_values(spark, tmp_path):
    strings = [
        None,
        "",
        " ",
        " 007 ",
        ";",
        '"',
        '""',
        '"a"',
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#",
        "\0",
        "é𝒜",
        "NULL",
    ]
    rows = [
        (a, b, wkb) for a in strings for b in strings for wkb in (None, b"", b"\0\xff")
    ]
    df = spark.createDataFrame(rows, "a string, b string, geom binary")
    csv_writer(df).save(f"{tmp_path}/out")
    assert_same_rows(read_csv(spark, [f"{tmp_path}/out"], df.schema).collect(), rows)


def test_loaded_extracts_match_source_tables(spark, awkward, tmp_path):
    for table in schemas.LAND_TABLES:
        csv_writer(scan(spark, awkward, table)).save(f"{tmp_path}/in/{table.name}.csv")
    totals_df = loading.load_extracts(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    for table in schemas.LAND_TABLES:
        assert_same_rows(
            scan(spark, f"{tmp_path}/out", table).collect(),
            scan(spark, awkward, table).collect(),
        )
    assert totals_df.filter("column_name = 'texte'").collect() == [
        ("commune", "texte", 4, 1, 3, 20)
    ]


def test_malformed_records_are_quarantined(spark, tmp_path):
    extracts_dir = write_header_only_extracts(tmp_path / "in")
    # Synthetic extracts with deliberately malformed records, CRLF line endings and reordered columns.
    link_lines = [
        "gparbat;DCNTPA;id_par;id_dnupro;extra",
        "1;12;007;A;x",
        "1;12.5;P2;A;x",
        "1;12;P3",
        "1;12;P4;A;x;y",
    ]
    (extracts_dir / "nb_10_parcelle.csv").write_bytes("\r\n".join(link_lines).encode())
    (extracts_dir / "parcelle.csv").write_text(
        "id_par;id_com;parcelle;section;pre;geom\nP1;;;;;0aFF\nP2;;;;;0aF\nP3;;;;;zz\n"
    )
    loading.load_extracts(spark, extracts_dir, tmp_path / "out")

    loaded_df = scan(spark, tmp_path / "out", schemas.PARCEL_LINKS)
    assert loaded_df.collect() == [("007", None, "A", None, None, None, None, 12, "1")]
    assert [
        row.geom for row in scan(spark, tmp_path / "out", schemas.PARCELS).collect()
    ] == [b"\x0a\xff"]
    quarantined_rows = StoredTable(spark, tmp_path / "out/quarantine").read().collect()
    assert sorted((row.file, row.reason) for row in quarantined_rows) == [
        ("nb_10_parcelle.csv", "unreadable dcntpa"),
        *[("nb_10_parcelle.csv", "wrong number of fields")] * 2,
        *[("parcelle.csv", "unreadable geom")] * 2,
    ]
    assert "1;12;P3" in [row.record.strip() for row in quarantined_rows]


def test_missing_required_column_fails_load_before_writing(spark, tmp_path):
    extracts_dir = write_header_only_extracts(tmp_path / "in")
    (extracts_dir / "lot_local.csv").write_text("id_local;dnulot\n")
    with pytest.raises(MissingColumnError, match="klot"):
        loading.load_extracts(spark, extracts_dir, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_death_files_are_parsed_strictly_and_loaded_once(spark, tmp_path):
    # Synthetic lines; the last three are deliberately malformed.
    lines = [
        "nom;prenom;date_naissance;date_deces",
        ' A ;;"";"x;""y"""\r',
        "",
        "A;B;C",
        'A;B"B;C;D',
        '"A"A;B;C;D',
    ]

    def load_files(*files):
        rows = [
            {"fichier": name, "num_ligne": n, "ligne": line}
            for name in files
            for n, line in enumerate(lines, 1)
        ]
        return loading.load_death_files(
            spark,
            write_tables(tmp_path / files[-1], deces_fichiers=rows),
            tmp_path / "out",
        )

    expected_may = [
        ("may", 2, "loaded", " A ", None, "", 'x;"y"'),
        *(("may", n, "quarantined", *[None] * 4) for n in (4, 5, 6)),
    ]
    assert_same_rows(load_files("may").collect(), expected_may)
    assert_same_rows(
        load_files("may", "june").collect(),
        expected_may + [("june", *row[1:]) for row in expected_may],
    )
    quarantine_df = StoredTable(spark, tmp_path / "out/quarantine").read()
    assert sorted(quarantine_df.filter("fichier = 'may'").collect()) == [
        ("may", n, lines[n - 1]) for n in (4, 5, 6)
    ]


def test_prepared_register_overwrites_previous_version_and_preserves_matches(
    spark, awkward, tmp_path
):
    register_path = str(tmp_path / "prepared")
    loading.prepare_death_register(
        spark,
        write_tables(tmp_path / "old", personnes_deces=[death("2024-01-01")]),
        register_path,
    )
    register_df = loading.prepare_death_register(spark, awkward, register_path)
    for file in register_df.inputFiles():
        birth_dates = (
            pq.read_table(Path.from_uri(file))["birth_date"].drop_null().to_pylist()
        )
        assert birth_dates == sorted(birth_dates)
    sources = Sources(
        tables={"proprietaire": f"{awkward}/proprietaire.parquet"},
        prepared_register=register_path,
    )
    assert_matches_sql(
        reports.owner_death_summary(spark, sources),
        awkward,
        reports_sql.OWNER_DEATH_SUMMARY,
    )


@pytest.mark.parametrize("name", ['a "b"; c', "two\nlines"])
def test_single_csv_file_is_split_across_partitions_even_with_multiline_fields(
    spark, tmp_path, name
):
    communes = [
        (f"{code:05d}", [None, "", "Bourg", name][code % 4]) for code in range(2000)
    ]
    escaped = {
        None: "",
        "": '""',
        "Bourg": "Bourg",
        name: '"' + name.replace('"', '""') + '"',
    }
    (tmp_path / "commune.csv").write_text(
        "id_com;texte\n" + "".join(f"{code};{escaped[n]}\n" for code, n in communes)
    )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, split_conf):
        rows = (
            scan(spark, tmp_path, schemas.COMMUNES)
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    assert sorted(row[:2] for row in rows) == communes
    assert max(Counter(row.task for row in rows).values()) < 0.6 * len(communes)
