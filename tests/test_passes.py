"""Test that long-running jobs limit scans of large tables without dropping edge-case rows. All data is synthetic."""

import re
from datetime import date, timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from escheat import Sources, schemas
from escheat.plans.decisions import run_linkage_cascade
from escheat.plans.loading import load_extracts, prepare_death_register
from escheat.plans.monthly import run_monthly_cycle
from escheat.session import temporary_settings
from escheat.sources.store import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.tables import GIVEN_NAMES, SURNAMES, write_tables
from tests.test_sources import write_header_only_extracts


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Capture the physical plan of each Parquet write."""
    captured_plans = []
    write_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        writer._df.explain()
        captured_plans.append(capsys.readouterr().out)
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    with temporary_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield captured_plans


@pytest.fixture
def scans_of(plans):
    """Return a function that counts the file scans of a path in the captured plans."""
    return lambda path: len(
        re.findall(rf"FileScan .*file:{re.escape(str(path))}", "".join(plans))
    )


def test_three_rules_share_one_register_scan_without_losing_matches(
    spark, tmp_path, scans_of
):
    surnames = dict.fromkeys(
        [
            *SURNAMES,
            "ST",
            "SAINT",
            "LA STE",
            "SAINTE",
            "MARTIN ST",
            "MARTIN SAINT",
            "ПЕТРОВ",
        ]
    )
    name_pairs = [
        *(
            ((left, "JEAN"), (right, "JEAN"))
            for left, right in product(surnames, repeat=2)
        ),
        *(
            (("GALL", left), ("GALL", right))
            for left, right in product(dict.fromkeys(GIVEN_NAMES), repeat=2)
        ),
    ]
    owners, deaths = [], []
    # Give each pair its own birth date so that no record passes the prefilter by matching a different owner.
    for n, (owner, record) in enumerate(name_pairs):
        birth_date = date(1920, 1, 1) + timedelta(n)
        owners.append(
            {
                "id_dnupro": f"A{n}",
                "dnomlp": owner[0],
                "dprnlp": owner[1],
                "jdatnss": f"{birth_date:%d/%m/%Y}",
            }
        )
        deaths.append(
            {"nom": record[0], "prenom": record[1], "date_naissance": str(birth_date)}
        )
    owners += [
        *owners[::50],
        *(
            row | {"id_dnupro": f"B{n}" if n else None}
            for n, row in enumerate(owners[::7])
        ),
    ]
    input_dir = write_tables(
        tmp_path / "in",
        proprietaire=owners,
        personnes_deces=[*deaths, *deaths[::3], {}],
    )
    prepare_death_register(spark, input_dir, tmp_path / "register")

    decisions_df = run_linkage_cascade(
        spark, Sources(input_dir, prepared_register=tmp_path / "register")
    )
    actual = assert_matches_sql(
        decisions_df, input_dir, get_reference_sql(run_linkage_cascade)
    )
    assert {row.rule for row in actual} >= {
        "standard",
        "accents",
        "particles",
        "misspelt",
        "near_birth",
    }
    assert scans_of(tmp_path / "register") == 3


def test_monthly_run_prefilters_estates_once_for_transfers_and_both_reports(
    spark, awkward, tmp_path, scans_of
):
    assert assert_matches_sql(
        run_monthly_cycle(spark, awkward, tmp_path),
        awkward,
        get_reference_sql(run_monthly_cycle),
    )
    scan_counts = {
        name: scans_of(f"{awkward}/{name}.parquet")
        for name in ("parcelle", "bati_0010_local", "proprietaire")
    }
    assert scan_counts == {"parcelle": 1, "bati_0010_local": 2, "proprietaire": 1}
    # Accounts are scanned twice to build the prefilter, then once for the transfers and once per report.
    assert scans_of(tmp_path / "accounts") == 5
    assert scans_of(tmp_path / "register") == 4


def test_extracts_load_directly_into_tables_despite_malformed_records(
    spark, tmp_path, plans
):
    extracts_dir = write_header_only_extracts(tmp_path / "in")
    output_dir = tmp_path / "out"
    # Synthetic extracts with deliberate errors. No parcel record is valid, and one name spans two lines.
    (extracts_dir / "commune.csv").write_text(
        'ID_COM;texte\n01;"a\nb"\n01;"a\nb"\n;""\na/b/c;\n02;c/d;e/f\n'
    )
    (extracts_dir / "parcelle.csv").write_text(
        "id_par;id_com;parcelle;section;pre;geom\nP/1;;;;;zz\n"
    )
    (extracts_dir / "nb_10_parcelle.csv").write_text(
        "id_par;id_dnupro;dcntpa;gparbat;extra\n;;7;;\n;;x;;y\nP;A;7;1\n"
    )
    load_extracts(spark, extracts_dir, output_dir)

    expected = {
        "commune": [("01", "a\nb"), ("01", "a\nb"), (None, ""), ("a/b/c", None)],
        "parcelle": [],
        "lot_local": [],
        "nb_10_parcelle": [(*[None] * 7, 7, None)],
        "quarantine": [
            ("commune", "commune.csv", "wrong number of fields", "02;c/d;e/f"),
            (
                "parcelle",
                "parcelle.csv",
                "unreadable geom",
                '{"id_par":"P/1","geom":"zz"}',
            ),
            (
                "nb_10_parcelle",
                "nb_10_parcelle.csv",
                "unreadable dcntpa",
                '{"dcntpa":"x","extra":"y"}',
            ),
            (
                "nb_10_parcelle",
                "nb_10_parcelle.csv",
                "wrong number of fields",
                "P;A;7;1",
            ),
        ],
    }
    for name, rows in expected.items():
        assert_same_rows(StoredTable(spark, output_dir / name).read().collect(), rows)
    for table in schemas.LAND_TABLES:
        (folder,) = StoredTable(spark, output_dir / table.name).manifest().folders
        assert (
            pq.read_table(output_dir / table.name / folder).column_names
            == table.schema.names
        )
    parcel_link_plans = [plan for plan in plans if "gparbat" in plan]
    assert len(parcel_link_plans) == 1 and "Sort" not in parcel_link_plans[0]
