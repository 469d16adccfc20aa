"""Test the parcel and premises reports on hand-written cases."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from escheat import Rules, Sources
from escheat.plans import reports
from escheat.plans.coverage import joint_estate_parcels
from tests.shapes import POINT, multipolygon, polygon, square
from tests.tables import death, make_single_estate_tables, write_tables

REPORT_JOBS = [reports.deceased_owner_parcels, reports.deceased_owner_premises]
OUTLINE = multipolygon(polygon(square(0, 0)))


def test_single_estate_produces_expected_rows(spark, tmp_path):
    input_dir = write_tables(tmp_path, **make_single_estate_tables())
    parcels_df, premises_df = (report(spark, input_dir) for report in REPORT_JOBS)
    assert parcels_df.collect() == [
        (
            95,
            "01001",
            "12",
            "A",
            "P1",
            "010010000A",
            "Villeneuve",
            "A 12 Villeneuve",
            10_000,
            OUTLINE,
        )
        + ("1990-01-01", False, True, "1")
    ]
    assert premises_df.collect() == [
        (
            "L1",
            "K1",
            "0000001",
            "01001",
            "Villeneuve",
            "01",
            "0012  RUE HAUTE",
            "Appartement",
            "AP",
            95,
        )
        + ("1990-01-01", False, True, True, OUTLINE)
    ]
    assert (
        parcels_df.schema["geom"].metadata["srid"]
        == premises_df.schema["geom"].metadata["srid"]
        == 2154
    )


def test_as_of_date_shifts_ages_and_cutoffs(spark, tmp_path):
    input_dir = write_tables(tmp_path, **make_single_estate_tables())
    [row] = reports.deceased_owner_premises(
        spark, input_dir, Rules(as_of=date(1992, 3, 3))
    ).collect()
    assert (row.age_proprietaire, row.deces_recent, row.deces_ancien) == (
        61,
        True,
        False,
    )


def test_flags_use_exclusive_cutoffs_and_aggregate_all_matches(spark, tmp_path):
    cases = {
        ("2022-06-16",): ("2022-06-16", True, False, False),
        ("2022-06-15",): ("2022-06-15", False, False, False),
        ("2015-06-15",): ("2015-06-15", False, False, False),
        ("2015-06-14",): ("2015-06-14", False, True, False),
        ("1995-06-15",): ("1995-06-15", False, True, False),
        ("1995-06-14",): ("1995-06-14", False, True, True),
        ("1990-01-01", "2024-02-29"): ("2024-02-29", True, True, True),
        ("1990-00-00",): ("1990-00-00", False, True, True),
        ("2024-01-01", "unknown"): ("unknown", True, False, False),
        (None,): (None, False, False, False),
    }
    owner = make_single_estate_tables()["proprietaire"][0]
    input_dir = write_tables(
        tmp_path,
        proprietaire=[
            owner | {"id_dnupro": f"A{i}", "dnomlp": f"N{i}"} for i in range(len(cases))
        ],
        personnes_deces=[
            death(death_date) | {"nom": f"N{i}"}
            for i, death_dates in enumerate(cases)
            for death_date in death_dates
        ],
    )
    expected = [
        (f"A{i}", len(death_dates), *summary)
        for i, (death_dates, summary) in enumerate(cases.items())
    ]
    assert sorted(reports.owner_death_summary(spark, input_dir).collect()) == expected


def test_duplicate_owner_row_excludes_account_from_report(spark, tmp_path):
    tables = make_single_estate_tables()
    tables["proprietaire"] *= 2
    input_dir = write_tables(tmp_path, **tables)
    assert reports.deceased_owner_parcels(spark, input_dir).isEmpty()
    assert [row.id_par for row in joint_estate_parcels(spark, input_dir).collect()] == [
        "P1"
    ]


def test_premises_are_sorted_by_death_date_nulls_last(spark, sample):
    death_dates = [
        row.date_deces
        for row in reports.deceased_owner_premises(spark, sample).collect()
    ]
    assert death_dates[-1] is None
    assert death_dates == sorted(
        death_dates, key=lambda value: (value is None, value or "")
    )


@pytest.mark.parametrize(
    ("report", "outline"),
    list(zip(REPORT_JOBS, [POINT, polygon(square(0, 0))[:-8]])),
    ids=["point", "cut"],
)
def test_invalid_outline_on_reported_parcel_raises(spark, tmp_path, report, outline):
    tables = make_single_estate_tables()
    tables["parcelle"][0]["geom"] = outline
    with pytest.raises(SparkRuntimeException, match="outline of parcel P1"):
        report(spark, write_tables(tmp_path, **tables)).count()


def test_invalid_outline_on_unreported_parcel_is_ignored_even_with_filter(
    spark, tmp_path
):
    tables = make_single_estate_tables()
    tables["parcelle"].append({"id_par": "P2", "id_com": "01001", "geom": POINT})
    report_df = reports.deceased_owner_parcels(spark, write_tables(tmp_path, **tables))
    assert report_df.filter("geom IS NOT NULL").count() == 1


@pytest.mark.parametrize(
    "report",
    [*REPORT_JOBS, reports.deceased_owner_dwellings_without_lot, joint_estate_parcels],
)
def test_reports_reject_unsupported_srid(spark, awkward, report):
    with pytest.raises(ValueError, match="SRID 4326"):
        report(spark, Sources(awkward, srid=4326))
