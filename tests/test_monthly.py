"""Test the monthly run on the hand-computed synthetic village dataset, and report publishing to stable paths."""

from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from escheat import Rules, Sources, schemas
from escheat.files import Folder
from escheat.jobs import JOBS
from escheat.plans.monthly import run_monthly_cycle
from escheat.sources.published import PublishedTable
from escheat.sources.store import StoredTable
from tests.compare import assert_matches_sql, assert_same_rows, get_reference_sql
from tests.shapes import POINT
from tests.tables import make_single_estate_tables, write_table, write_tables
from tests.test_restarts import SimulatedCrashError, crash_at_commit
from tests.test_village import (
    ANNE_DEATH_RECORD,
    PAUL,
    PAUL_DEATH_RECORD,
    VILLAGE_TABLES,
    make_review_rows,
    rows,
)

# Paul's death record appears only in a raw file, along with a record with a misspelt version of his name,
# a duplicate of Anne's record and a deliberately malformed line.
LINES = [
    ";".join(PAUL_DEATH_RECORD),
    "MARTIM;PAUL;1940-07-14;2020-01-01",
    ";".join(ANNE_DEATH_RECORD),
    'cut;"short',
]
TABLES = VILLAGE_TABLES | {
    "personnes_deces": [
        record
        for record in VILLAGE_TABLES["personnes_deces"]
        if record["nom"] != "MARTIN"
    ],
    "deces_fichiers": rows(
        "fichier num_ligne ligne", *(("may", *line) for line in enumerate(LINES, 1))
    ),
}
ANNE_ROWS = [("parcels", "P1", "01001", "A1"), ("premises", "L1", "01001", "A1")] * 2
ROSE_ROWS = [("parcels", "P3", "02002", "A6"), ("premises", "L5", "02002", "A6")]
LUC_ROWS = [
    (
        "premises",
        premises_id,
        "01001",
        "A5",
        "standard",
        "2025-01-10",
        True,
        False,
        None,
    )
    for premises_id in ("L2", "L3")
]
EXPECTED = [
    *((*row, "standard", "1990-01-01", False, True, None) for row in ANNE_ROWS),
    *((*row, "clerk", "2005-05-05", False, True, None) for row in ROSE_ROWS),
    ("parcels", "P2", "01001", "A2", "standard", "2016-02-29", False, False, None),
    *LUC_ROWS,
]


def get_table_versions(spark, output_dir):
    names = ("register", "evidence", "accounts", "parcels", "premises")
    return [StoredTable(spark, output_dir / name).manifest().version for name in names]


def read_with_external_readers(spark, table_dir, column):
    """Return a column's sorted values, asserting that PyArrow, Spark and DuckDB agree without using the manifest."""
    values = sorted(pq.read_table(table_dir / "current")[column].to_pylist())
    assert values == sorted(pq.read_table(table_dir)[column].to_pylist())
    assert values == sorted(
        row[column] for row in spark.read.parquet(str(table_dir / "current")).collect()
    )
    assert [*zip(values)] == sorted(
        duckdb.sql(f"SELECT {column} FROM '{table_dir}/current/*.parquet'").fetchall()
    )
    return values


def test_run_resumes_after_crash_and_reruns_only_changed_stages(
    spark, tmp_path, monkeypatch
):
    input_dir = write_tables(tmp_path / "in", **TABLES)
    output_dir = tmp_path / "out"
    crash_at_commit(
        monkeypatch,
        lambda: run_monthly_cycle(spark, input_dir, output_dir),
        3,
        after=True,
    )
    crash_at_commit(
        monkeypatch,
        lambda: run_monthly_cycle(spark, input_dir, output_dir),
        2,
        after=True,
    )
    assert not [*output_dir.glob("*/current")]
    assert_same_rows(
        run_monthly_cycle(spark, input_dir, output_dir).collect(), EXPECTED
    )
    assert get_table_versions(spark, output_dir) == [1, 1, 1, 1, 1]
    assert StoredTable(spark, output_dir / "quarantine").read().collect() == [
        ("may", 4, LINES[3])
    ]
    assert StoredTable(spark, output_dir / "register").read().count() == 7
    for name, schema in (
        ("parcels", schemas.PARCEL_REPORT),
        ("premises", schemas.PREMISES_REPORT),
    ):
        assert pq.read_table(output_dir / name / "current").column_names == [
            *schema.names,
            "id_dnupro",
            "basis",
        ]

    # Rejecting Paul's match doesn't promote the misspelt record. The other accounts fall back to rule-based matches.
    rejection = make_review_rows(("A2", *PAUL, *PAUL_DEATH_RECORD, False))
    write_table(tmp_path / "in/verifications.parquet", schemas.VERIFICATIONS, rejection)
    rule_based_rows = [
        (*row, "standard", "2023-02-28", False, True, None) for row in ANNE_ROWS
    ]
    rule_based_rows += [
        (*row, "accents", "2005-05-05", False, True, None) for row in ROSE_ROWS
    ]
    assert_same_rows(
        run_monthly_cycle(
            spark, input_dir, output_dir, Rules(date(2026, 6, 1))
        ).collect(),
        rule_based_rows + LUC_ROWS,
    )
    assert get_table_versions(spark, output_dir) == [1, 1, 2, 2, 2]
    assert read_with_external_readers(spark, output_dir / "parcels", "id_par") == [
        "P1",
        "P1",
        "P3",
    ]

    write_table(tmp_path / "in/deces_avis.parquet", schemas.NOTICES, [])
    run_monthly_cycle(spark, input_dir, output_dir)
    assert get_table_versions(spark, output_dir) == [2, 2, 3, 3, 3]
    assert read_with_external_readers(spark, output_dir / "premises", "id_local") == [
        "L1",
        "L1",
        "L5",
    ]


def test_invalid_outline_or_srid_publishes_nothing(spark, tmp_path):
    tables = make_single_estate_tables()
    output_dir = tmp_path / "out"
    tables["parcelle"][0]["geom"] = POINT
    input_dir = write_tables(tmp_path / "in", **tables)
    with pytest.raises(ValueError, match="4326"):
        run_monthly_cycle(spark, Sources(input_dir, srid=4326), output_dir)
    assert not output_dir.exists()
    with pytest.raises(Exception, match="Polygon"):
        run_monthly_cycle(spark, input_dir, output_dir)
    assert not [*output_dir.glob("*/current")]


@pytest.mark.parametrize("name", ["run_both_reports", "apply_clerk_reviews"])
def test_external_readers_see_only_latest_reports(spark, awkward, tmp_path, name):
    JOBS[name](spark, awkward, tmp_path / "out")
    JOBS[name](
        spark,
        write_tables(tmp_path / "in", **make_single_estate_tables()),
        tmp_path / "out",
    )
    assert [
        len(read_with_external_readers(spark, tmp_path / "out" / report, "id_com"))
        for report in ("parcels", "premises")
    ] == [1, 1]


@pytest.mark.parametrize("moves_made", [0, 1, 2])
def test_next_writer_completes_interrupted_swap(
    spark, tmp_path, monkeypatch, moves_made
):
    table = PublishedTable(spark, tmp_path)
    original_move = Folder.move
    completed_moves = []
    table.replace(spark.range(5))

    def crashing_move(*args):
        if len(completed_moves) < moves_made:
            completed_moves.append(original_move(*args))
        if len(completed_moves) == moves_made:
            raise SimulatedCrashError

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrashError):
        patch.setattr(Folder, "move", crashing_move)
        table.replace(spark.range(7, 9), "second")
    assert sorted(table.read().collect()) == [(7,), (8,)]
    assert table.has_batch("second") and read_with_external_readers(
        spark, tmp_path, "id"
    ) == [7, 8]


@pytest.fixture(scope="module")
def without_raw_register(spark, awkward, tmp_path_factory):
    prepared_dir = tmp_path_factory.mktemp("prepared")
    JOBS["prepare_death_register"](spark, awkward, prepared_dir)
    return Sources(
        awkward,
        {"personnes_deces": prepared_dir / "nowhere"},
        prepared_register=prepared_dir,
    )


@pytest.mark.parametrize(
    "name",
    [
        "owner_death_matches",
        "match_grades",
        "particle_and_initial_matches",
        "run_linkage_cascade",
    ],
)
def test_fuzzy_matching_jobs_need_only_prepared_register(
    spark, awkward, without_raw_register, name
):
    assert_matches_sql(
        JOBS[name](spark, without_raw_register), awkward, get_reference_sql(JOBS[name])
    )
