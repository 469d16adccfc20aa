"""Tests that restarted and incremental job runs produce the same results as a single uninterrupted run."""

from datetime import UTC, date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from escheat import Rules, Sources, schemas
from escheat.jobs import JOBS
from escheat.plans import publishing, updates, updates_sql
from escheat.sources.binding import MissingColumnError
from escheat.sources.catalog import scan
from escheat.sources.store import StoredTable, VersionedFolder
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_reference_sql,
    fetch_sql_rows,
)
from tests.tables import (
    make_edge_case_tables,
    death,
    make_single_estate_tables,
    write_table,
    write_tables,
)


class SimulatedCrashError(Exception):
    pass


def crash_at_commit(monkeypatch, run_job, commit_number, after):
    """Run a job and simulate a crash just before or just after the given commit (1-based)."""
    original_commit = VersionedFolder._commit
    commit_attempts = []

    def crashing_commit(table, manifest):
        commit_attempts.append(table.path)
        if after or len(commit_attempts) < commit_number:
            original_commit(table, manifest)
        if len(commit_attempts) == commit_number:
            raise SimulatedCrashError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        (SimulatedCrashError, StreamingQueryException), match="on purpose"
    ):
        patch.setattr(VersionedFolder, "_commit", crashing_commit)
        run_job()


def list_manifests(folder):
    return sorted(folder.rglob("_manifests/*.json"))


@pytest.mark.parametrize(
    ("name", "commit"),
    [
        ("load_death_files", 2),
        ("merge_death_notices", 3),
        ("merge_premises_transfers", 4),
        ("refresh_death_summary", 2),
        ("refresh_parcel_layer", 2),
        ("refresh_parcel_layer", 3),
        ("owner_release_changes", 3),
    ],
)
def test_batch_job_resumes_after_crash_and_is_idempotent(
    spark, awkward, tmp_path, monkeypatch, name, commit
):
    job = JOBS[name]
    crash_at_commit(
        monkeypatch, lambda: job(spark, awkward, tmp_path), commit, after=False
    )
    assert_matches_sql(job(spark, awkward, tmp_path), awkward, get_reference_sql(job))
    manifests_before_rerun = list_manifests(tmp_path)
    job(spark, awkward, tmp_path)
    assert list_manifests(tmp_path) == manifests_before_rerun


@pytest.mark.parametrize(
    ("name", "commit", "after"),
    [
        ("stream_register_ingest", 3, True),
        ("stream_parcel_alerts", 2, True),
        ("stream_death_summary", 2, True),
        ("stream_notice_delays", 2, False),
        ("stream_close_leads", 3, True),
        ("stream_transfers_after_notice", 2, False),
    ],
)
def test_stream_resumes_after_crash_and_ingests_new_files(
    spark, awkward, tmp_path, monkeypatch, name, commit, after
):
    job = JOBS[name]
    rows_by_table = make_edge_case_tables()
    feeds = (schemas.NOTICES, schemas.TRANSFERS)
    sources = Sources(awkward, {feed.name: str(tmp_path / feed.name) for feed in feeds})

    def write_feed_files(part):
        for feed in feeds:
            write_table(
                tmp_path / feed.name / f"{part}.parquet",
                feed,
                rows_by_table[feed.name][part::3],
            )

    write_feed_files(0)
    write_feed_files(1)
    crash_at_commit(
        monkeypatch, lambda: job(spark, sources, tmp_path / "out"), commit, after
    )
    write_feed_files(2)
    assert_matches_sql(
        job(spark, sources, tmp_path / "out"), awkward, get_reference_sql(job)
    )


@pytest.mark.parametrize(
    "name", ["stream_register_ingest", "stream_death_summary", "stream_notice_delays"]
)
def test_partitioned_feed_is_read_in_place_and_recovers_from_checkpoint_loss(
    spark, awkward, tmp_path, name
):
    job = JOBS[name]
    notices = make_edge_case_tables()["deces_avis"]
    out_dir = tmp_path / "out"
    sources = Sources(awkward, {"deces_avis": tmp_path / "feed"})
    write_table(tmp_path / "feed/month=1/0.parquet", schemas.NOTICES, notices[::2])
    job(spark, sources, out_dir)
    (out_dir / "checkpoint").rename(out_dir / "lost")
    write_table(tmp_path / "feed/month=2/0.parquet", schemas.NOTICES, notices[1::2])
    assert_matches_sql(job(spark, sources, out_dir), awkward, get_reference_sql(job))
    assert not (out_dir / "feeds").exists()


def test_single_file_feed_is_streamed_in_batches_and_can_be_overwritten(
    spark, awkward, tmp_path
):
    job = JOBS["stream_notice_delays"]
    notices = make_edge_case_tables()["deces_avis"]
    half = len(notices) // 2 + 1
    job(
        spark,
        write_tables(tmp_path / "in", deces_avis=notices[:half]),
        tmp_path / "out",
    )
    assert StoredTable(spark, tmp_path / "out/weeks").manifest().version == 3
    result_df = job(
        spark,
        write_tables(tmp_path / "in", deces_avis=notices[-half:]),
        tmp_path / "out",
    )
    assert_matches_sql(result_df, awkward, get_reference_sql(job))


def test_committed_report_is_reused_and_uncommitted_report_is_not_visible(
    spark, tmp_path, monkeypatch
):
    source_dir = write_tables(tmp_path / "in", **make_single_estate_tables())
    out_dir = tmp_path / "out"
    parcels = StoredTable(spark, out_dir / "parcels")
    premises = StoredTable(spark, out_dir / "premises")
    crash_at_commit(
        monkeypatch,
        lambda: publishing.run_both_reports(spark, source_dir, out_dir),
        3,
        after=False,
    )
    assert (parcels.exists(), premises.exists()) == (True, False)

    publishing.run_both_reports(spark, source_dir, out_dir)
    assert (parcels.manifest().version, premises.manifest().version) == (1, 1)
    assert parcels.read().schema.names == schemas.PARCEL_REPORT.names
    assert premises.read().schema.names == schemas.PREMISES_REPORT.names

    publishing.run_both_reports(
        spark, source_dir, out_dir, Rules(as_of=date(2030, 6, 15))
    )
    assert [row.age for row in parcels.read().collect()] == [100]


def test_reports_are_recomputed_for_different_sources(spark, empty, tmp_path):
    assert publishing.run_both_reports(spark, empty, tmp_path / "out").isEmpty()
    populated_dir = write_tables(tmp_path / "in", **make_single_estate_tables())
    assert (
        publishing.run_both_reports(spark, populated_dir, tmp_path / "out").count() == 2
    )


@pytest.mark.parametrize("stopped", [False, True])
@pytest.mark.parametrize("change", ["file", "frame"])
def test_reports_are_recomputed_when_source_data_changes(
    spark, tmp_path, monkeypatch, change, stopped
):
    source_dir = write_tables(tmp_path / "in", **make_single_estate_tables())
    out_dir = tmp_path / "out"

    def run_reports(date_deces):
        if change == "file":
            write_table(
                tmp_path / "in/personnes_deces.parquet",
                schemas.DEATHS,
                [death(date_deces)],
            )
        overrides = (
            {"personnes_deces": spark.createDataFrame([death(date_deces)])}
            if change == "frame"
            else {}
        )
        publishing.run_both_reports(spark, Sources(source_dir, overrides), out_dir)

    if stopped:
        crash_at_commit(monkeypatch, lambda: run_reports("1990-01-01"), 3, after=False)
    else:
        run_reports("1990-01-01")
    run_reports("2001-01-01")
    assert {
        StoredTable(spark, out_dir / name).read().first().date_deces
        for name in ("parcels", "premises")
    } == {"2001-01-01"}


def test_accounts_to_rematch_survive_crash_after_final_commit(
    spark, awkward, tmp_path, monkeypatch
):
    crash_at_commit(
        monkeypatch,
        lambda: updates.owner_release_changes(spark, awkward, tmp_path),
        3,
        after=True,
    )
    assert_matches_sql(
        updates.owner_release_changes(spark, awkward, tmp_path),
        awkward,
        updates_sql.OWNER_RELEASE_CHANGES,
    )


def test_all_sources_are_validated_before_any_report_is_written(
    spark, awkward, tmp_path
):
    sources = Sources(
        awkward, {"lot_local": scan(spark, awkward, schemas.LOTS).drop("dnulot")}
    )
    with pytest.raises(MissingColumnError, match="dnulot"):
        publishing.run_both_reports(spark, sources, tmp_path)
    assert not any(tmp_path.iterdir())


def test_transfers_can_be_merged_in_any_order(spark, awkward, tmp_path):
    transfers_df = scan(spark, awkward, schemas.TRANSFERS)
    for batch_filter in ("nature = 'X'", "nature != 'X'"):
        sources = Sources(
            awkward, {"mutation_local": transfers_df.filter(batch_filter)}
        )
        merged_df = updates.merge_premises_transfers(
            spark, sources, tmp_path, months_per_batch=1200
        )
    assert_matches_sql(merged_df, awkward, updates_sql.MERGE_PREMISES_TRANSFERS)


def test_holders_table_is_updated_to_new_release(spark, awkward, tmp_path):
    updates.owner_release_changes(spark, awkward, tmp_path)
    query = """SELECT id_dnupro, surname, given_names, birth_date, count(*)
                FROM holder WHERE id_dnupro IS NOT NULL GROUP BY ALL"""
    holders_df = StoredTable(spark, tmp_path / "holders").read()
    assert_same_rows(
        holders_df.collect(), [row.values() for row in fetch_sql_rows(awkward, query)]
    )


def test_stored_summary_flags_are_recomputed_for_later_as_of_date(spark, tmp_path):
    notice = death("2024-05-01") | {
        "id_avis": 1,
        "emis_le": datetime(2024, 7, 1, tzinfo=UTC),
    }
    source_dir = write_tables(
        tmp_path / "in", **make_single_estate_tables(), deces_avis=[notice]
    )
    for year, is_recent in ((2025, True), (2030, False)):
        summary_df = updates.refresh_death_summary(
            spark, source_dir, tmp_path / "out", Rules(as_of=date(year, 1, 1))
        )
        assert summary_df.collect() == [
            ("A1", "2024-05-01", is_recent, True, True, "updated")
        ]
