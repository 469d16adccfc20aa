import pytest

from escheat import cli
from escheat.jobs import JOBS
from escheat.schemas import LAND_TABLES
from escheat.sources.store import StoredTable
from tests.tables import make_single_estate_tables, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in JOBS)


def test_runs_both_reports_with_csv_override_and_column_mapping(spark, tmp_path):
    (tmp_path / "towns.csv").write_text("code;texte\n01001;Bourg\n")
    sources = write_tables(tmp_path / "in", **make_single_estate_tables())
    cli.main(
        f"run run_both_reports --sources {sources} --out {tmp_path}/out --as-of 1991-01-01"
        f" --table commune={tmp_path}/towns.csv --column commune.id_com=code".split()
    )
    [row] = StoredTable(spark, tmp_path / "out/premises").read().collect()
    assert (row.commune, row.age_proprietaire, row.deces_recent) == ("Bourg", 60, True)


def test_stores_result_of_job_without_outputs(spark, awkward, tmp_path):
    cli.main(
        f"run approx_frequent_surnames --sources {awkward} --out {tmp_path} --set min_share=0.15".split()
    )
    assert [row.nom_norm for row in StoredTable(spark, tmp_path).read().collect()] == [
        "MARTIN"
    ]


def test_runs_on_loaded_extracts_and_writes_to_result_path(spark, tmp_path):
    for table in LAND_TABLES:
        (tmp_path / f"{table.name}.csv").write_text(";".join(table.required) + "\n")
    with (tmp_path / "parcelle.csv").open("a") as extract:
        extract.write("P1;01001;0001;0A;000;\n")
    cli.main(f"load --extracts {tmp_path} --out {tmp_path}/land".split())
    command = f"run validate_parcel_outlines --sources {tmp_path}/land --out {tmp_path}/bad --result {tmp_path}/all"
    cli.main(command.split())
    assert StoredTable(spark, tmp_path / "all").read().collect() == [
        ("P1", "missing", None)
    ]


@pytest.mark.parametrize(
    ("job", "is_kept"),
    [("validate_parcel_outlines", True), ("prepare_death_register", False)],
)
def test_stores_result_unless_job_already_stored_it(
    spark, awkward, tmp_path, job, is_kept
):
    cli.main(f"run {job} --sources {awkward} --out {tmp_path}".split())
    assert StoredTable(spark, tmp_path / "_result").exists() == is_kept


def test_unknown_parameter_is_usage_error(awkward, tmp_path, capsys):
    with pytest.raises(SystemExit):
        cli.main(
            f"run dwelling_lots --sources {awkward} --out {tmp_path} --set length=3".split()
        )
    assert "dwelling_lots has no parameter length" in capsys.readouterr().err
