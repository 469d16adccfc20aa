"""Tests for versioned table storage and intermediate tables in the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from escheat.files import Folder
from escheat.scratch import materialize, materialize_step, shared_folder, working_tables
from escheat.session import side_by_side
from escheat.sources.store import StoredTable
from escheat.streaming.feeds import process_available_batches


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, value int"
    ).coalesce(1)


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(rows(("a", 1)))
    failing_df = spark.range(0, 4, numPartitions=4).selectExpr(
        "'b' AS key", "int(if(id = 3, raise_error('lost'), id)) AS value"
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, "second")
    assert table.read().collect() == [("a", 1)]
    assert not table.has_batch("second")


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    for batch_id in ("may", "june", "may"):
        table.append(rows((batch_id, 1)), batch_id)
    assert sorted(table.read().collect()) == [("june", 1), ("may", 1)]


def test_tiered_compaction_merges_appends_without_rewriting_base(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path, max_folders=3)
    table.replace(rows(("base", 0)))
    [base_folder], folder_counts = table.manifest().folders, []
    for i in range(10):
        table.append(rows(("added", i)))
        folder_counts.append(len(table.manifest().folders))
    assert (
        folder_counts == [2, 3, 2, 3, 4, 3, 4, 5, 2, 3]
        and table.manifest().folders[0] == base_folder
    )
    assert sorted(table.read().collect()) == [
        *(("added", i) for i in range(10)),
        ("base", 0),
    ]


def test_replace_keeps_previous_snapshot_readable(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(rows(("a", 1)))
    previous_df, [previous_folder] = table.read(), table.manifest().folders
    table.replace(rows(("b", 2)))
    assert (previous_df.collect(), table.read().collect()) == ([("a", 1)], [("b", 2)])
    assert table.unused_folders() == [f"{tmp_path}/{previous_folder}"]


@pytest.mark.parametrize("max_folders", [2, 10])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, rows, tmp_path, max_folders
):
    table = StoredTable(spark, tmp_path, "key", max_folders)
    table.replace(rows(("a", 1), ("a", 2), ("b", 1), ("c", 1), ("e", 1)))
    table.upsert(
        rows(("a", 3), ("d", 1), ("d", 2)),
        "first",
        delete=rows(("b", None), ("e", None)),
    )
    table.upsert(rows(("b", 5), ("a", 4)), "second")
    table.upsert(rows(("d", 3)), "third")
    table.upsert(rows(("a", 3)), "first")
    assert sorted(table.read().collect()) == [("a", 4), ("b", 5), ("c", 1), ("d", 3)]
    assert sorted(StoredTable(spark, tmp_path).read().collect()) == sorted(
        table.read().collect()
    )
    assert len(table.manifest().folders) <= max_folders


def test_manifest_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def is_stored(table):
    return Folder(table.sparkSession, table.inputFiles()[0].rpartition("/")[0]).exists()


def test_materialize_step_deletes_only_its_intermediate_tables(spark):
    existing_df = materialize(spark.range(2))
    intermediate_dfs = []

    def step():
        intermediate_dfs.append(
            materialize_step(spark, lambda: materialize(existing_df))
        )
        intermediate_dfs.extend(side_by_side(spark, materialize, [existing_df]))
        return intermediate_dfs[0].union(intermediate_dfs[1])

    assert sorted(row.id for row in materialize_step(spark, step).collect()) == [
        0,
        0,
        1,
        1,
    ]
    assert [is_stored(table) for table in (existing_df, *intermediate_dfs)] == [
        True,
        False,
        False,
    ]


def test_working_tables_are_cleaned_up_on_error(spark):
    with pytest.raises(KeyError), working_tables(spark):
        intermediate_df = materialize(spark.range(1))
        raise KeyError
    assert not is_stored(intermediate_df) and is_stored(materialize(spark.range(1)))


def test_working_tables_are_cleaned_up_between_micro_batches(spark, tmp_path):
    spark.range(3, numPartitions=3).write.parquet(str(tmp_path / "feed"))
    stream_df = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(str(tmp_path / "feed"))
    )
    batch_dfs, stored_counts = [], []

    def record_batch(batch_df):
        batch_dfs.append(batch_df)
        stored_counts.append(sum(map(is_stored, batch_dfs)))

    process_available_batches(stream_df, str(tmp_path / "out"), record_batch)
    assert stored_counts == [1, 1, 1]


def test_staged_rows_are_not_visible_until_committed(spark, rows, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.replace(rows(("a", 1)))
    commit = table.stage(rows(("b", 2)), "second")
    assert table.read().collect() == [("a", 1)] and not table.has_batch("second")
    commit()
    assert table.read().collect() == [("b", 2)] and table.has_batch("second")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
