"""Test the published layer files that external tools read from stable paths."""

import csv
import json
from datetime import date

import duckdb
import pyarrow.parquet as pq
import pytest

from escheat import Rules, Sources, schemas
from escheat.files import Folder
from escheat.plans import publishing, reports
from escheat.sources.catalog import scan
from escheat.sources.layers import LayerLayout, MapLayer
from tests import shapes
from tests.compare import assert_same_rows
from tests.tables import make_single_estate_tables, write_tables

LAYOUT = LayerLayout("key", "area", ["value"])


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "key string, value int"
    ).coalesce(1)


def read_as_external_reader(layer_dir):
    """Read the layer's current Parquet files with DuckDB, bypassing this library."""
    return duckdb.read_parquet(
        f"{layer_dir}/current/*/*.parquet", hive_partitioning=False
    ).fetchall()


def list_files_by_area(layer_dir):
    return {
        partition_dir.name: sorted(partition_dir.iterdir())
        for partition_dir in layer_dir.glob("current/*=*")
    }


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_update_rewrites_only_changed_partitions(spark, rows, tmp_path, file_format):
    layer = MapLayer(
        spark, tmp_path, LayerLayout("key", "area", ["value"], file_format)
    )
    unchanged_rows = [("001", 1), ("001", 1), (None, 1), ("", 1)]
    layer.publish(
        rows(*unchanged_rows, ("2A/é %", 1), ("003", 1), ("004", 1), ("004", 1))
    )
    files_before = list_files_by_area(tmp_path)

    updated_rows = [*unchanged_rows, ("2A/é %", 2), ("004", 1), ("005", None)]
    changes_df = layer.update(rows(*updated_rows)).filter("rewritten").drop("rewritten")
    assert_same_rows(
        changes_df.collect(),
        [("2A/é %", 1, 1, 1), ("003", 1, 0, 0), ("004", 2, 1, 0), ("005", 0, 1, 1)],
    )
    assert_same_rows(layer.read().collect(), updated_rows)
    unchanged_partitions = {
        area
        for area, files in list_files_by_area(tmp_path).items()
        if files == files_before.get(area)
    }
    assert unchanged_partitions == {"area=001", "area=unknown"}
    assert layer.read(["001"]).collect() == unchanged_rows[:2]

    version = layer.manifest().version
    assert layer.update(rows(*updated_rows)).filter("rewritten").isEmpty()
    assert layer.manifest().version == version


def test_republish_replaces_rows_without_deleting_files(spark, rows, tmp_path):
    layer = MapLayer(spark, tmp_path, LAYOUT)
    layer.publish(rows(("001", 1), ("002", 1)))
    (tmp_path / "current/_style.qml").write_text("somebody else's")
    layer.publish(rows(("002", 2), ("003", 2)))
    assert sorted(read_as_external_reader(tmp_path)) == [("002", 2), ("003", 2)]
    assert sorted(spark.read.parquet(layer.current).drop("area").collect()) == [
        ("002", 2),
        ("003", 2),
    ]
    assert (tmp_path / "current/_style.qml").exists()
    assert (
        len(list(tmp_path.rglob("*.parquet"))) == 4 and len(layer.unused_folders()) == 1
    )

    layer.publish(rows())
    assert not list_files_by_area(tmp_path) and layer.read().isEmpty()


@pytest.mark.parametrize("moves_made", [0, 1, 2, 3])
def test_recovers_from_interrupted_publish(
    spark, rows, tmp_path, monkeypatch, moves_made
):
    layer = MapLayer(spark, tmp_path, LAYOUT)
    original_move = Folder.move
    completed_moves = []
    layer.publish(rows(("001", 1), ("002", 1)))

    def failing_move(*args):
        if len(completed_moves) == moves_made:
            raise InterruptedError
        completed_moves.append(original_move(*args))

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", failing_move)
        layer.publish(rows(("002", 2), ("003", 2)))
    assert (
        sorted(layer.read().collect()) == [("002", 2), ("003", 2)]
        and not layer.unused_folders()
    )
    assert layer.update(rows(("002", 2), ("003", 2))).filter("rewritten").isEmpty()
    assert sorted(read_as_external_reader(tmp_path)) == [("002", 2), ("003", 2)]


def test_parcel_layer_is_partitioned_by_municipality_with_geometry_metadata(
    spark, awkward, tmp_path
):
    published_rows = publishing.publish_parcel_layer(spark, awkward, tmp_path).collect()
    assert set(list_files_by_area(tmp_path)) == {
        f"municipality={row.id_com}" for row in published_rows
    }
    assert_same_rows(read_as_external_reader(tmp_path), published_rows)
    geometry = json.loads((tmp_path / "current/_layer.json").read_text())["geometry"]
    assert (geometry["column"], geometry["geometry_type"], geometry["srid"]) == (
        "geom",
        "MultiPolygon",
        2154,
    )


@pytest.mark.parametrize("day", [date(2025, 6, 15), date(2026, 1, 2)])
def test_refresh_matches_full_rebuild_without_reading_register(
    spark, sample, tmp_path, day
):
    publishing.publish_parcel_layer(spark, sample, tmp_path)
    files_before = list_files_by_area(tmp_path)
    rules = Rules(as_of=day)
    sources_without_register = Sources(
        sample, {"personnes_deces": tmp_path / "nowhere"}
    )
    changes = publishing.refresh_parcel_layer(
        spark, sources_without_register, tmp_path, rules
    ).collect()

    deaths_df = scan(spark, sample, schemas.DEATHS)
    sources_with_notices = Sources(
        sample,
        {
            "personnes_deces": deaths_df.union(
                scan(spark, sample, schemas.NOTICES)[deaths_df.columns]
            )
        },
    )
    assert_same_rows(
        read_as_external_reader(tmp_path),
        reports.deceased_owner_parcels(spark, sources_with_notices, rules).collect(),
    )
    rewritten_partitions = {
        area
        for area, files in list_files_by_area(tmp_path).items()
        if files != files_before.get(area)
    }
    assert rewritten_partitions == {
        f"municipality={row.id_com}" for row in changes if row.rows_changed
    }
    assert 0 < len(rewritten_partitions) < len(changes)


def test_premises_layer_files_are_sorted_by_oldest_death_first(
    spark, awkward, tmp_path
):
    n_rows = publishing.publish_premises_layer(spark, awkward, tmp_path).count()
    for path in tmp_path.glob("current/department=*/*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records = list(csv.DictReader(file, delimiter=";"))
        priorities = [int(record["priorite"]) for record in records]
        assert priorities == sorted(priorities)
        assert {f"department={record['dep'] or 'unknown'}" for record in records} == {
            path.parent.name
        }
        n_rows -= len(records)
    assert n_rows == 0


def test_geoparquet_export_writes_both_reports_with_geo_metadata_in_every_file(
    spark, awkward, tmp_path
):
    actual = publishing.export_geoparquet_layers(spark, awkward, tmp_path).collect()
    expected = []
    for layer, key_col, job in (
        ("parcels", "id_par", reports.deceased_owner_parcels),
        ("premises", "id_local", reports.deceased_owner_premises),
    ):
        report_rows, exported_table = job(spark, awkward).collect(), pq.read_table(
            tmp_path / layer / "current"
        )
        assert_same_rows(
            [row.values() for row in exported_table.drop_columns("bbox").to_pylist()],
            report_rows,
        )
        for row in report_rows:
            bbox = (
                shapes.box(vertices)
                if (vertices := shapes.points(row.geom))
                else [None] * 4
            )
            expected.append(
                (
                    layer,
                    row[key_col],
                    row.id_com,
                    row.date_deces,
                    row.geom,
                    *bbox,
                    "MultiPolygon",
                    2154,
                )
            )
    assert_same_rows(actual, expected)

    for path in tmp_path.glob("*/current/*.parquet"):
        geo_metadata = json.loads(pq.read_metadata(path).metadata[b"geo"])
        column_metadata = geo_metadata["columns"][geo_metadata["primary_column"]]
        assert (
            geo_metadata["version"],
            column_metadata["encoding"],
            column_metadata["crs"]["id"],
        ) == ("1.1.0", "WKB", {"authority": "EPSG", "code": 2154})
        assert column_metadata["covering"] == {
            "bbox": {
                field.name: ["bbox", field.name]
                for field in pq.read_schema(path).field("bbox").type
            }
        }


def test_empty_geoparquet_export_overwrites_previous_rows(spark, empty, tmp_path):
    output_dir = tmp_path / "the layers"
    assert (
        publishing.export_geoparquet_layers(
            spark,
            write_tables(tmp_path / "in", **make_single_estate_tables()),
            output_dir,
        ).count()
        == 2
    )
    assert publishing.export_geoparquet_layers(spark, empty, output_dir).isEmpty()
    exported_table = pq.read_table(output_dir / "parcels/current")
    assert (exported_table.num_rows, exported_table.column_names) == (
        0,
        [*schemas.PARCEL_REPORT.names, "bbox"],
    )
