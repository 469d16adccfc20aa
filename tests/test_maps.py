"""Test the map outputs against a pure-Python geometry reference."""

import json
import math
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import TaskContext
from escheat.operators import borders
from escheat.operators.borders import dissolve
from escheat.session import temporary_settings
from tests import shapes
from tests.compare import group_rows, fetch_sql_rows
from tests.shapes import polygon, square


@pytest.fixture
def reported(tables):
    """Return the distinct parcels in the report."""
    return fetch_sql_rows(
        tables,
        """SELECT id_par, id_com || pre || section AS id_sec, geom, coalesce(max(dcntpa), 0) AS m2,
                  bool_or(gparbat = '1') IS TRUE AS built, bool_or(deces_ancien) AS ancien
           FROM parcel_lead GROUP BY ALL""",
    )


def totals(parcels, *columns):
    return len(parcels), *(
        sum(parcel[column] for parcel in parcels) for column in columns
    )


def border_lengths(parcels):
    edges = [
        (segment, parcel["id_par"])
        for parcel in parcels
        for segment in shapes.segments(parcel["geom"])
    ]
    lengths = Counter()
    for segment, group in group_rows(edges, lambda edge: edge[0]).items():
        for pair in permutations([parcel_id for _, parcel_id in group], 2):
            lengths[pair] += math.dist(*segment)
    return lengths


def test_dissolve_creates_holes_and_merges_only_adjacent_parcels(spark):
    estates = {
        "around": [
            square(x, y) for x in range(3) for y in range(3) if (x, y) != (1, 1)
        ],
        "corner": [square(0, 0), square(1, 1)],
        "offset": [square(0, 0), square(1, 0.5)],
        "twice": [square(0, 0), square(0, 0)],
    }
    rows = [
        (owner, str(i), polygon(ring))
        for owner, rings in estates.items()
        for i, ring in enumerate(rings)
    ]
    actual = dissolve(
        spark.createDataFrame(rows, "owner string, id_par string, geom binary"), "owner"
    ).collect()
    assert {
        row.owner: (
            [len(rings) for rings in shapes.parse_wkb(row.geom)],
            row.perimeter_m,
        )
        for row in actual
    } == {
        "around": ([2], 1600),
        "corner": ([1, 1], 800),
        "offset": ([1, 1], 800),
        "twice": ([1, 1], 0),
    }


def test_dissolve_distributes_large_estate_across_tasks(spark, tmp_path, monkeypatch):
    chain_cells = borders._chain_cells

    def chain_cells_spy(cells: pa.Array) -> pa.Array:
        (tmp_path / str(TaskContext.get().partitionId())).touch()
        return chain_cells(cells)

    monkeypatch.setattr(borders, "_chain_cells", chain_cells_spy)
    parcels = [
        ("A", f"{x} {y}", polygon(square(x, y)))
        for x in range(61)
        for y in range(61)
        if (x % 4, y % 4) != (1, 1)
    ]
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        [estate] = dissolve(
            spark.createDataFrame(parcels, "owner string, id_par string, geom binary"),
            "owner",
        ).collect()
    assert [len(rings) for rings in shapes.parse_wkb(estate.geom)] == [1 + 15 * 15]
    assert shapes.area(estate.geom) == len(parcels) * 10_000
    assert len(list(tmp_path.iterdir())) > 1


def test_segment_prefilter_keeps_all_matches_with_few_false_positives(spark):
    segments_df = spark.range(200_000).selectExpr(
        "double(id) AS x1", "0d AS y1", "id + 1d AS x2", "0d AS y2"
    )
    filtered_df = borders._prefilter_segments(
        segments_df, segments_df.filter("x1 % 100 = 0")
    )
    assert (
        filtered_df.filter("x1 % 100 = 0").count() == 2_000
        and filtered_df.count() < 2_020
    )
