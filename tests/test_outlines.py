"""Test parsing, validation and area calculation of parcel outlines."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from escheat import Sources
from escheat.functions.outlines import is_complete_polygonal_wkb
from escheat.geometry.rings import chain_edges, polygon_wkb, polygons_from_paths
from escheat.plans.quality import parcel_area_mismatches, validate_parcel_outlines
from escheat.sources.store import StoredTable
from tests import shapes
from tests.compare import assert_same_rows, group_rows, least_reachable, fetch_sql_rows
from tests.shapes import multipolygon, polygon, square


def make_corrupted_outlines():
    """Return synthetic WKB outlines, plus copies truncated at every length and copies with one byte overwritten."""
    rng = random.Random(5)
    with_hole = polygon(square(0, 0, 3), square(1, 1), order=">")
    intact = [
        polygon(square(0, 0)),
        with_hole,
        multipolygon(with_hole, polygon(), polygon(square(5, 5), []), order=">"),
    ]
    truncated = [wkb[:length] for wkb in intact for length in range(len(wkb))]
    overwritten = [
        wkb[:pos] + bytes([value]) + wkb[pos + 1 :]
        for wkb in intact
        for pos in range(22)
        for value in (0, 1, 6, 255)
    ]
    values = [
        None,
        polygon(),
        multipolygon(),
        multipolygon(multipolygon()),
        *intact,
        *truncated,
        *overwritten,
    ]
    return rng.sample(values, len(values))


def test_wkb_completeness_check_matches_reference_parser(spark):
    df = spark.createDataFrame(zip(make_corrupted_outlines()), "geom binary").select(
        "geom", is_complete_polygonal_wkb("geom")
    )
    assert [
        geom
        for geom, is_complete in df.collect()
        if is_complete != (shapes.parse_wkb(geom) is not None)
    ] == []


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(st.booleans(), min_size=49, max_size=49))
def test_border_edges_form_one_simple_polygon_per_connected_component(cell_mask):
    cells = {divmod(i, 7) for i, is_filled in enumerate(cell_mask) if is_filled}
    cell_by_edge = {
        (a, b): cell for cell in cells for a, b in zip(square(*cell), square(*cell)[1:])
    }
    border_edges = sorted(
        edge for edge in cell_by_edge if edge[::-1] not in cell_by_edge
    )
    root_by_cell = least_reachable(
        cells,
        [
            (cell, cell_by_edge[edge[::-1]])
            for edge, cell in cell_by_edge.items()
            if edge[::-1] in cell_by_edge
        ],
    )

    edge_groups = group_rows(
        border_edges, lambda edge: (edge[0][0] // 250, edge[0][1] // 250)
    ).values()
    polygons = polygons_from_paths(
        path for edges in edge_groups for path in chain_edges(edges)
    )
    rings = [[*map(tuple, ring.tolist())] for poly in polygons for ring in poly]
    assert (
        sorted(edge for ring in rings for edge in zip(ring, ring[1:])) == border_edges
    )
    assert all(len(set(ring)) == len(ring) - 1 for ring in rings)
    expected_areas = [
        list(root_by_cell.values()).count(root) * 10_000
        for root in set(root_by_cell.values())
    ]
    assert sorted(shapes.area(polygon_wkb(poly)) for poly in polygons) == sorted(
        expected_areas
    )


def test_validation_wraps_keeps_or_quarantines(spark, tables, tmp_path):
    def get_expected_result(wkb):
        if shapes.parse_wkb(wkb) is None:
            return "missing" if wkb is None else "rejected", None
        if 6 in wkb[1:5]:
            return "kept", wkb
        return "wrapped", multipolygon(wkb) if len(wkb) > 9 else multipolygon()

    parcels = [
        (row["id_par"], row["geom"]) for row in fetch_sql_rows(tables, "FROM parcelle")
    ]
    validated_df = validate_parcel_outlines(spark, tables, tmp_path)
    assert_same_rows(
        validated_df.collect(),
        [(parcel_id, *get_expected_result(wkb)) for parcel_id, wkb in parcels],
    )
    rejected = [
        (parcel_id, wkb)
        for parcel_id, wkb in parcels
        if get_expected_result(wkb)[0] == "rejected"
    ]
    assert rejected
    assert_same_rows(StoredTable(spark, tmp_path).read().collect(), rejected)

    rerun_input_df = validated_df.selectExpr(
        "id_par",
        "geom",
        *(f"'' AS {name}" for name in ("id_com", "parcelle", "section", "pre")),
    )
    revalidated_df = validate_parcel_outlines(
        spark, Sources(tables={"parcelle": rerun_input_df})
    )
    assert_same_rows(
        revalidated_df.drop("status").collect(), validated_df.drop("status").collect()
    )


def test_validation_rejects_unsupported_srid(spark, awkward):
    with pytest.raises(ValueError, match="SRID 3857"):
        validate_parcel_outlines(spark, Sources(awkward, srid=3857))


def test_area_mismatches(spark, tables):
    tax_rows = fetch_sql_rows(
        tables,
        "SELECT DISTINCT id_par, dcntpa, geom FROM nb_10_parcelle JOIN parcelle USING (id_par)",
    )
    areas = [
        (row["id_par"], row["dcntpa"], shapes.area(row["geom"]))
        for row in tax_rows
        if shapes.points(row["geom"])
    ]
    expected = [
        (parcel_id, tax_m2, geom_m2, geom_m2 / tax_m2)
        for parcel_id, tax_m2, geom_m2 in areas
        if tax_m2 and abs(geom_m2 - tax_m2) > tax_m2 / 10
    ]
    assert_same_rows(parcel_area_mismatches(spark, tables).collect(), expected)
