"""Parcel adjacency and dissolve. Neighbours share their border vertices, so finding them is an equi-join."""

from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escheat.functions.outlines import EMPTY_MULTIPOLYGON, GEOMETRY_METADATA
from escheat.geometry.columns import SEGMENT, outline_measures, outline_segments
from escheat.geometry.rings import chain_edges, polygon_wkb, polygons_from_paths
from escheat.operators.components import linked_groups, with_component_id
from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

CELL_M = 1_000.0
# Caps the Bloom filter at 2^21 rows of 64 bits, regardless of input size. Saturation only adds false positives.
_SIEVE_BITS = 27
_LENGTH = "hypot(x2 - x1, y2 - y1)"


def explode_parcel_segments(parcels: DataFrame, *columns: str) -> DataFrame:
    """Return one row per parcel and distinct segment of its ``geom``, with the given parcel columns."""
    with_segments = parcels.select(*columns, outline_segments("geom").alias("segments"))
    return with_segments.select(*columns, F.inline("segments"))


def _prefilter_segments(segments: DataFrame, targets: DataFrame) -> DataFrame:
    """Keep the segments in ``targets``, plus some false positives, using a broadcast Bloom filter."""
    bit_index = F.shiftrightunsigned(F.xxhash64(*SEGMENT), 64 - _SIEVE_BITS)
    word = F.shiftright(bit_index, 6).alias("_word")
    bit = (bit_index % 64).cast("int")
    bloom_filter = targets.groupBy(word).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias(
            "_bits"
        )
    )
    candidates = (
        segments.select("*", word)
        .join(F.broadcast(bloom_filter), "_word")
        .filter(F.getbit("_bits", bit) == 1)
    )
    return candidates.select(*segments.columns)


def shared_borders(reported: DataFrame, parcels: DataFrame) -> DataFrame:
    """Return each ``reported`` parcel's neighbours in ``parcels``, with the length of each shared border.

    ``reported`` should be materialized. All geometries are decoded once, and only the segments likely to belong
    to a reported parcel are shuffled.
    """
    targets = materialize(
        explode_parcel_segments(reported, "id_par").select("id_par", *SEGMENT)
    )
    candidates = _prefilter_segments(
        explode_parcel_segments(parcels, "id_par").selectExpr(
            "id_par AS id_voisin", *SEGMENT
        ),
        targets,
    )
    shared_segments = skew_join(targets, candidates, SEGMENT).filter(
        "id_par != id_voisin"
    )
    borders = shared_segments.groupBy("id_par", "id_voisin").agg(
        F.expr(f"sum({_LENGTH}) AS border_m")
    )
    flagged = skew_join(
        borders,
        reported.selectExpr("id_par AS id_voisin", "true AS reported"),
        ["id_voisin"],
        "left",
    )
    return flagged.selectExpr(
        "id_par", "id_voisin", "border_m", "reported IS true AS voisin_reported"
    )


def _chain_cells(borders: pa.Array) -> pa.Array:
    """Chain each list of directed edges into paths, serialized as bytes."""
    x1, y1, x2, y2 = (values.to_pylist() for values in borders.flatten().flatten())
    edges = zip(zip(x1, y1), zip(x2, y2))
    cells = (islice(edges, size) for size in borders.value_lengths().to_pylist())
    return pa.array(
        [[path.tobytes() for path in chain_edges(cell)] for cell in cells],
        pa.list_(pa.binary()),
    )


def _build_block_polygons(blocks: pa.Array) -> pa.Array:
    """Convert each list of serialized paths to the WKB polygons that they bound."""
    block_paths = (
        [np.frombuffer(path).reshape(-1, 2) for path in block.as_py()]
        for block in blocks
    )
    return pa.array(
        [[*map(polygon_wkb, polygons_from_paths(paths))] for paths in block_paths],
        pa.list_(pa.binary()),
    )


def _boundary_segments(parcels: DataFrame, owner_col: str) -> DataFrame:
    """Return the boundary segments of each contiguous ``block`` of an owner's parcels.

    Adjacent parcels traverse their shared segment in opposite directions, so it cancels out. Overlapping
    parcels traverse it in the same direction, so it is kept once per parcel, with ``is_border`` false.
    """
    holding_key = F.to_json(F.array(owner_col, "id_par"))
    segments = materialize(
        explode_parcel_segments(
            parcels.withColumn("holding", holding_key), owner_col, "holding"
        )
    )
    blocks = linked_groups(segments, "holding", [owner_col, *SEGMENT], "block")
    n_cancelled = "if(count(*) = 1, 0, least(sum(forward), sum(backward)))"
    return (
        with_component_id(segments, blocks)
        .groupBy(owner_col, "block", *SEGMENT)
        .agg(
            F.expr("count(*) = 1 AS is_border"),
            F.expr(f"int(sum(forward) - {n_cancelled}) AS forward"),
            F.expr(f"int(sum(backward) - {n_cancelled}) AS backward"),
        )
        .filter("forward + backward > 0")
    )


def _build_multipolygons(
    boundary: DataFrame, owner_col: str, cell_size_m: float
) -> DataFrame:
    """Build each owner's ``geom`` by appending the polygons of all their blocks to a big-endian WKB header."""
    forward = "array_repeat(struct(x1, y1, x2, y2), forward)"
    backward = "array_repeat(struct(x2 AS x1, y2 AS y1, x1 AS x2, y1 AS y2), backward)"
    directed_edges = boundary.selectExpr(
        owner_col, "block", f"inline({forward} || {backward})"
    )
    cell_keys = (
        owner_col,
        "block",
        F.floor(F.col("x1") / cell_size_m),
        F.floor(F.col("y1") / cell_size_m),
    )
    cells = directed_edges.groupBy(*cell_keys).agg(
        F.sort_array(F.collect_list(F.struct(*SEGMENT))).alias("edges")
    )
    with_paths = cells.withColumn(
        "paths",
        F.arrow_udf(_chain_cells, "array<binary>").asNondeterministic()("edges"),
    )
    blocks = with_paths.groupBy(owner_col, "block").agg(
        F.expr("sort_array(flatten(collect_list(paths))) AS paths")
    )
    with_polygons = blocks.withColumn(
        "polygons",
        F.arrow_udf(_build_block_polygons, "array<binary>").asNondeterministic()(
            "paths"
        ),
    )
    wkb_header = "X'0000000006', unhex(lpad(hex(count(*)), 8, '0'))"
    return (
        with_polygons.select(owner_col, F.explode("polygons").alias("polygon"))
        .groupBy(owner_col)
        .agg(
            F.expr(
                f"concat({wkb_header}, listagg(polygon) WITHIN GROUP (ORDER BY polygon)) AS geom"
            )
        )
    )


def dissolve(
    parcels: DataFrame, owner_col: str, cell_size_m: float = CELL_M
) -> DataFrame:
    """Dissolve each owner's usable parcel geometries along their shared segments.

    Interior borders cancel out in an aggregation. The remaining segments are chained into paths in parallel,
    per square grid cell of ``cell_size_m`` metres. A block's paths are then stitched by their endpoints
    alone, so no group ever holds more than the vertices of the final geometry.

    Returns:
        ``owner_col``, ``n_parcels``, ``perimeter_m``, ``area_m2`` and the MultiPolygon ``geom``.
    """
    with_area = parcels.select(
        owner_col, "id_par", "geom", outline_measures("geom")["area"].alias("area")
    )
    valid_parcels = materialize(with_area.filter("area IS NOT NULL"))
    boundary = materialize(_boundary_segments(valid_parcels, owner_col))
    totals = (
        union_all([valid_parcels, boundary.filter("is_border")])
        .groupBy(owner_col)
        .agg(
            F.expr("count(area) AS n_parcels"),
            F.expr(f"coalesce(sum({_LENGTH}), 0) AS perimeter_m"),
            F.expr("sum(area) AS area_m2"),
        )
    )
    geom = F.coalesce("geom", F.expr(EMPTY_MULTIPOLYGON)).alias(
        "geom", metadata=GEOMETRY_METADATA
    )
    return totals.join(
        _build_multipolygons(boundary, owner_col, cell_size_m), owner_col, "left"
    ).select(*totals.columns, geom)
