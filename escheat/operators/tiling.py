"""Build a vector tile pyramid from parcels, with one row per non-empty tile."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.geometry import tiles
from escheat.geometry.columns import on_outlines, web_mercator_box
from escheat.scratch import materialize

_TILE = ("zoom", "tile_x", "tile_y")
# An overview tile has 2^6 cells along each side.
_CELL_BITS = 6


def _encode_layer(
    features: DataFrame,
    layer: str,
    geom_type: int,
    properties: Sequence[str],
    n_parcels: Column,
) -> DataFrame:
    def encode_tiles(feature_lists: pa.Array) -> pa.Array:
        return tiles.encode_tiles(layer, geom_type, feature_lists)

    features_by_tile = features.groupBy(*_TILE).agg(
        n_parcels.alias("n_parcels"),
        F.sort_array(F.collect_list(F.struct(*properties, "commands"))).alias(
            "features"
        ),
    )
    return features_by_tile.select(
        *_TILE,
        F.lit(layer).alias("layer"),
        F.size("features").alias("n_features"),
        "n_parcels",
        F.arrow_udf(encode_tiles, "binary")("features").alias("tile"),
    )


def _overview_tiles(parcels: DataFrame, zooms: range) -> DataFrame:
    """Build tiles with one point per grid cell, aggregating the parcels whose bounding box centre is in that cell."""
    grid_zoom = zooms[-1] + _CELL_BITS
    cell_mask = (1 << _CELL_BITS) - 1
    cell_coords = [
        F.expr(
            f"floor((box.{axis}_min + box.{axis}_max) / 2 * {2**grid_zoom}) AS {axis}"
        )
        for axis in "xy"
    ]
    aggregates = {
        "n_parcels": "count(*)",
        "n_ancien": "count_if(deces_ancien)",
        "area_m2": "sum(contenance)",
    }
    cells = (
        parcels.groupBy(*cell_coords)
        .agg(*(F.expr(agg_expr).alias(name) for name, agg_expr in aggregates.items()))
        .withColumn("zoom", F.explode(F.lit(list(zooms))))
        .groupBy(
            "zoom",
            *(
                F.expr(f"shiftright({axis}, {zooms[-1]} - zoom) AS {axis}")
                for axis in "xy"
            ),
        )
        .agg(*(F.sum(name).alias(name) for name in aggregates))
    )
    # Zigzag encoding doubles the coordinates in commands, so the centre of cell i is at (2i + 1) cell widths.
    centre = ", ".join(
        f"int((2 * ({axis} & {cell_mask}) + 1) * {tiles.EXTENT >> _CELL_BITS})"
        for axis in "xy"
    )
    features = cells.selectExpr(
        "*",
        *(f"int(shiftright({axis}, {_CELL_BITS})) AS tile_{axis}" for axis in "xy"),
        f"array({tiles.MOVE_TO_ONCE}, {centre}) AS commands",
    )
    return _encode_layer(
        features, "overview", tiles.POINT, list(aggregates), F.sum("n_parcels")
    )


def _detail_tiles(
    parcels: DataFrame, zooms: range, properties: Sequence[str]
) -> DataFrame:
    """Build tiles of parcel polygons, clipping each parcel to every tile it intersects."""
    parcel_tiles = parcels.withColumn("zoom", F.explode(F.lit(list(zooms))))
    margin = tiles.MARGIN / tiles.EXTENT
    for axis in "xy":
        min_tile = f"int(greatest(box.{axis}_min * pow(2, zoom) - {margin}D, 0))"
        max_tile = (
            f"int(least(box.{axis}_max * pow(2, zoom) + {margin}D, pow(2, zoom) - 1))"
        )
        parcel_tiles = parcel_tiles.selectExpr(
            "*", f"explode(sequence({min_tile}, {max_tile})) AS tile_{axis}"
        )
    commands = on_outlines(tiles.polygon_commands, "array<int>", "geom", *_TILE)
    features = parcel_tiles.select(*_TILE, *properties, commands.alias("commands"))
    return _encode_layer(
        features.filter("size(commands) > 0"),
        "parcels",
        tiles.POLYGON,
        properties,
        F.count("*"),
    )


def build_tile_pyramid(
    parcels: DataFrame, properties: Sequence[str], detail_zoom: int, max_zoom: int
) -> DataFrame:
    """Build the non-empty tiles for zooms 0 to ``max_zoom`` from parcels with a usable geometry within the map bounds.

    Below ``detail_zoom`` a parcel is smaller than a pixel, so tiles hold per-cell aggregates; at that zoom and
    above they hold polygons with ``properties``. Geometries are clipped and encoded as drawing commands before
    the shuffle, so only what a tile displays is shuffled. ``properties`` must include ``id_par``,
    ``contenance`` and ``deces_ancien``, from which the aggregates are computed.
    """
    if not 0 < detail_zoom <= max_zoom <= 24:
        raise ValueError("zooms must satisfy 0 < detail_zoom <= max_zoom <= 24")
    with_bbox = parcels.select(
        *properties, "geom", web_mercator_box("geom").alias("box")
    )
    in_bounds = materialize(
        with_bbox.filter(
            "least(box.x_min, box.y_min) >= 0 AND greatest(box.x_max, box.y_max) < 1"
        )
    )
    detail = _detail_tiles(in_bounds, range(detail_zoom, max_zoom + 1), properties)
    return _overview_tiles(in_bounds, range(detail_zoom)).union(detail)
