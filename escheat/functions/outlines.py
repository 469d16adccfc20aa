"""Validate parcel geometries and convert them to MultiPolygons, working directly on WKB bytes.

Spark's native geometry type doesn't support Lambert-93, so geometries stay binary. The functions take
the name of a binary column; byte offsets are 1-based.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.schemas import LAMBERT_93

# Byte order mark and geometry type, little-endian then big-endian.
_POLYGON_HEADERS = "(X'0103000000', X'0000000003')"
_MULTIPOLYGON_HEADERS = "(X'0106000000', X'0000000006')"
_SINGLE_PART_MULTIPOLYGON_HEADER = "X'010600000001000000'"
EMPTY_MULTIPOLYGON = "X'010600000000000000'"

GEOMETRY_METADATA = {
    "encoding": "WKB",
    "geometry_type": "MultiPolygon",
    "srid": LAMBERT_93,
}


def require_srid(srid: int) -> None:
    """Raise unless the declared SRID is Lambert-93. WKB carries no SRID, and geometries are not reprojected."""
    if srid != LAMBERT_93:
        raise ValueError(
            f"outlines must be in SRID {LAMBERT_93}, but are declared as SRID {srid}"
        )


def _read_count_sql(wkb: str, offset: str, header_offset: str, item_bytes: int) -> str:
    """Build SQL that reads the count at ``offset``, using the byte order of the geometry at ``header_offset``.

    The count is capped at one more than the buffer can hold, so corrupt input can't cause a large allocation.
    """
    reversed_bytes = ", ".join(
        f"substr({wkb}, {offset} + {byte}, 1)" for byte in (3, 2, 1, 0)
    )
    big_endian = f"if(substr({wkb}, {header_offset}, 1) = X'01', concat({reversed_bytes}), substr({wkb}, {offset}, 4))"
    return f"int(least(bigint(conv(hex({big_endian}), 16, 10)), length({wkb}) div {item_bytes} + 1))"


def _polygon_end_offset_sql(wkb: str, start: str) -> str:
    """Build SQL for the offset after the Polygon at ``start``; null or out of bounds if it is missing or truncated."""
    ring_end = f"if(ring <= length({wkb}), ring + 4 + 16 * {_read_count_sql(wkb, 'ring', start, 16)}, NULL)"
    rings = f"array_repeat(0, {_read_count_sql(wkb, f'{start} + 5', start, 4)})"
    polygon_end = f"aggregate({rings}, {start} + 9, (ring, unused) -> {ring_end})"
    return f"if(substr({wkb}, {start}, 5) IN {_POLYGON_HEADERS}, {polygon_end}, NULL)"


def is_complete_polygonal_wkb(column: str) -> Column:
    """Return whether the WKB is a 2-D Polygon or MultiPolygon whose length matches its declared counts; never null."""
    wkb = f"`{column}`"
    polygons = f"array_repeat(0, {_read_count_sql(wkb, '6', '1', 9)})"
    multipolygon_end = f"aggregate({polygons}, 10, (piece, ignored) -> {_polygon_end_offset_sql(wkb, 'piece')})"
    end = f"if(substr({wkb}, 1, 5) IN {_MULTIPOLYGON_HEADERS}, {multipolygon_end}, {_polygon_end_offset_sql(wkb, '1')})"
    return F.expr(f"coalesce({end} = length({wkb}) + 1, false)")


def is_polygon(column: str) -> Column:
    """Return whether the WKB starts with a 2-D Polygon header."""
    return F.expr(f"substr(`{column}`, 1, 5) IN {_POLYGON_HEADERS}")


def to_multipolygon(column: str) -> Column:
    """Wrap a Polygon in a MultiPolygon without changing its coordinates. Other values pass through unchanged."""
    wrapped = F.expr(
        f"if(length(`{column}`) = 9, {EMPTY_MULTIPOLYGON}, concat({_SINGLE_PART_MULTIPOLYGON_HEADER}, `{column}`))"
    )
    return F.when(is_polygon(column), wrapped).otherwise(F.col(column))


def require_multipolygon(
    column: str, srid: int, parcel_id_column: str = "id_par"
) -> Column:
    """Convert the geometry to a MultiPolygon, preserving nulls. An invalid value fails the job with the parcel id.

    The pushdown barrier stops a downstream filter on the geometry from pushing the check below a join, where
    it would fail on parcels that aren't reported.
    """
    require_srid(srid)
    error_message = F.format_string(
        "the outline of parcel %s is not a 2-D Polygon or MultiPolygon",
        parcel_id_column,
    )
    is_valid = F.isnull(column) | is_complete_polygonal_wkb(column)
    return with_pushdown_barrier(
        F.when(is_valid, to_multipolygon(column)).otherwise(
            F.raise_error(error_message)
        )
    )
