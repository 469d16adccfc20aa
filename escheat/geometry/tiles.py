"""Encode geometries and tiles in the Mapbox Vector Tile (MVT) format, version 2."""

from itertools import islice, pairwise

import numpy as np
import pyarrow as pa

from escheat.geometry.projection import to_web_mercator
from escheat.geometry.wkb import Outlines, offsets_of, owners_of

# Tile extent, and the clipping buffer around it that prevents visible seams, both in tile units.
EXTENT, MARGIN = 4096, 64
# MVT geometry types and drawing commands.
POINT, POLYGON = 1, 3
MOVE_TO_ONCE, _LINE_TO, _CLOSE_PATH = 9, 2, 15


def _next_point_indices(ring_ids: np.ndarray) -> np.ndarray:
    """Return the index of each point's successor in its ring, wrapping around at the end."""
    ring_starts = np.flatnonzero(np.diff(ring_ids, prepend=-1))
    next_indices = np.arange(1, len(ring_ids) + 1)
    next_indices[np.roll(ring_starts, -1) - 1] = ring_starts
    return next_indices


def _clip_rings(
    points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Clip all rings against each of the four sides of the buffered tile (Sutherland-Hodgman)."""
    for axis in (0, 1):
        for boundary, inward_sign in ((-MARGIN, 1), (EXTENT + MARGIN, -1)):
            distance = inward_sign * (points[:, axis] - boundary)
            next_indices = _next_point_indices(ring_ids)
            inside = distance >= 0
            crosses = inside != inside[next_indices]
            fraction = np.divide(
                distance,
                distance - distance[next_indices],
                out=np.zeros_like(distance),
                where=crosses,
            )
            intersections = points + fraction[:, None] * (points[next_indices] - points)
            keep = np.column_stack([inside, crosses]).ravel()
            points = np.hstack([points, intersections]).reshape(-1, 2)[keep]
            ring_ids = np.repeat(ring_ids, 2)[keep]
    return points, ring_ids


def _snap_to_grid(
    outlines: Outlines, points: np.ndarray, ring_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Snap points to the tile grid, dropping the resulting duplicate points and degenerate rings."""
    points = np.rint(points).astype(np.int64)
    differs_from_next = (points != points[_next_point_indices(ring_ids)]).any(axis=1)
    points = points[differs_from_next]
    ring_ids = ring_ids[differs_from_next]
    next_points = points[_next_point_indices(ring_ids)]
    signs = outlines.ring_signs()
    has_area = (
        np.bincount(
            ring_ids,
            points[:, 0] * next_points[:, 1] - next_points[:, 0] * points[:, 1],
            len(signs),
        )
        * signs
        > 0
    )
    keep = (has_area & has_area[outlines.shell_of_rings()])[ring_ids]
    return points[keep], ring_ids[keep]


def polygon_commands(
    outlines: Outlines, zoom: pa.Array, x: pa.Array, y: pa.Array
) -> pa.Array:
    """Return the MVT drawing commands for each geometry in its tile; empty if it isn't visible in that tile."""
    row_ids = owners_of(outlines.point_offsets())
    tile_origins = np.column_stack([x.to_numpy(), y.to_numpy()])
    tile_coords = (
        to_web_mercator(outlines.points) * 2.0 ** zoom.to_numpy()[row_ids, None]
        - tile_origins[row_ids]
    ) * EXTENT
    clipped = _clip_rings(
        outlines.with_points(tile_coords).oriented().points,
        owners_of(outlines.ring_offsets),
    )
    points, ring_ids = _snap_to_grid(outlines, *clipped)

    row_ids = outlines.outline_of_rings()[ring_ids]
    deltas = points - np.where(
        (np.diff(row_ids, prepend=-1) == 0)[:, None], np.roll(points, 1, axis=0), 0
    )
    is_ring_start = np.diff(ring_ids, prepend=-1) != 0
    command = np.where(
        is_ring_start,
        MOVE_TO_ONCE,
        (np.bincount(ring_ids)[ring_ids] - 1) << 3 | _LINE_TO,
    )
    encoded = np.column_stack(
        [command, (deltas << 1) ^ (deltas >> 63), np.full(len(ring_ids), _CLOSE_PATH)]
    )
    mask = np.column_stack(
        [
            is_ring_start | np.roll(is_ring_start, 1),
            np.ones_like(deltas, bool),
            np.roll(is_ring_start, -1),
        ]
    )
    counts = np.bincount(row_ids, mask.sum(axis=1), len(outlines))
    return pa.ListArray.from_arrays(
        offsets_of(counts), pa.array(encoded[mask], pa.int32())
    )


def _encode_varint(number: int) -> bytes:
    return (
        number.to_bytes()
        if number < 128
        else (number & 127 | 128).to_bytes() + _encode_varint(number >> 7)
    )


def _encode_varint_field(field_number: int, value: int) -> bytes:
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_bytes_field(field_number: int, payload: bytes) -> bytes:
    return (
        _encode_varint(field_number << 3 | 2) + _encode_varint(len(payload)) + payload
    )


def _encode_value(value: str | bool | int) -> bytes:
    if isinstance(value, str):
        return _encode_bytes_field(1, value.encode())
    return (
        _encode_varint_field(7, int(value))
        if isinstance(value, bool)
        else _encode_varint_field(6, (value << 1) ^ (value >> 63))
    )


def _encode_packed_varints(commands: pa.Array) -> list[bytes]:
    """Encode each list of integers as packed varints."""
    shifted = commands.flatten().to_numpy()[:, None] >> np.arange(
        0, 32, 7, dtype=np.int32
    )
    mask = (shifted > 0) | (np.arange(shifted.shape[1]) == 0)
    payload = (
        np.where(shifted > 127, shifted | 128, shifted)[mask].astype(np.uint8).tobytes()
    )
    byte_offsets = offsets_of(mask.sum(axis=1))[
        offsets_of(commands.value_lengths().to_numpy())
    ]
    return [payload[start:end] for start, end in pairwise(byte_offsets.tolist())]


def _encode_column_values(column: pa.Array) -> list[bytes | None]:
    dictionary_array = column.dictionary_encode()
    encoded = [*map(_encode_value, dictionary_array.dictionary.to_pylist()), None]
    return [
        encoded[index]
        for index in dictionary_array.indices.fill_null(-1).to_numpy().tolist()
    ]


def encode_tiles(layer_name: str, geometry_type: int, tiles: pa.Array) -> pa.Array:
    """Encode each list of features as a single-layer tile. A feature is a struct of properties followed by commands."""
    *properties, commands = tiles.flatten().flatten()
    features = zip(
        _encode_packed_varints(commands), *map(_encode_column_values, properties)
    )
    keys = b"".join(
        _encode_bytes_field(3, field.name.encode())
        for field in list(tiles.type.value_type)[:-1]
    )
    header = (
        _encode_varint_field(15, 2)
        + _encode_bytes_field(1, layer_name.encode())
        + _encode_varint_field(5, EXTENT)
        + keys
    )
    type_field = _encode_varint_field(3, geometry_type)

    def encode_tile(n_features: int) -> bytes:
        fields, value_indices = [header], {}
        for geometry, *property_values in islice(features, n_features):
            tags = (
                _encode_varint(key)
                + _encode_varint(value_indices.setdefault(v, len(value_indices)))
                for key, v in enumerate(property_values)
                if v
            )
            fields.append(
                _encode_bytes_field(
                    2,
                    _encode_bytes_field(2, b"".join(tags))
                    + type_field
                    + _encode_bytes_field(4, geometry),
                )
            )
        return _encode_bytes_field(
            3,
            b"".join(
                fields + [_encode_bytes_field(4, value) for value in value_indices]
            ),
        )

    return pa.array(map(encode_tile, tiles.value_lengths().to_pylist()), pa.binary())
