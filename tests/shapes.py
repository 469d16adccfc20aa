"""Pure-Python geometry helpers for building WKB test data and verifying results by brute force."""

import struct
from itertools import pairwise

POINT = struct.pack("<BIdd", 1, 1, 700000, 6600000)


def square(column, row, size=1, cell_size=100.0):
    """Return a counterclockwise square ring on a grid near the Lambert-93 origin."""
    corners = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
    return [
        (699_500 + (column + x) * cell_size, 6_599_500 + (row + y) * cell_size)
        for x, y in corners
    ]


def polygon(*rings, order="<"):
    body = b"".join(
        struct.pack(f"{order}I{2 * len(ring)}d", len(ring), *sum(ring, ()))
        for ring in rings
    )
    return struct.pack(f"{order}BII", order == "<", 3, len(rings)) + body


def multipolygon(*polygons, order="<"):
    return struct.pack(f"{order}BII", order == "<", 6, len(polygons)) + b"".join(
        polygons
    )


def parse_wkb(wkb):
    """Parse a WKB Polygon or MultiPolygon into a list of rings per polygon. Return None for any other input."""
    offset = 0

    def read_values(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, wkb, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_geometry(allowed_types):
        order = {0: ">", 1: "<"}[read_values("B")[0]]
        geometry_type, count = read_values(f"{order}II")
        if geometry_type not in allowed_types:
            raise KeyError(geometry_type)
        if geometry_type == 6:
            return [read_geometry({3})[0] for _ in range(count)]
        return [
            [
                [read_values(f"{order}dd") for _ in range(read_values(f"{order}I")[0])]
                for _ in range(count)
            ]
        ]

    try:
        polygons = read_geometry({3, 6})
    except (KeyError, TypeError, struct.error):
        return None
    return polygons if offset == len(wkb) else None


def points(wkb):
    return [point for rings in parse_wkb(wkb) or [] for ring in rings for point in ring]


def box(vertices):
    xs, ys = zip(*vertices)
    return min(xs), min(ys), max(xs), max(ys)


def segments(wkb):
    rings = [ring for polygon_rings in parse_wkb(wkb) or [] for ring in polygon_rings]
    return {
        tuple(sorted(endpoints))
        for ring in rings
        for endpoints in pairwise(ring)
        if endpoints[0] != endpoints[1]
    }


def signed_area(ring):
    translated = [(x - ring[0][0], y - ring[0][1]) for x, y in ring]
    return sum(x1 * y2 - x2 * y1 for (x1, y1), (x2, y2) in pairwise(translated)) / 2


def area(wkb):
    return sum(
        abs(signed_area(ring)) * (-1 if i else 1)
        for rings in parse_wkb(wkb)
        for i, ring in enumerate(rings)
    )
