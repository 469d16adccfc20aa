"""Assemble the boundary segments of a block of land into polygons."""

import math
import struct
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np

Point = tuple[float, float]
# Ordered points, one per row. A ring is a closed path.
Path = np.ndarray


def _left_turn_angle(previous: Point, current: Point, next_point: Point) -> float:
    """Return the signed turn angle at ``current``, positive to the left. A U-turn counts as the sharpest right turn."""
    in_x = current[0] - previous[0]
    in_y = current[1] - previous[1]
    out_x = next_point[0] - current[0]
    out_y = next_point[1] - current[1]
    angle = math.atan2(in_x * out_y - in_y * out_x, in_x * out_x + in_y * out_y)
    return -math.pi if angle > math.pi - 1e-6 else angle


def chain_edges(edges: Iterable[tuple[Point, Point]]) -> Iterator[Path]:
    """Chain the edges that start in one cell into paths, each ending at a junction, outside the cell or at its start."""
    successors, end_points = defaultdict(list), set()
    for start, end in edges:
        successors[start].append(end)
        end_points.add(end)
    next_by_point = {
        point: ends[0]
        for point, ends in successors.items()
        if len(ends) == 1 and point in end_points
    }
    start_edges = [
        (start, end)
        for start, ends in successors.items()
        if start not in next_by_point
        for end in ends
    ]
    while start_edges or next_by_point:
        path = list(start_edges.pop() if start_edges else next_by_point.popitem())
        while path[-1] in next_by_point:
            path.append(next_by_point.pop(path[-1]))
        yield np.array(path)


def _stitch_rings(paths: Iterable[Path]) -> Iterator[Path]:
    """Stitch paths into rings that don't self-touch, taking the leftmost turn at a junction to follow the interior."""
    paths_by_start = defaultdict(list)
    for path in paths:
        paths_by_start[tuple(path[0])].append(path)

    def close_ring(segments: list[Path]) -> Path:
        return np.concatenate(
            [*(segment[:-1] for segment in segments), segments[0][:1]]
        )

    for origin in list(paths_by_start):
        traversed, index_by_point, previous, current = [], {origin: 0}, origin, origin
        while candidates := paths_by_start[current]:
            path = candidates.pop(
                max(
                    range(len(candidates)),
                    key=lambda i: _left_turn_angle(previous, current, candidates[i][1]),
                )
            )
            traversed.append(path)
            previous, current = path[-2], tuple(path[-1])
            if current in index_by_point:
                traversed, cycle = (
                    traversed[: index_by_point[current]],
                    traversed[index_by_point[current] :],
                )
                yield close_ring(cycle)
                for segment in cycle[1:]:
                    del index_by_point[tuple(segment[0])]
            else:
                index_by_point[current] = len(traversed)
        # A traversal only ends away from its origin if the ring was unclosed in the source data.
        if sum(len(segment) - 1 for segment in traversed) > 1:
            yield close_ring([*traversed, np.array([current, origin])])


def _signed_area(ring: Path) -> float:
    x, y = (ring - ring[0]).T
    return float(x[:-1] @ y[1:] - x[1:] @ y[:-1]) / 2


def _shell_contains_hole(shell: Path, hole: Path) -> bool:
    """Test containment by ray casting from an edge midpoint, because a hole may touch its shell at a vertex."""
    x, y = (hole[0] + hole[1]) / 2
    crossing_edges = np.flatnonzero((shell[:-1, 1] > y) != (shell[1:, 1] > y))
    (x1, y1), (x2, y2) = shell[crossing_edges].T, shell[crossing_edges + 1].T
    return np.count_nonzero(x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 == 1


def polygons_from_paths(paths: Iterable[Path]) -> list[list[Path]]:
    """Build polygons, each a shell followed by its holes, from directed paths with the interior on their left."""
    rings = sorted(
        ((_signed_area(ring), ring) for ring in _stitch_rings(paths)),
        key=lambda area_and_ring: area_and_ring[0],
    )
    n_holes = min(sum(area <= 0 for area, _ in rings), len(rings) - 1)
    polygons = [[ring] for _, ring in rings[n_holes:]]
    for _, hole in rings[:n_holes]:
        enclosing_polygons = (
            polygon
            for polygon in polygons[:-1]
            if _shell_contains_hole(polygon[0], hole)
        )
        next(enclosing_polygons, polygons[-1]).append(hole)
    return polygons


def polygon_wkb(rings: list[Path]) -> bytes:
    """Encode a Polygon as big-endian WKB."""
    encoded_rings = (
        struct.pack(">I", len(ring)) + ring.astype(">f8").tobytes() for ring in rings
    )
    return struct.pack(">BII", 0, 3, len(rings)) + b"".join(encoded_rings)
