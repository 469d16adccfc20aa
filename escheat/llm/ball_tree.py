"""A ball tree for exact inner-product search over a bounded number of sparse, positive integer vectors.

Each node is a ball around the centroid c of its vectors (Ram and Gray, 2012). For a query q with non-negative weights
and any vector d in the ball, dot(q, d) <= dot(q, c) + |q| |max(d - c, 0)|. Sparsity tightens this bound in three ways:
only coordinates where d exceeds c contribute to the radius, only those where c is nonzero contribute to |q|, and none
of a node's n vectors exceeds n * c in any coordinate. Each node has a Euclidean radius and a max-norm radius, each set
by its farthest vector, and the tighter bound is used. Radii are measured from the integer centroid and rounded up.

Vectors are ordered so that each node covers a contiguous range, and entries are sorted by coordinate, then position.
Any centroid coordinate can therefore be derived from the difference of two prefix sums, so centroids are not stored.
"""

import heapq
import math
from bisect import insort
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np

from escheat.llm.arrow_texts import lengths_to_offsets

FANOUT = 8
# The margin exceeds the relative error of a floating-point sum of up to 2**32 positive numbers.
_ROUND_UP_FACTOR = 1 + 2.0**-20
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SKETCH_COORDINATES = 48
_SPLIT_STEPS = 4
# Limit on nodes times query terms per search step, to bound intermediate array sizes.
_LOOKUPS_PER_STEP = 2_048


def _bisect(sketch: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order vectors by recursive bisection with balanced 2-means, seeded with the vector farthest from the mean."""
    if len(indices) <= FANOUT:
        return indices
    centered = sketch[indices] - sketch[indices].mean(0)
    split = 1 << (len(indices) - 1).bit_length() - 1
    direction = centered[np.argmax((centered**2).sum(1))]
    for _ in range(_SPLIT_STEPS):
        order = np.argsort(np.einsum("ij,j->i", centered, direction), kind="stable")
        direction = centered[order[split:]].mean(0)
    return np.concatenate(
        [
            _bisect(sketch, indices[order[:split]]),
            _bisect(sketch, indices[order[split:]]),
        ]
    )


def compute_tree_order(
    vector_ids: np.ndarray, coordinates: np.ndarray, values: np.ndarray, n_vectors: int
) -> np.ndarray:
    """Return an ordering that groups similar vectors into the same node, based on the most frequent coordinates.

    Results are exact for any ordering. A good one reduces node radii, which improves pruning.
    """
    frequencies = np.bincount(coordinates)
    sketch_columns = np.full(len(frequencies), -1)
    top_coordinates = np.argsort(-frequencies, kind="stable")[:_SKETCH_COORDINATES]
    sketch_columns[top_coordinates] = np.arange(len(top_coordinates))
    in_sketch = sketch_columns[coordinates] >= 0
    sketch = np.zeros((n_vectors, len(top_coordinates)))
    sketch[vector_ids[in_sketch], sketch_columns[coordinates[in_sketch]]] = values[
        in_sketch
    ]
    return _bisect(sketch, np.arange(n_vectors))


def encode_entry_keys(coordinates: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Pack entries into integer keys that sort by coordinate, then by vector position."""
    return coordinates.astype(np.int64) << _POSITION_BITS | positions


@dataclass
class TopKHeap:
    """A min-heap of the top ``size`` results for one query, stored as (score, tiebreaker) tuples."""

    size: int
    heap: list[tuple] = field(default_factory=list)

    @property
    def floor(self) -> int:
        """The minimum score needed to enter the heap. A tie with the worst result can still win on its tiebreaker."""
        return self.heap[0][0] if len(self.heap) == self.size else 1

    def offer(self, result: tuple) -> None:
        (heapq.heappush if len(self.heap) < self.size else heapq.heappushpop)(
            self.heap, result
        )


class BallTree:
    """A ball tree over entries with sorted ``keys``. Node i at height h covers the i-th block of FANOUT^h vectors.

    Attributes:
        radii: one two-row array per height, starting at 1, with the Euclidean and max-norm radius of each node.
    """

    def __init__(
        self,
        keys: np.ndarray,
        values: np.ndarray,
        n_vectors: int,
        radii: list[np.ndarray] | None = None,
    ):
        self._keys = keys
        self._running = lengths_to_offsets(values)
        self._n_vectors = n_vectors
        self._height = next(
            height for height in range(1, _POSITION_BITS) if FANOUT**height >= n_vectors
        )
        self.radii = (
            [self._measure(values, height) for height in range(1, self._height)]
            if radii is None
            else radii
        )

    def _measure(self, values: np.ndarray, height: int) -> np.ndarray:
        width = FANOUT**height
        positions = self._keys & _POSITION_MASK
        offsets = np.flatnonzero(
            np.diff(self._keys - positions % width, prepend=-1, append=-1)
        )
        sizes = np.minimum(
            width, self._n_vectors - positions[offsets[:-1]] // width * width
        )
        excess = np.maximum(
            values
            - np.repeat(np.diff(self._running[offsets]) // sizes, np.diff(offsets)),
            0,
        ).astype(float)
        distances = np.zeros((2, self._n_vectors))
        distances[0] = np.ceil(
            np.sqrt(np.bincount(positions, excess**2, self._n_vectors))
            * _ROUND_UP_FACTOR
        )
        np.maximum.at(distances[1], positions, excess)
        return np.maximum.reduceat(distances, range(0, self._n_vectors, width), axis=1)

    def _child_numbers(self, height: int, nodes: int | list[int]) -> np.ndarray:
        child_ids = np.reshape(nodes, (-1, 1)) * FANOUT + np.arange(FANOUT)
        return child_ids[child_ids * FANOUT ** (height - 1) < self._n_vectors]

    def _scores(
        self, coordinates: np.ndarray, weights: np.ndarray, leaves: int | list[int]
    ) -> np.ndarray:
        """Return the exact score of each vector in ``leaves``. A leaf's entries for one coordinate are contiguous."""
        leaf_starts = np.reshape(leaves, (-1, 1)) * FANOUT
        ranges = self._keys.searchsorted(
            encode_entry_keys(coordinates[:, None, None], leaf_starts + [0, FANOUT])
        )
        term_idx, leaf_idx = np.nonzero(ranges[..., 1] > ranges[..., 0])
        starts, ends = ranges[term_idx, leaf_idx].T
        range_idx = np.repeat(np.arange(len(starts)), ends - starts)
        entry_idx = (
            np.arange(len(range_idx)) + (ends - np.cumsum(ends - starts))[range_idx]
        )
        products = weights[term_idx][range_idx] * (
            self._running[entry_idx + 1] - self._running[entry_idx]
        )
        scores = np.zeros(len(leaf_starts) * FANOUT, np.int64)
        np.add.at(
            scores,
            leaf_idx[range_idx] * FANOUT
            + (self._keys[entry_idx] & _POSITION_MASK) % FANOUT,
            products,
        )
        return scores[(leaf_starts + np.arange(FANOUT) < self._n_vectors).ravel()]

    def children(
        self,
        coordinates: np.ndarray,
        weights: np.ndarray,
        height: int,
        nodes: int | list[int],
    ) -> np.ndarray:
        """Return an upper bound on the query score for each child of ``nodes``, or exact scores if they are leaves."""
        if height == 1:
            return self._scores(coordinates, weights, nodes)
        offsets = (
            np.reshape(nodes, (-1, 1)) * FANOUT + np.arange(FANOUT + 1)
        ) * FANOUT ** (height - 1)
        sizes = np.diff(np.minimum(offsets, self._n_vectors))
        prefix_sums = self._running[
            self._keys.searchsorted(
                encode_entry_keys(coordinates[:, None, None], offsets)
            )
        ]
        sums = np.diff(prefix_sums)[:, sizes > 0]
        euclidean_radii, max_norm_radii = self.radii[height - 2][
            :, self._child_numbers(height, nodes)
        ]
        centroids = sums // sizes[sizes > 0]
        max_excess = np.minimum(sums - centroids, max_norm_radii.astype(np.int64))
        excess_bound = np.minimum(
            np.sqrt(weights**2 @ (max_excess > 0)) * euclidean_radii,
            weights @ max_excess,
        )
        return weights @ centroids + np.ceil(excess_bound * _ROUND_UP_FACTOR).astype(
            np.int64
        )

    def search(
        self,
        coordinates: np.ndarray,
        weights: np.ndarray,
        tiebreakers: list,
        top_k: TopKHeap,
    ) -> int:
        """Run a best-first search, offering ``top_k`` every vector that could qualify.

        Early steps expand few nodes so that the pruning threshold rises quickly. Later steps expand larger batches.
        On equal scores, the greater value in ``tiebreakers`` wins. Returns the number of vectors scored.
        """
        frontier, n_scored, batch_size = [(-math.inf, self._height, 0)], 0, 1
        while frontier and -frontier[0][0] >= (threshold := top_k.floor):
            nodes_by_height = defaultdict(list)
            for bound, height, node in (
                heapq.heappop(frontier) for _ in range(min(batch_size, len(frontier)))
            ):
                if -bound >= threshold:
                    insort(nodes_by_height[height], node)
            for height, nodes in sorted(nodes_by_height.items()):
                bounds = self.children(coordinates, weights, height, nodes)
                candidates = np.column_stack(
                    [self._child_numbers(height, nodes), bounds]
                )[bounds >= top_k.floor]
                for child, bound in candidates.tolist():
                    if height == 1:
                        top_k.offer((bound, tiebreakers[child]))
                    else:
                        heapq.heappush(frontier, (-bound, height - 1, child))
                n_scored += len(bounds) if height == 1 else 0
            batch_size = min(
                2 * batch_size, _LOOKUPS_PER_STEP // (len(coordinates) + 1) + 1
            )
        return n_scored
