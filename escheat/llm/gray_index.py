"""Exact Hamming-distance self-join of 64-bit fingerprints using a hierarchical Gray-order index.

Neighbours in Gray order share many bits (Tang et al., 2015). The index groups the sorted fingerprints into a tree.
Each node stores a ``mask`` of the bits on which all its fingerprints agree, and the ``pattern`` of those bits.
Two nodes are compared on the bits set in both masks. Masks only grow with depth, so differences accumulate, and once
they exceed the maximum distance, all pairs under the two nodes are pruned.

Fingerprints within distance d agree on at least one of d + 1 bit blocks. The index is therefore built once per block,
with that block rotated to the front, and any difference in the leading block is enough to prune a node pair.

Levels above the bounded-size pages are DataFrames traversed with joins. Levels within a page are NumPy arrays.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.operators.components import min_component_labels
from escheat.scratch import materialize

PAGE_SIZE = 32_768
UPPER_FANOUT = 32
_FANOUT = 4
_MAX_FRONTIER_SIZE = 16_384
_PAGE_SCHEMA = "rotation int, place int, mask long, pattern long, codes binary"


@dataclass(frozen=True)
class _HammingRadius:
    """The maximum Hamming distance between matching fingerprints, and the bit rotations it requires."""

    bits: int

    @property
    def block(self) -> int:
        return 64 // (self.bits + 1)

    @property
    def rotations(self) -> list[int]:
        return [block_index * self.block for block_index in range(self.bits + 1)]

    @property
    def leading(self) -> int:
        """The bitmask of the leading block, as a signed integer."""
        return -1 << (64 - self.block)


def gray_rank(code: Column) -> Column:
    """Return a sort key that puts 64-bit codes in reflected Gray code order."""
    for shift in (1, 2, 4, 8, 16, 32):
        code = code.bitwiseXOR(F.shiftrightunsigned(code, shift))
    return code.bitwiseXOR(F.lit(-1 << 63))


def _summarize_code_groups(
    codes: np.ndarray, group_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mask and pattern for each group of ``group_size`` consecutive codes."""
    starts = np.arange(0, len(codes), group_size)
    set_in_all = np.bitwise_and.reduceat(codes, starts)
    set_in_any = np.bitwise_or.reduceat(codes, starts)
    return ~(set_in_all ^ set_in_any), set_in_all


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: _HammingRadius
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the index pairs of codes within ``radius``, traversing both pages' trees with a bounded frontier."""
    height = math.ceil(math.log(max(len(left), len(right)) + 1, _FANOUT))
    levels = [
        (
            _summarize_code_groups(left, _FANOUT**level),
            _summarize_code_groups(right, _FANOUT**level),
        )
        for level in range(height)
    ]
    left_offsets, right_offsets = np.divmod(np.arange(_FANOUT**2), _FANOUT)

    def traverse(
        level: int, left_parents: np.ndarray, right_parents: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        (left_masks, left_patterns), (right_masks, right_patterns) = levels[level]
        i = (left_parents[:, None] * _FANOUT + left_offsets).ravel()
        j = (right_parents[:, None] * _FANOUT + right_offsets).ravel()
        is_valid = (
            (i < len(left_masks))
            & (j < len(right_masks))
            & ((i <= j) | (left is not right))
        )
        i, j = i[is_valid], j[is_valid]
        diff_bits = (
            (left_patterns[i] ^ right_patterns[j]) & left_masks[i] & right_masks[j]
        )
        within_radius = (np.bitwise_count(diff_bits.view(np.uint64)) <= radius.bits) & (
            diff_bits & radius.leading == 0
        )
        i, j = i[within_radius], j[within_radius]
        if level == 0:
            yield i, j
        else:
            for start in range(0, len(i), _MAX_FRONTIER_SIZE):
                yield from traverse(
                    level - 1,
                    i[start : start + _MAX_FRONTIER_SIZE],
                    j[start : start + _MAX_FRONTIER_SIZE],
                )

    return traverse(height - 1, np.zeros(1, int), np.zeros(1, int))


def _link_page_pair(
    left: np.ndarray, right: np.ndarray, rotation: int, radius: _HammingRadius
) -> pa.RecordBatch:
    """Return a spanning forest of the matching pairs in two pages, with at most one edge per fingerprint."""
    codes, offset = (
        (left, 0) if left is right else (np.concatenate([left, right]), len(left))
    )
    roots = np.arange(len(codes))
    for i, j in _find_close_pairs(left, right, radius):
        roots = min_component_labels(roots[i], roots[j + offset], len(codes))[roots]
    rotated = codes.view(np.uint64)
    fingerprints = (rotated >> rotation | rotated << (-rotation % 64)).view(np.int64)
    is_non_root = roots != np.arange(len(codes))
    return pa.record_batch(
        {"one": fingerprints[roots[is_non_root]], "other": fingerprints[is_non_root]}
    )


def _split_into_pages(
    batches: Iterable[pa.RecordBatch], page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    current_rotation = None
    buffer = np.empty(0, np.int64)
    for batch in batches:
        rotations = batch["rotation"].to_numpy()
        codes = batch["code"].to_numpy()
        for rotation in np.unique(rotations):
            if rotation != current_rotation and len(buffer):
                yield current_rotation, buffer
                buffer = buffer[:0]
            current_rotation = rotation
            buffer = np.concatenate([buffer, codes[rotations == rotation]])
            while len(buffer) >= page_size:
                yield current_rotation, buffer[:page_size]
                buffer = buffer[page_size:]
    if len(buffer):
        yield current_rotation, buffer


def _build_pages(
    fingerprints_df: DataFrame, radius: _HammingRadius, page_size: int
) -> DataFrame:
    """Build the pages for all rotations, each with its partition ID (``task``) and index in that partition (``place``)."""

    def paginate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for page_index, (rotation, codes) in enumerate(
            _split_into_pages(batches, page_size)
        ):
            mask, pattern = _summarize_code_groups(codes, len(codes))
            id_columns = {
                "rotation": np.int32([rotation]),
                "place": np.int32([page_index]),
            }
            yield pa.record_batch(
                id_columns
                | {"mask": mask, "pattern": pattern, "codes": [codes.tobytes()]}
            )

    exploded_df = fingerprints_df.select(
        "fingerprint", F.explode(F.lit(radius.rotations)).alias("rotation")
    )
    codes_df = exploded_df.selectExpr(
        "rotation", "fingerprint << rotation | fingerprint >>> (64 - rotation) AS code"
    )
    ranked_df = codes_df.withColumn("rank", gray_rank(F.col("code")))
    sorted_df = (
        ranked_df.repartitionByRange("rotation", "rank")
        .sortWithinPartitions("rotation", "rank")
        .drop("rank")
    )
    return materialize(
        sorted_df.mapInArrow(paginate, _PAGE_SCHEMA).withColumn(
            "task", F.spark_partition_id()
        )
    )


def _build_tree_level(
    pages_df: DataFrame, pages_per_node: int, fanout: int
) -> DataFrame:
    """Build the nodes of one upper tree level, each with the bits common to all its pages."""
    mask_expr = "bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern))"
    nodes = pages_df.groupBy("rotation", F.expr(f"page div {pages_per_node} AS node"))
    nodes = nodes.agg(
        F.expr(f"{mask_expr} AS mask"), F.expr("bit_and(pattern) AS pattern")
    )
    return nodes.withColumn("parent", F.expr(f"node div {fanout}"))


def _find_candidate_page_pairs(
    pages_df: DataFrame, n_page_ids: int, radius: _HammingRadius, fanout: int
) -> DataFrame:
    """Traverse the upper levels to find the page pairs (``one``, ``other``) that may contain matching codes."""
    pairs_df = pages_df.sparkSession.range(1, numPartitions=1).selectExpr(
        "id AS one", "id AS other"
    )
    pairs_df = pairs_df.withColumn("rotation", F.explode(F.lit(radius.rotations)))
    diff_bits = (
        "(one_child.pattern ^ other_child.pattern) & one_child.mask & other_child.mask"
    )
    within_radius = f"bit_count({diff_bits}) <= {radius.bits} AND {diff_bits} & {radius.leading} = 0"
    for height in reversed(range(math.ceil(math.log(n_page_ids + 1, fanout)))):
        nodes_df = _build_tree_level(pages_df, fanout**height, fanout)
        for side in ("one", "other"):
            children_df = nodes_df.selectExpr(
                "rotation",
                f"parent AS {side}",
                f"struct(node, mask, pattern) AS {side}_child",
            )
            pairs_df = pairs_df.join(children_df, ["rotation", side])
        pairs_df = pairs_df.filter(
            f"one_child.node <= other_child.node AND {within_radius}"
        )
        pairs_df = pairs_df.selectExpr(
            "rotation", "one_child.node AS one", "other_child.node AS other"
        )
    return pairs_df


def find_spanning_links(
    fingerprints_df: DataFrame,
    max_distance: int,
    page_size: int = PAGE_SIZE,
    fanout: int = UPPER_FANOUT,
) -> DataFrame:
    """Return edges (``one``, ``other``) with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints_df`` must be materialized and hold distinct, non-null ``fingerprint`` values. Each task processes
    two pages at a time regardless of cluster density, and emits a spanning forest instead of every matching pair.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("the distance must be from 0 to 63 bits")
    radius = _HammingRadius(max_distance)
    pages_df = _build_pages(fingerprints_df, radius, page_size)
    n_partitions, stride = pages_df.selectExpr(
        "coalesce(max(task), 0) + 1", "coalesce(max(place), 0) + 1"
    ).first()
    pages_df = pages_df.withColumn(
        "page", F.col("task").cast("long") * stride + F.col("place")
    )

    def link_pages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            left = np.frombuffer(pair["codes"], np.int64)
            right = (
                left
                if pair["one"] == pair["other"]
                else np.frombuffer(pair["other_codes"], np.int64)
            )
            yield _link_page_pair(left, right, pair["rotation"], radius)

    pairs_df = _find_candidate_page_pairs(
        pages_df, n_partitions * stride, radius, fanout
    )
    pairs_df = pairs_df.join(pages_df.selectExpr("page AS one", "codes"), "one")
    pairs_df = pairs_df.join(
        pages_df.selectExpr("page AS other", "codes AS other_codes"), "other"
    )
    return pairs_df.mapInArrow(link_pages, "one long, other long").distinct()
