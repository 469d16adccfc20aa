"""Connected components by iterative graph contraction.

Each iteration maps every node to the lowest-ranked node connected to it within a chunk, then contracts
the graph to those representatives. Ranks are hashes reseeded on each iteration, so the graph is
expected to shrink by a constant factor regardless of its shape, and a path of n nodes takes O(log n)
iterations. Tasks process fixed-size chunks, so neither a hub nor a giant component has to fit in one.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escheat.operators.joins import skew_join
from escheat.scratch import materialize

CHUNK_EDGES = 1_000_000


def min_component_labels(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each of the nodes 0 to ``n_nodes - 1`` with the smallest node in its component."""
    labels = np.arange(n_nodes)
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _find_chunk_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in a chunk to the lowest-ranked node connected to it within that chunk."""
    endpoints = (
        pa.chunked_array(edges["one"].chunks + edges["other"].chunks)
        .combine_chunks()
        .dictionary_encode()
    )
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[indices] = np.concatenate(
        [edges["one_rank"].to_numpy(), edges["other_rank"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    roots = min_component_labels(
        *np.split(np.argsort(rank_order)[indices], 2), len(rank_order)
    )
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "root": nodes.take(roots), "rank": ranks[rank_order][roots]}
    )


def _find_representatives(edges: DataFrame, seed: int, chunk_edges: int) -> DataFrame:
    """Return each ``node`` with its lowest-ranked ``root``, and whether its chunks gave different roots (``split``)."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, size = [], 0
        for batch in batches:
            for start in range(0, len(batch), chunk_edges):
                chunk.append(batch.slice(start, chunk_edges))
                size += len(chunk[-1])
                if size >= chunk_edges:
                    yield _find_chunk_roots(pa.Table.from_batches(chunk))
                    chunk, size = [], 0
        if chunk:
            yield _find_chunk_roots(pa.Table.from_batches(chunk))

    node_type = edges.schema["one"].dataType.simpleString()
    ranked = edges.selectExpr(
        "*",
        f"xxhash64({seed}, one) AS one_rank",
        f"xxhash64({seed}, other) AS other_rank",
    )
    chunk_roots = ranked.mapInArrow(
        process_partition, f"node {node_type}, root {node_type}, rank bigint"
    )
    return chunk_roots.groupBy("node").agg(
        F.expr("min(struct(rank, root)).root AS root"),
        F.expr("min(root) != max(root) AS split"),
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        relabelled = skew_join(
            edges, roots.selectExpr(f"node AS {endpoint}", "root"), [endpoint]
        )
        edges = relabelled.drop(endpoint).withColumnRenamed("root", endpoint)
    cross_edges = edges.filter("one != other")
    return cross_edges.selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    ).distinct()


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return each ``node`` of the edges (``one``, ``other``) with the ``root`` that identifies its component."""
    root_mappings = []
    while True:
        edges = materialize(edges)
        # Nearby ids tend to be connected, so range partitioning resolves most components within one chunk.
        # Sorting on both endpoints also makes the chunks deterministic when a task is retried.
        sorted_edges = edges.repartitionByRange("one", "other").sortWithinPartitions(
            "one", "other"
        )
        # Partitions far smaller than a chunk would split components needlessly, and each split costs an iteration.
        chunks = sorted_edges.coalesce(edges.count() // chunk_edges + 1)
        root_mappings.append(
            materialize(_find_representatives(chunks, len(root_mappings), chunk_edges))
        )
        if root_mappings[-1].filter("split").isEmpty():
            break
        edges = _contract_edges(edges, root_mappings[-1])

    roots = root_mappings.pop().drop("split")
    for mapping in reversed(root_mappings):
        resolved = skew_join(
            mapping, roots.selectExpr("node AS root", "root AS final"), ["root"], "left"
        )
        roots = resolved.selectExpr("node", "coalesce(final, root) AS root")
    return roots


def linked_groups(
    memberships: DataFrame, member_col: str, keys: Sequence[str], group_col: str
) -> DataFrame:
    """Group the members that share values of ``keys``, directly or transitively.

    Each member is linked to the smallest member with the same key, which takes one edge per row
    instead of one per pair. Keys are compared null-safely. ``memberships`` is read twice.

    Returns:
        ``member_col`` and ``group_col``, the group's smallest member. Singletons are omitted.
    """
    member_bounds = memberships.groupBy(*keys).agg(
        F.min(member_col).alias("one"), F.max(member_col).alias("_last")
    )
    linked = skew_join(
        memberships, member_bounds.filter("one != _last"), keys, nulls_equal=True
    )
    edges = (
        linked.select("one", F.col(member_col).alias("other"))
        .filter("one != other")
        .distinct()
    )
    roots = connected_components(edges)
    group_ids = roots.groupBy("root").agg(F.min("node").alias(group_col))
    return skew_join(roots, group_ids, ["root"]).select(
        F.col("node").alias(member_col), group_col
    )


def with_component_id(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the group column from ``linked_groups``. A singleton uses its own id as its group."""
    member_col, group_col = groups.columns
    return skew_join(df, groups, [member_col], "left").withColumn(
        group_col, F.coalesce(group_col, member_col)
    )
