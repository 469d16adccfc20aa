"""Greedy one-to-one assignment: scan pairs in order, accepting each whose left and right nodes are both unmatched.

Most matches don't need the sequential scan. When a set of left nodes and a set of right nodes have exactly each other
as their lowest-cost candidates, the scan would match them by rank regardless of any other pair. That covers both an
uncontested pair and a tied block of any size, and is resolved with joins. Only the remaining pairs are scanned, one
connected component at a time.

A high-degree node, such as a blank name, would merge many components into one, so only each node's top-k candidates
are scanned. The pruning leaves the result unchanged if there is no blocking pair, i.e. an omitted pair that would have
been reached with both nodes unmatched. Otherwise the top-k blocking pairs are added and the scan is repeated.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from escheat.operators.components import connected_components
from escheat.operators.joins import skew_join, union_all
from escheat.scratch import materialize

INITIAL_TOP_K = 16
# Up to this rank, Spark applies the window group limit in each task before the shuffle.
_MAX_TOP_K = 1_000
_SIDES = ("left", "right")
_OPPOSITE_SIDE = dict(zip(_SIDES, reversed(_SIDES)))
# A tied block is keyed by its first member on each side.
_BLOCK_KEY = ["first_left", "first_right"]


def _match_blocks_by_rank(pairs: DataFrame) -> DataFrame:
    """Match by rank within blocks whose left and right nodes have exactly each other as lowest-cost candidates."""
    mutual_best_df = pairs
    for side, other in _OPPOSITE_SIDE.items():
        cost_groups_df = pairs.groupBy(side, "cost").agg(
            F.min(other).alias(f"first_{other}"), F.count("*").alias(f"n_{other}")
        )
        min_cost_df = cost_groups_df.groupBy(side).agg(
            F.min(F.struct("cost", f"first_{other}", f"n_{other}")).alias("best")
        )
        mutual_best_df = skew_join(
            mutual_best_df, min_cost_df.select(side, "best.*"), [side, "cost"]
        )
    mutual_best_df = materialize(mutual_best_df)

    is_complete_sql = "count(*) = max(n_left) * max(n_right)"
    is_closed_sql = " AND ".join(
        f"count(DISTINCT `{side}`) = max(n_{side})" for side in _SIDES
    )
    tied_blocks_df = (
        mutual_best_df.groupBy(_BLOCK_KEY)
        .agg(F.expr(f"{is_complete_sql} AND {is_closed_sql} AS is_tied"))
        .filter("is_tied")
    )

    def rank_members(side: str) -> DataFrame:
        members_df = mutual_best_df.filter(
            F.col(_OPPOSITE_SIDE[side]) == F.col(f"first_{_OPPOSITE_SIDE[side]}")
        )
        rank = F.row_number().over(Window.partitionBy(_BLOCK_KEY).orderBy(side))
        return members_df.select(*_BLOCK_KEY, side, "cost", rank.alias("rank"))

    matched_df = rank_members("left").join(
        rank_members("right"), [*_BLOCK_KEY, "cost", "rank"]
    )
    return skew_join(matched_df, tied_blocks_df, _BLOCK_KEY, "semi").select(
        *_SIDES, "cost"
    )


def _greedy_match_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Greedily match pairs sorted by component (``tangle``), then preference, holding state for one component only."""
    current_component = None
    matched_left = set()
    matched_right = set()
    for batch in batches:
        mask = []
        for component, left_id, right_id in zip(
            *(batch[name].to_pylist() for name in ("tangle", "left_id", "right_id"))
        ):
            if component != current_component:
                current_component = component
                matched_left = set()
                matched_right = set()
            mask.append(left_id not in matched_left and right_id not in matched_right)
            if mask[-1]:
                matched_left.add(left_id)
                matched_right.add(right_id)
        yield batch.filter(pa.array(mask, pa.bool_()))


def _walked(pairs: DataFrame) -> DataFrame:
    """Greedily match pairs of low-degree nodes per component. A node's id is the minimum ``number`` of its pairs."""
    id_columns = {
        f"{side}_id": F.min("number").over(Window.partitionBy(side)) for side in _SIDES
    }
    edges_df = materialize(pairs.withColumns(id_columns))
    components_df = connected_components(
        edges_df.select(*id_columns).toDF("one", "other")
    )
    component_edges_df = edges_df.join(
        components_df.selectExpr("node AS left_id", "root AS tangle"), "left_id"
    )
    sorted_df = component_edges_df.repartition("tangle").sortWithinPartitions(
        "tangle", "cost", *_SIDES
    )
    return sorted_df.mapInArrow(_greedy_match_batches, sorted_df.schema).select(
        *_SIDES, "cost"
    )


def _select_top_k_pairs(pairs: DataFrame, top_k: int) -> DataFrame:
    for side, other in _OPPOSITE_SIDE.items():
        rank = F.row_number().over(Window.partitionBy(side).orderBy("cost", other))
        pairs = pairs.withColumn("place", rank).filter(F.col("place") <= top_k)
    return pairs.drop("place")


def _find_blocking_pairs(pairs: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the pairs that sort before the current match, if any, of both their left and their right node."""
    for side, other in _OPPOSITE_SIDE.items():
        sort_key = F.struct("cost", other)
        joined_df = skew_join(
            pairs, matches.select(side, sort_key.alias("taken_at")), [side], "left"
        )
        pairs = joined_df.filter(
            F.isnull("taken_at") | (sort_key < F.col("taken_at"))
        ).drop("taken_at")
    return pairs


def _assign_in_rounds(pairs: DataFrame) -> DataFrame:
    candidate_dfs = []
    pending_df = pairs
    top_k = INITIAL_TOP_K
    while True:
        candidate_dfs.append(_select_top_k_pairs(pending_df, top_k))
        matches = materialize(_walked(union_all(candidate_dfs)))
        pending_df = materialize(_find_blocking_pairs(pairs, matches))
        top_k = min(4 * top_k, _MAX_TOP_K)
        if pending_df.isEmpty():
            return matches


def greedy_assignment(
    pairs: DataFrame, left: Sequence[str], right: Sequence[str], cost: str
) -> DataFrame:
    """Return the greedy one-to-one matching of distinct pairs, ordered by ``cost``, ``left`` and ``right``, nulls last.

    ``left`` and ``right`` are the key columns of the two sides, and may overlap. ``cost`` must not be null.
    """
    key_structs = [
        F.struct(
            *(
                field
                for name in key_columns
                for field in (F.isnull(name).alias(f"no_{name}"), name)
            )
        ).alias(side)
        for side, key_columns in zip(_SIDES, (left, right))
    ]
    unmatched_df = materialize(pairs.select(*key_structs, F.col(cost).alias("cost")))
    matches = materialize(_match_blocks_by_rank(unmatched_df))
    for side in _SIDES:
        unmatched_df = skew_join(unmatched_df, matches.select(side), [side], "anti")
    remaining_df = materialize(
        unmatched_df.withColumn("number", F.monotonically_increasing_id())
    )
    if not remaining_df.isEmpty():
        matches = matches.unionByName(_assign_in_rounds(remaining_df))
    output_columns = [f"left.{name}" for name in left] + [
        f"right.{name}" for name in right if name not in left
    ]
    return matches.select(*output_columns, F.col("cost").alias(cost))
