"""Distributed external merge of sorted runs of lines.

Runs are range-partitioned on shared boundaries and split into blocks of bounded length. Each task merges the runs of
one range with a loser tree, holding one block per run in memory. Spark sorts only the blocks, by the line preceding
each one (forecasting), so lines are never re-sorted and blocks arrive in the order the loser tree consumes them.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from escheat.llm.frames import uniform_hash
from escheat.operators.ranking import running_total
from escheat.scratch import materialize
from escheat.session import shuffle_partitions

BLOCK_LINES = 256
RANGE_LINES = 500_000
_SAMPLES_PER_RANGE = 24
_BLOCK_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "after": pa.string(),
        "lines": pa.list_(pa.string()),
        "goes_on": pa.bool_(),
    }
)


def loser_tree_merge[Item](runs: Sequence[Iterator[Item]]) -> Iterator[Item]:
    """Merge k sorted runs with about log2(k) comparisons per item.

    Each internal node of the tournament tree stores the run that lost the comparison at that node. After the winning
    run's head is emitted, its next item is compared only with the losers on the path from its leaf to the root.
    """
    k = len(runs)
    heads = [next(run, None) for run in runs]

    def precedes(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1] if k else None
    while k and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (k + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def _split_into_blocks(
    lines: Iterable[str], boundaries: Sequence[str], lines_per_block: int
) -> Iterator[dict]:
    """Split lines into sorted blocks that each fall within a single range.

    ``after`` is the line preceding the block, or None for the first block of a run.
    """
    block = None
    for line in lines:
        range_id = bisect_right(boundaries, line)
        continues_run = (
            block is not None
            and block["range"] == range_id
            and block["lines"][-1] <= line
        )
        if not continues_run or len(block["lines"]) == lines_per_block:
            if block:
                yield block | {"goes_on": continues_run}
            block = {
                "range": range_id,
                "after": block["lines"][-1] if continues_run else None,
                "lines": [],
            }
        block["lines"].append(line)
    if block:
        yield block | {"goes_on": False}


def _merge_blocks(blocks: Iterator[dict]) -> Iterator[str]:
    """Merge the blocks of one range. Expects the first block of every run, then the rest in consumption order."""
    first_blocks, remaining_blocks = [], blocks
    for block in blocks:
        if block["after"] is not None:
            remaining_blocks = chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: dict) -> Iterator[str]:
        yield from block.pop("lines")
        while block["goes_on"]:
            block = next(remaining_blocks)
            yield from block.pop("lines")

    return loser_tree_merge([iter_run(block) for block in first_blocks])


def _sample_range_boundaries(runs: DataFrame, lines_per_range: int) -> list[str]:
    """Return the lower bound of every range except the first.

    The sample is ranked in Spark, so only the boundaries are collected to the driver.
    """
    n_lines = runs.count()
    n_ranges = max(
        shuffle_partitions(runs.sparkSession), -(-n_lines // lines_per_range)
    )
    sample = runs.where(
        uniform_hash(0, "line") * n_lines < n_ranges * _SAMPLES_PER_RANGE
    ).distinct()
    ranked = running_total(sample.withColumn("count", F.lit(1)), ["line"])
    boundaries = ranked.where(
        f"before > 0 AND before * {n_ranges} div total > (before - 1) * {n_ranges} div total"
    )
    return sorted(row.line for row in boundaries.select("line").collect())


def merge_runs(
    runs: DataFrame,
    lines_per_range: int = RANGE_LINES,
    lines_per_block: int = BLOCK_LINES,
) -> DataFrame:
    """Return each ``line`` of a materialized table with its contiguous, zero-based ``position`` in global sort order.

    A run is any ascending sequence of rows within a partition, so unsorted input only produces shorter runs. Null
    lines are dropped, and duplicate lines get consecutive positions. Each range holds up to roughly
    ``lines_per_range`` lines, and the output partitions are in sort order.
    """
    runs = runs.select("line").dropna()
    boundaries = _sample_range_boundaries(runs, lines_per_range)

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        for chunk in batched(
            _split_into_blocks(lines, boundaries, lines_per_block), 64
        ):
            yield pa.RecordBatch.from_pylist(chunk, _BLOCK_SCHEMA)

    blocks = materialize(
        runs.mapInArrow(split_partition, from_arrow_schema(_BLOCK_SCHEMA))
    )
    range_sizes = dict(blocks.groupBy("range").agg(F.sum(F.size("lines"))).collect())
    range_offsets = list(
        accumulate(
            (range_sizes.get(range_id, 0) for range_id in range(len(boundaries))),
            initial=0,
        )
    )

    def merge_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_blocks = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        for range_id, range_blocks in groupby(partition_blocks, itemgetter("range")):
            for chunk in batched(
                enumerate(_merge_blocks(range_blocks), range_offsets[range_id]), 10_000
            ):
                positions, lines = zip(*chunk)
                yield pa.record_batch({"line": lines, "position": positions})

    partitioned = blocks.repartitionById(len(range_offsets), "range")
    # Among blocks with the same ``after``, those that contain only that line and whose run continues must sort first.
    sorted_blocks = partitioned.sortWithinPartitions(
        "range", "after", F.element_at("lines", -1), F.desc("goes_on")
    )
    return sorted_blocks.mapInArrow(merge_partition, "line string, position long")
