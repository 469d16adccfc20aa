"""Mix sources to target sizes. A document may belong to several sources, but each copy is credited to only one.

Document sizes are aggregated by membership pattern, the set of sources a document belongs to. A min-cost flow over
these totals decides how many tokens each pattern allocates to each source. Each pattern's documents are then
concatenated in a seeded order, once per epoch, and the sources receive consecutive ranges of that sequence.

Offsets are computed over hash buckets of a few hundred documents. A bucket entirely within a range is assigned to
that range's source. A boundary bucket, in which a range ends, is split by subset sum so that whole documents meet the
quota where possible.
"""

import json
import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from escheat.llm.frames import PassthroughColumns, compute_bucket_offsets, uniform_hash
from escheat.llm.packing import assign_to_quotas
from escheat.llm.quotas import Source, solve_token_flow
from escheat.operators.joins import skew_join
from escheat.scratch import materialize

MAX_PATTERNS = 200_000
BUCKET_ROWS = 512
_PLAN_SCHEMA = (
    "pattern string, length long, buckets long, takers array<string>, ends array<long>"
)

type Targets = Mapping[Source, float]


def _collect_bounded(df: DataFrame, max_rows: int, description: str) -> list:
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(
            f"there are more than {max_rows} {description}; mix coarser sources or raise the bound"
        )
    return rows


def compute_source_sizes(
    docs_df: DataFrame, max_sources: int = MAX_PATTERNS
) -> dict[Source, int]:
    """Sum ``size`` for each of the ``sources``, in code point order with null last. Fails above ``max_sources``."""
    memberships_df = docs_df.selectExpr(
        "explode(array_distinct(sources)) AS source", "greatest(size, 0) AS size"
    )
    totals = dict(
        _collect_bounded(
            memberships_df.groupBy("source").agg(F.sum("size")), max_sources, "sources"
        )
    )
    return {
        source: totals[source]
        for source in sorted(totals, key=lambda source: (source is None, source))
    }


@dataclass(frozen=True)
class _PatternAllocation:
    """A pattern's tokens (``size``) and ``buckets`` per epoch, its sources (``takers``) and their range ``ends``."""

    size: int
    buckets: int
    takers: list[Source]
    ends: list[int]

    def quotas(self, epoch: int, bucket_start: int, bucket_total: int) -> list[int]:
        """Return the number of a bucket's tokens in each range, followed by the unallocated remainder."""
        clamped_ends = (
            min(max(end - epoch * self.size - bucket_start, 0), bucket_total)
            for end in self.ends
        )
        return [
            end - start for start, end in pairwise([0, *clamped_ends, bucket_total])
        ]

    def cuts(self, bucket: int, bucket_start: int, bucket_total: int) -> list[int]:
        """Return the bucket's global index across epochs for each range that ends in it."""
        end_positions = (divmod(end, self.size) for end in self.ends)
        return [
            epoch * self.buckets + bucket
            for epoch, offset in end_positions
            if 0 <= offset - bucket_start < bucket_total
        ]


def _plan_allocations(
    units_df: DataFrame,
    targets: Targets,
    max_epochs: int,
    max_patterns: int,
    bucket_rows: int,
) -> dict[str, _PatternAllocation]:
    totals = sorted(
        _collect_bounded(
            units_df.groupBy("pattern").agg(F.sum("size"), F.count("*")),
            max_patterns,
            "membership patterns",
        )
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_token_flow(
        {tuple(json.loads(pattern)): size for pattern, size, _ in totals},
        quotas,
        max_epochs,
    )
    return {
        pattern: _PatternAllocation(
            size,
            math.ceil(n_rows / bucket_rows),
            list(flow),
            list(accumulate(flow.values())),
        )
        for (pattern, size, n_rows), flow in zip(totals, flows.values())
    }


def _create_lookup_table(
    spark: SparkSession, rows: list[tuple], schema: str
) -> DataFrame:
    """Create a broadcast lookup table, expected to hold only a few rows per pattern."""
    records = pa.array(rows, pa.struct(to_arrow_schema(DataType.fromDDL(schema))))
    return F.broadcast(spark.createDataFrame(pa.Table.from_struct_array(records)))


def _assign_boundary_buckets(boundary_units_df: DataFrame) -> DataFrame:
    """Assign each row of a boundary bucket a range index for each epoch, and materialize the result."""

    def assign_ranges(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("draw")
        epoch_assignments = [
            assign_to_quotas(bucket["size"].to_pylist(), quotas)
            for quotas in bucket["quotas"][0].as_py()
        ]
        range_indices = pa.array([*zip(*epoch_assignments)], pa.list_(pa.int32()))
        return bucket.select(["pattern", "draw"]).append_column(
            "stretches", range_indices
        )

    buckets = boundary_units_df.select(
        "pattern", "bucket", "draw", "size", "quotas"
    ).groupBy("pattern", "bucket")
    return materialize(
        buckets.applyInArrow(
            assign_ranges, "pattern string, draw double, stretches array<int>"
        )
    )


def mix_sources(
    docs_df: DataFrame,
    targets: Targets | Callable[[dict[Source, int]], Targets],
    max_epochs: int = 2,
    seed: int = 0,
    max_patterns: int = MAX_PATTERNS,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Compute how many times to sample each document, given its ``sources`` array and its ``size``.

    ``targets`` gives the token count per source, or is a function that derives it from the result of
    ``compute_source_sizes``. Documents are sampled whole, at most ``max_epochs`` times. Given enough supply, each
    source gets as close to its target as the ``bucket_rows`` documents around the end of its range allow. Rows are
    ordered by a hash of all columns, so the result is independent of partitioning. ``docs_df`` is scanned twice, and
    only its sizes are materialized.

    A null inside the array is treated as a regular source. Rows with no sources, or with a size that is null or below
    1, are never sampled. Duplicate rows all count towards the totals and are selected or skipped together.

    Returns:
        ``docs_df`` with ``credited`` (the source of each copy), ``copies`` and ``taken`` (the total size of the copies).

    Raises:
        ValueError: if there are more than ``max_patterns`` patterns. This bounds the flow network and the broadcasts.
    """
    spark = docs_df.sparkSession
    passthrough = PassthroughColumns(docs_df)
    sources = F.sort_array(
        F.array_distinct(
            F.coalesce(passthrough["sources"].cast("array<string>"), F.array())
        )
    )
    size = F.greatest(passthrough["size"].cast("long"), F.lit(0))
    sort_key = uniform_hash(seed, passthrough.row_hash())
    keyed_df = passthrough.rows.withColumns(
        {"pattern": F.to_json(sources), "size": size, "draw": sort_key}
    )
    units_df = materialize(
        keyed_df.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    )
    if callable(targets):
        with_sources_df = units_df.withColumn(
            "sources", F.from_json("pattern", "array<string>")
        )
        targets = targets(compute_source_sizes(with_sources_df, max_patterns))
    units_df = units_df.where("size > 0")
    allocations = _plan_allocations(
        units_df, targets, max_epochs, max_patterns, bucket_rows
    )

    plan = [
        (pattern, alloc.size, alloc.buckets, alloc.takers, alloc.ends)
        for pattern, alloc in allocations.items()
    ]
    plan = _create_lookup_table(spark, plan, _PLAN_SCHEMA)
    bucket_col = F.expr("floor(draw * buckets)")
    units_df = units_df.join(plan, "pattern").withColumn("bucket", bucket_col)
    offsets_df = compute_bucket_offsets(units_df, "pattern", F.col("size")).join(
        plan, "pattern"
    )
    boundary_df = offsets_df.where(
        "exists(ends, end -> end % length - bucket_start BETWEEN 0 AND bucket_total - 1)"
    )
    quotas = []
    boundaries = {pattern: [] for pattern in allocations}
    # Safe to collect: there is at most one row per edge of the flow network.
    for pattern, bucket_id, *extent in boundary_df.select(
        "pattern", "bucket", "bucket_start", "bucket_total"
    ).collect():
        quotas.append(
            (
                pattern,
                bucket_id,
                [
                    allocations[pattern].quotas(epoch, *extent)
                    for epoch in range(max_epochs)
                ],
            )
        )
        boundaries[pattern] += allocations[pattern].cuts(bucket_id, *extent)
    quotas = _create_lookup_table(
        spark, quotas, "pattern string, bucket long, quotas array<array<long>>"
    )
    assignments_df = _assign_boundary_buckets(
        units_df.join(quotas, ["pattern", "bucket"])
    )

    boundaries = _create_lookup_table(
        spark, list(boundaries.items()), "pattern string, cuts array<long>"
    )
    bucketed_df = (
        keyed_df.join(plan, "pattern", "left")
        .join(boundaries, "pattern", "left")
        .withColumn("bucket", bucket_col)
    )
    range_indices_expr = f"transform(sequence(0, {max_epochs - 1}), n -> size(filter(cuts, cut -> cut < n * buckets + bucket)))"
    credited_expr = f"transform(filter(coalesce(stretches, {range_indices_expr}), one -> one < size(takers)), one -> takers[one])"
    mixed_df = skew_join(bucketed_df, assignments_df, ["pattern", "draw"], "left")
    mixed_df = mixed_df.withColumn(
        "credited", F.expr(f"if(size > 0, {credited_expr}, array())")
    )
    mixed_df = mixed_df.withColumn("copies", F.size("credited")).withColumn(
        "taken", F.expr("copies * size")
    )
    return passthrough.restore(mixed_df, "credited", "copies", "taken")


def explode_copies(mixed_df: DataFrame) -> DataFrame:
    """Return one row per sampled copy, with its 0-based ``epoch`` and the source it is ``credited`` to."""
    passthrough = PassthroughColumns(mixed_df)
    copies_df = passthrough.rows.select(
        "*", F.posexplode(passthrough["credited"]).alias("epoch", "credited")
    )
    return passthrough.restore(copies_df, "epoch", "credited")
