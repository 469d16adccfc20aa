"""Order statistics and totals that avoid moving a whole group to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.operators.joins import skew_join
from escheat.scratch import materialize


def running_total(
    counts: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``before``, the sum of ``count`` over the group's preceding rows, and the group's ``total``.

    Rows are range-partitioned and summed in parallel, and only one subtotal per partition is
    combined. ``order_by`` must be unique within a group.
    """
    partitioned = materialize(
        counts.repartitionByRange(*group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    subtotals = partitioned.groupBy(*keys).agg(F.sum("count").alias("_subtotal"))
    offsets = subtotals.select(
        *keys,
        (
            F.sum("_subtotal").over(group_window.orderBy("_range")) - F.col("_subtotal")
        ).alias("_offset"),
        F.sum("_subtotal").over(group_window).alias("total"),
    )
    local_sums = partitioned.withColumn(
        "before", F.sum("count").over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    with_offsets = skew_join(local_sums, offsets, keys, nulls_equal=True)
    return with_offsets.select(
        *counts.columns, F.expr("_offset + before - count AS before"), "total"
    )


def with_rank(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
    """Add each row's global rank by ascending ``order_col``. Ties share a rank and nulls come last."""
    cumulative = running_total(
        df.groupBy(order_col).count(), [F.col(order_col).asc_nulls_last()]
    )
    return skew_join(
        df,
        cumulative.select(order_col, (F.col("before") + 1).alias(rank_col)),
        [order_col],
        nulls_equal=True,
    )


def exact_median(
    counts: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of ``value_col`` per group from the ``count`` of each value, ignoring nulls."""
    cumulative = running_total(
        counts.filter(F.isnotnull(value_col)).select(*group_cols, value_col, "count"),
        [value_col],
        group_cols,
    )
    middle_values = cumulative.filter(
        "before <= total div 2 AND before + count > (total - 1) div 2"
    )
    return middle_values.groupBy(*group_cols).agg(F.avg(value_col).alias("median"))


def rollup_with_total(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up over non-null ``keys``, returning a grand total row even for empty input.

    An all-null row is appended to guarantee this, so the aggregates must ignore nulls.
    """
    padded = df.unionByName(
        df.sparkSession.range(1, numPartitions=1).drop("id"), allowMissingColumns=True
    )
    rolled_up = padded.rollup(*keys).agg(
        *aggregates, F.grouping(keys[0]).alias("_is_total")
    )
    return rolled_up.filter(F.isnotnull(keys[0]) | (F.col("_is_total") == 1)).drop(
        "_is_total"
    )
