"""Union and join helpers that handle skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    nulls_equal: bool = False,
) -> DataFrame:
    """Join on ``keys`` in a way that lets adaptive query execution split the partition of a hot key.

    Spark skips skew optimization when a join shares its partitioning with an adjacent operator, as
    it does when ``other`` was just grouped by the same keys. Adding a hash of the keys gives the
    join its own partitioning, and a leading sort key that is cheaper to compare than strings.

    Only an inner join can be split on both sides; otherwise ``other`` should have one row per key.
    With ``nulls_equal`` the join is null-safe, and the key columns are taken from ``rows``.
    """
    helper_cols = {"_key_hash": F.xxhash64(*keys)}
    if nulls_equal:
        helper_cols["_key"] = F.struct(*keys)
        joined = rows.withColumns(helper_cols).join(
            other.withColumns(helper_cols).drop(*keys), list(helper_cols), how
        )
    else:
        joined = rows.withColumns(helper_cols).join(
            other.withColumns(helper_cols), [*helper_cols, *keys], how
        )
    return joined.drop(*helper_cols)


def absent_from(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Anti-join ``batch`` against the much larger ``table``, comparing ``keys`` null-safely.

    The table is first semi-joined to the batch's keys, so it is scanned rather than shuffled whenever
    Spark finds the batch small enough to broadcast.
    """
    batch_keys = batch.select(*keys).distinct()
    existing_keys = skew_join(
        table.select(*keys), batch_keys, keys, "semi", nulls_equal=True
    ).distinct()
    return skew_join(batch, existing_keys, keys, "anti", nulls_equal=True)
