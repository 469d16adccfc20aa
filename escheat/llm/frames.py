"""DataFrame helpers for passthrough columns, seeded hashing, stratified sampling and bucket offsets in large groups."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.operators.joins import skew_join
from escheat.operators.ranking import running_total
from escheat.scratch import materialize

# Use enough buckets per shuffle partition for hash partitioning to produce balanced tasks.
BUCKETS_PER_PARTITION = 16


class PassthroughColumns:
    """Rename input columns to positional aliases so they cannot collide with intermediate columns."""

    def __init__(self, rows: DataFrame):
        self._names = rows.columns
        self.columns = [f"_given{position}" for position in range(len(self._names))]
        self.rows = rows.toDF(*self.columns)

    def name_of(self, name: str) -> str:
        """Return the alias of the first input column called ``name``."""
        if name not in self._names:
            raise ValueError(f"no column {name} among {', '.join(self._names)}")
        return self.columns[self._names.index(name)]

    def __getitem__(self, name: str) -> Column:
        return F.col(self.name_of(name))

    def showing(self, *names: str) -> DataFrame:
        """Also expose the given columns under their original names, for operators that read them by name."""
        return self.rows.withColumns({name: self[name] for name in names})

    def row_hash(self) -> Column:
        """Return a hash of the whole row for deterministic tie-breaking."""
        return F.xxhash64(
            *(
                part
                for name in self.columns
                for part in (F.isnull(name), F.col(name).cast("string"))
            )
        )

    def restore(self, rows: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original column names and append ``added_cols``, replacing input columns of the same name."""
        replaced_names = {name.lower() for name in added_cols}
        input_cols = [
            F.col(alias).alias(name)
            for alias, name in zip(self.columns, self._names)
            if name.lower() not in replaced_names
        ]
        return rows.select(*input_cols, *added_cols)


def uniform_hash(seed: int, *keys: Column | str) -> Column:
    """Return a pseudo-uniform value in the open interval (0, 1) that depends only on the seed and keys."""
    return (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 12) + 0.5) / 2.0**52


def stratified_sample(
    rows: DataFrame, stratum_col: str, max_size: int, seed: int
) -> DataFrame:
    """Take a seeded sample of distinct rows: all rows of a small stratum, and just under ``max_size`` of a larger one.

    Each stratum's cutoff comes from a histogram of its hash values, so no task has to process a whole stratum.
    ``weight`` is the number of distinct rows that each sampled row represents.
    """
    hashed_df = rows.withColumn("_draw", uniform_hash(seed, *rows.columns)).withColumn(
        "_bin", F.floor(256 * F.log2("_draw"))
    )
    histogram_df = (
        hashed_df.select(stratum_col, "_bin", "_draw")
        .distinct()
        .groupBy(stratum_col, "_bin")
        .count()
    )
    cumulative_df = histogram_df.withColumn(
        "_taken", F.sum("count").over(Window.partitionBy(stratum_col).orderBy("_bin"))
    )
    within_limit = F.col("_taken") <= max_size
    cutoffs_df = cumulative_df.groupBy(stratum_col).agg(
        F.max(F.when(within_limit, F.col("_bin"))).alias("_last_bin"),
        (F.max("_taken") / F.max(F.when(within_limit, F.col("_taken")))).alias(
            "weight"
        ),
    )
    sampled_df = skew_join(hashed_df, materialize(cutoffs_df), [stratum_col]).filter(
        "_bin <= _last_bin"
    )
    return sampled_df.select(*rows.columns, "weight").distinct()


def compute_bucket_offsets(
    rows: DataFrame, group_col: str, amount: Column
) -> DataFrame:
    """Sum ``amount`` per group and ``bucket`` (``bucket_total``) and over the group's earlier buckets (``bucket_start``).

    With ``bucket_start``, a running total over a whole group only needs a window over a single bucket.
    """
    totals_df = running_total(
        rows.groupBy(group_col, "bucket").agg(F.sum(amount).alias("count")),
        ["bucket"],
        [group_col],
    )
    return totals_df.selectExpr(
        group_col, "bucket", "count AS bucket_total", "before AS bucket_start"
    )
