"""Prepare death records for matching."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.dates import UNKNOWN_BIRTH, parse_register_date
from escheat.functions.names import fold_name, normalize_name
from escheat.scratch import materialize

# The columns of a persisted register that the standard rule and the reports read.
PREPARED_COLUMNS = ("nom_norm", "prenom_norm", "birth_date", "death_date", "date_deces")
_MAX_RANGES = 32


def drop_unknown_births(deaths: DataFrame) -> DataFrame:
    """Drop the records whose birth date is the ``UNKNOWN_BIRTH`` sentinel. Null birth dates are kept."""
    return deaths.filter(~F.col("date_naissance").eqNullSafe(UNKNOWN_BIRTH))


def with_normalized_names(deaths: DataFrame) -> DataFrame:
    """Add ``nom_norm`` and ``prenom_norm``, the normalised names."""
    return deaths.withColumns(
        {"nom_norm": normalize_name("nom"), "prenom_norm": normalize_name("prenom")}
    )


def with_birth_date(deaths: DataFrame) -> DataFrame:
    """Add ``birth_date``, parsed from ``date_naissance``."""
    return deaths.withColumn(
        "birth_date", with_pushdown_barrier(parse_register_date("date_naissance"))
    )


def with_death_date(deaths: DataFrame) -> DataFrame:
    """Add ``death_date``, parsed from ``date_deces``."""
    return deaths.withColumn(
        "death_date", with_pushdown_barrier(parse_register_date("date_deces"))
    )


def to_death_records(deaths: DataFrame) -> DataFrame:
    """Convert register rows or notices to the input format for record linkage."""
    return with_normalized_names(with_birth_date(drop_unknown_births(deaths)))


def with_folded_names(records: DataFrame) -> DataFrame:
    """Add ``plain_nom`` and ``plain_prenom``, the folded names used by the relaxed rules, unless already present."""
    if "plain_nom" in records.columns:
        return records
    return records.withColumns(
        {"plain_nom": fold_name("nom"), "plain_prenom": fold_name("prenom")}
    )


def prepare_records(deaths: DataFrame) -> DataFrame:
    """Build the rows to persist for repeated matching: raw and derived columns, clustered by birth date.

    Only the raw text is shuffled. The names are normalised after the shuffle, as the files are written.
    """
    clustered = cluster_by_birth(with_birth_date(deaths), "nom", "prenom")
    return with_folded_names(with_normalized_names(clustered)).withColumn(
        "death_date", parse_register_date("date_deces")
    )


def cluster_by_birth(df: DataFrame, *secondary_sort_cols: str) -> DataFrame:
    """Repartition by birth month and sort by date, so that Parquet statistics enable data skipping.

    Unlike range partitioning, this needs no sampling pass over the input. Unlike bucketing, it lets a skewed
    placeholder date spread over as many files as it needs.
    """
    rebalanced = df.withColumn("_month", F.trunc("birth_date", "month")).hint(
        "rebalance", "_month"
    )
    return rebalanced.drop("_month").sortWithinPartitions(
        "birth_date", *secondary_sort_cols
    )


def filter_by_birth_dates(df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Keep the rows whose ``birth_date`` appears in ``reference_df``.

    The distinct dates are safe to collect and broadcast, as there is at most one per calendar day. They are
    also covered by a few range predicates, which are pushed down to the scan of a table clustered by birth date.
    """
    dates = materialize(reference_df.select("birth_date").dropna().distinct())
    epoch_days = np.sort(
        dates.select(F.unix_date("birth_date")).toArrow()[0].to_numpy()
    )
    largest_gap_indices = np.sort(np.argsort(-np.diff(epoch_days))[: _MAX_RANGES - 1])
    range_predicates = [
        f"birth_date BETWEEN date_from_unix_date({range_days[0]}) AND date_from_unix_date({range_days[-1]})"
        for range_days in np.split(epoch_days, largest_gap_indices + 1)
        if len(range_days)
    ]
    prefiltered = df.filter(" OR ".join(range_predicates) or "false")
    return prefiltered.join(F.broadcast(dates), "birth_date", "semi").select(
        *df.columns
    )
