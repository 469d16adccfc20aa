"""Analyses of surnames prone to match errors: frequent names, substrings of longer names and spelling variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.names import normalize_name
from escheat.operators.owners import sole_owners
from escheat.operators.spelling import trigram_similarity_join, substring_join
from escheat.scratch import materialize
from escheat.sources.catalog import Data, scan_deaths, scan_owners


def _build_vocabulary(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Return the distinct non-empty normalized values of ``column``, aliased to ``name``, with their row ``count``."""
    normalized_df = rows.select(
        with_pushdown_barrier(normalize_name(column)).alias(name)
    )
    return normalized_df.filter(F.col(name) != "").groupBy(name).count()


def approx_frequent_surnames(
    spark: SparkSession, data: Data, min_share: float = 0.001
) -> DataFrame:
    """Return the surnames that account for at least ``min_share`` of the register rows with a non-empty surname.

    These are the most likely to match a namesake. Partial aggregation before the shuffle keeps counting
    cheap, so the estimates are exact counts.
    """
    surname_counts = _build_vocabulary(scan_deaths(spark, data), "nom", "nom_norm")
    total = surname_counts.agg(F.sum("count")).scalar()
    frequencies = surname_counts.select(
        "nom_norm", F.col("count").alias("n_estimate"), total.alias("n_total")
    )
    return frequencies.filter(F.col("n_estimate") / F.col("n_total") >= min_share)


def surname_containment_exposure(spark: SparkSession, data: Data) -> DataFrame:
    """Count the exact and substring-only register matches for each sole owner surname."""
    owners = sole_owners(scan_owners(spark, data)).filter("surname != ''")
    owner_surnames = materialize(
        owners.groupBy("surname").agg(F.count("*").alias("n_owners"))
    )
    register_surnames = _build_vocabulary(scan_deaths(spark, data), "nom", "nom_norm")
    substring_matches = substring_join(
        owner_surnames, "surname", register_surnames, "nom_norm"
    )
    return (
        substring_matches.unionByName(owner_surnames, allowMissingColumns=True)
        .groupBy("surname", "n_owners")
        .agg(
            F.expr("sum(if(nom_norm = surname, count, 0)) AS n_equal"),
            F.expr("sum(if(nom_norm != surname, count, 0)) AS n_longer"),
            F.expr("count_if(nom_norm != surname) AS n_longer_names"),
        )
    )


def approx_surname_variants(
    spark: SparkSession, data: Data, min_similarity: float = 0.6
) -> DataFrame:
    """Find spelling variants, by trigram similarity, for owner surnames with no exact match in the register."""
    register_surnames = _build_vocabulary(
        scan_deaths(spark, data), "nom", "nom_norm"
    ).drop("count")
    owner_surnames = _build_vocabulary(
        scan_owners(spark, data), "dnomlp", "surname"
    ).drop("count")
    unmatched_surnames = owner_surnames.join(
        register_surnames, F.expr("surname = nom_norm"), "anti"
    )
    return trigram_similarity_join(
        unmatched_surnames, register_surnames, min_similarity
    )
