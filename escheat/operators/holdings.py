"""Joins of parcels, premises and lots to accounts.

Inner joins are intentional: a row with no matching owner, parcel or municipality is
dropped, and duplicate rows are preserved.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escheat.functions.labels import lot_share
from escheat.functions.outlines import GEOMETRY_METADATA
from escheat.operators.joins import skew_join
from escheat.rules import Rules


def is_dwelling(rules: Rules) -> Column:
    """Check whether the premises type code exactly matches a dwelling type."""
    return F.col("dteloc").isin(*rules.dwelling_types)


def keep_dwellings(premises: DataFrame, rules: Rules) -> DataFrame:
    """Filter premises to houses and flats."""
    return premises.filter(is_dwelling(rules))


def lots_with_premises(lots: DataFrame, premises: DataFrame) -> DataFrame:
    """Join each lot row to its premises."""
    return lots.join(premises, "id_local")


def premises_with_owner(premises: DataFrame, owners: DataFrame) -> DataFrame:
    """Join premises to their account's row in ``owners``."""
    return skew_join(premises, owners, ["id_dnupro"])


def keep_deceased(df: DataFrame, death_summary: DataFrame) -> DataFrame:
    """Keep the rows whose account is in ``death_summary``, adding its death date and flags."""
    return skew_join(df, death_summary, ["id_dnupro"])


def parcels_with_owner(
    parcels: DataFrame, links: DataFrame, owners: DataFrame
) -> DataFrame:
    """Join each link to its account's row in ``owners`` and to its parcel, taking ``id_com`` from the parcel.

    Owners are joined first because they filter rows; the geometries are wide, so they are joined last.
    """
    return skew_join(
        skew_join(links.drop("id_com"), owners, ["id_dnupro"]), parcels, ["id_par"]
    )


def attach_geometry(df: DataFrame, parcels: DataFrame) -> DataFrame:
    """Add ``geom``, the geometry of the row's parcel."""
    return skew_join(df, parcels.select("id_par", "geom"), ["id_par"])


def attach_commune(df: DataFrame, communes: DataFrame) -> DataFrame:
    """Add ``commune``, the name of the row's municipality. Spark broadcasts the lookup if it is small enough."""
    return skew_join(df, communes.selectExpr("id_com", "texte AS commune"), ["id_com"])


def attach_holding_counts(
    df: DataFrame, links: DataFrame, premises: DataFrame
) -> DataFrame:
    """Add the account's ``n_parcels`` (distinct) and ``n_premises``, defaulting to 0."""
    parcels = links.select("id_dnupro", "id_par").dropna().distinct()
    holdings = parcels.selectExpr("id_dnupro", "true AS is_parcel").union(
        premises.selectExpr("id_dnupro", "false")
    )
    counts = holdings.groupBy("id_dnupro").agg(
        F.expr("count_if(is_parcel) AS n_parcels"),
        F.expr("count_if(NOT is_parcel) AS n_premises"),
    )
    return df.join(counts, "id_dnupro", "left").fillna(0, ["n_parcels", "n_premises"])


def condominium_lots(lots: DataFrame, premises: DataFrame) -> DataFrame:
    """Return lot rows with their ``share`` and the parcel that identifies their condominium."""
    shares = lots.select(
        "id_local", "klot", lot_share("dnumql", "ddenql").alias("share")
    )
    # Force a sort-merge join: Spark underestimates this narrow projection and would broadcast millions of premises.
    with_parcel = lots_with_premises(
        shares, premises.select("id_local", "id_par").hint("merge")
    )
    return with_parcel.filter("klot IS NOT NULL AND id_par IS NOT NULL")


def project_report(
    df: DataFrame, schema: StructType, derived_cols: Mapping[str, Column]
) -> DataFrame:
    """Select the schema's columns in order, from ``derived_cols`` or else ``df``, and set the ``geom`` metadata."""
    return (
        df.withColumns(dict(derived_cols))
        .selectExpr(*schema.names)
        .withMetadata("geom", GEOMETRY_METADATA)
    )


def oldest_death_first(report: DataFrame) -> DataFrame:
    """Sort premises by their death date string, nulls last.

    Rows with equal sort keys go to one task, so ties are broken by id, and duplicates by source partition.
    """
    return report.orderBy(
        F.col("date_deces").asc_nulls_last(), "id_local", "klot", F.spark_partition_id()
    )
