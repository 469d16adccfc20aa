"""Reports on property held by deceased owners, and their intermediate tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escheat.functions import labels
from escheat.functions.outlines import require_multipolygon
from escheat.operators import holdings
from escheat.operators.linkage import DEATH_FLAG_COLUMNS, death_summary, link_deaths
from escheat.operators.owners import sole_owners_at_date, is_plausible_age, sole_owners
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import DWELLING_REPORT, OWNERS, PARCEL_REPORT, PREMISES_REPORT
from escheat.sources.catalog import (
    Data,
    Sources,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_premises,
)


def format_parcel_report(
    rows: DataFrame, srid: int, schema: StructType = PARCEL_REPORT
) -> DataFrame:
    """Project parcel leads onto the parcel report schema, or onto a schema with additional lead columns."""
    derived_columns = {
        "parcelle": labels.strip_leading_zeros("parcelle"),
        "section": labels.strip_leading_zeros("section"),
        "id_sec": labels.section_id("id_com", "pre", "section"),
        "recherche": labels.search_label("section", "parcelle", "commune"),
        "contenance": F.col("dcntpa"),
        "geom": require_multipolygon("geom", srid),
        "gparbat": labels.built_flag("gparbat"),
    }
    return holdings.project_report(rows, schema, derived_columns)


def build_parcel_report(
    spark: SparkSession,
    data: Data,
    deceased: DataFrame,
    schema: StructType = PARCEL_REPORT,
) -> DataFrame:
    """Build the parcel report for owners that have already been matched."""
    return format_parcel_report(
        leads.parcel_leads(spark, data, deceased), Sources.of(data).srid, schema
    )


def format_dwelling_report(rows: DataFrame, schema: StructType, srid: int) -> DataFrame:
    """Project premises leads onto the given report schema."""
    derived_columns = {
        "adresse": labels.street_address("dnvoiri", "dindic", "dvoilib"),
        "type_local": labels.dwelling_label("dteloc"),
        "geom": require_multipolygon("geom", srid),
    }
    column_renames = {
        "dnulot": "num_lot",
        "ccodep": "dep",
        "cconlc": "nature_local",
        "age": "age_proprietaire",
    }
    return holdings.project_report(
        rows.withColumnsRenamed(column_renames), schema, derived_columns
    )


def premises_rows(
    spark: SparkSession, data: Data, deceased: DataFrame, rules: Rules
) -> DataFrame:
    """Return the unsorted premises report rows for owners that have already been matched."""
    rows = leads.premises_leads(spark, data, deceased, rules)
    return format_dwelling_report(rows, PREMISES_REPORT, Sources.of(data).srid)


def build_premises_report(
    spark: SparkSession,
    data: Data,
    deceased: DataFrame,
    rules: Rules,
    schema: StructType = PREMISES_REPORT,
) -> DataFrame:
    """Build the premises report for owners that have already been matched.

    A global sort evaluates its input twice (once for sampling), so formatting and geometry validation run after it.
    """
    rows = holdings.oldest_death_first(
        leads.premises_leads(spark, data, deceased, rules)
    )
    return format_dwelling_report(rows, schema, Sources.of(data).srid)


@dated
def deceased_owner_parcels(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return land parcels whose sole owner is in the death register, formatted for a map layer.

    One row per parcel-owner link. Fails if a reported geometry is neither
    null nor a 2-D Polygon or MultiPolygon.
    """
    return build_parcel_report(spark, data, leads.deceased_owners(spark, data, rules))


@dated
def deceased_owner_premises(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return condominium houses and flats whose sole owner is in the death register, by ascending death date.

    One row per lot, with the geometry of the underlying parcel. Fails if that geometry is
    neither null nor a 2-D Polygon or MultiPolygon.
    """
    return build_premises_report(
        spark, data, leads.deceased_owners(spark, data, rules), rules
    )


@dated
def deceased_owner_dwellings_without_lot(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return deceased owners' non-condominium houses and flats, which the premises report excludes."""
    rows = leads.premises_leads(
        spark, data, leads.deceased_owners(spark, data, rules), rules, lots="none"
    )
    return format_dwelling_report(rows, DWELLING_REPORT, Sources.of(data).srid)


@dated
def sole_owners_with_age(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the owner of each single-row account, with their age and an age plausibility flag."""
    owners = sole_owners_at_date(scan_owners(spark, data), rules.as_of)
    age_plausible = is_plausible_age(F.col("age"), rules).alias("age_plausible")
    return owners.select(*OWNERS.schema.names, "birth_date", "age", age_plausible)


def owner_death_matches(spark: SparkSession, data: Data) -> DataFrame:
    """Return every (sole owner, death record) pair matched by the standard linkage rule, for auditing the reports."""
    owners = sole_owners(scan_owners(spark, data))
    pairs = link_deaths(owners, leads.register(spark, data, owners))
    return pairs.select(
        "id_dnupro", "dnomlp", "dprnlp", "birth_date", "nom", "prenom", "date_deces"
    )


@dated
def owner_death_summary(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the match count, death date and three death flags of each deceased sole owner, regardless of age."""
    owners = sole_owners(scan_owners(spark, data))
    summary = death_summary(owners, leads.register(spark, data, owners), rules)
    return summary.select("id_dnupro", "n_matches", "date_deces", *DEATH_FLAG_COLUMNS)


@dated
def dwelling_lots(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Return every condominium lot that is a house or flat, with all lot and premises columns."""
    dwellings = holdings.keep_dwellings(scan_premises(spark, data), rules)
    return holdings.lots_with_premises(scan_lots(spark, data), dwellings)


def parcel_search_directory(spark: SparkSession, data: Data) -> DataFrame:
    """Return the section ID, search label and address of every taxed parcel, for map search regardless of owner."""
    links = scan_parcel_links(spark, data).select(
        "id_par",
        "id_dnupro",
        labels.compact_address("dnvoiri", "dindic", "cconvo", "dvoilib").alias(
            "adresse"
        ),
        F.col("dcntpa").alias("contenance"),
        labels.built_flag("gparbat").alias("gparbat"),
    )
    return leads.attach_parcel_location(spark, data, links).select(
        "id_par",
        "id_dnupro",
        labels.section_id("id_com", "pre", "section").alias("id_sec"),
        labels.search_label("section", "parcelle", "commune").alias("recherche"),
        "adresse",
        "contenance",
        "gparbat",
    )
