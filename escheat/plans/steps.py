"""Individual report transformations, each applied in isolation to full tables.

Use these to debug a missing or incorrect report row: each shows the effect of a single rule on the
source data, with the input columns next to the output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions import dates, labels, names, outlines
from escheat.operators import holdings, linkage, owners, register
from escheat.plans import leads, reports
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import DWELLING_REPORT, EARLIER_OWNERS, OWNERS, VERIFICATIONS
from escheat.sources.catalog import (
    Data,
    Sources,
    scan,
    scan_communes,
    scan_deaths,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_parcels,
    scan_premises,
)


def normalize_name(spark: SparkSession, data: Data) -> DataFrame:
    """Return the death register's names with the normalized forms used for matching."""
    return register.with_normalized_names(
        scan_deaths(spark, data).select("nom", "prenom")
    )


def contains_pattern(spark: SparkSession, data: Data) -> DataFrame:
    """Return the LIKE pattern used to search for each holder's surname."""
    pattern = names.contains_pattern(names.normalize_name("dnomlp"))
    return scan_owners(spark, data).select(
        "id_dnupro", "dnomlp", pattern.alias("pattern")
    )


def name_contains(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the surname match condition for each manually reviewed pair."""
    is_contained = names.name_contains(
        names.normalize_name("nom"), names.normalize_name("dnomlp")
    )
    return scan(spark, data, VERIFICATIONS).select(
        "id_verif", "dnomlp", "nom", is_contained.alias("contained")
    )


def same_birth_date(spark: SparkSession, data: Data) -> DataFrame:
    """Evaluate the birth date match condition for each manually reviewed pair."""
    is_match = linkage.same_birth_date("date_naissance", "jdatnss")
    return scan(spark, data, VERIFICATIONS).select(
        "id_verif", "jdatnss", "date_naissance", is_match.alias("same_birth")
    )


def parse_owner_date(spark: SparkSession, data: Data) -> DataFrame:
    """Parse each holder's birth date."""
    return owners.with_person_columns(scan_owners(spark, data)).select(
        "id_dnupro", "jdatnss", "birth_date"
    )


def parse_register_date(spark: SparkSession, data: Data) -> DataFrame:
    """Parse the birth and death dates of each register row."""
    return register.with_death_date(
        register.with_birth_date(scan_deaths(spark, data).drop("nom", "prenom"))
    )


def as_text(spark: SparkSession, data: Data) -> DataFrame:
    """Cast the typed columns of the previous owners release to strings."""
    string_cols = [
        labels.as_text(F.col(name)).alias(name) for name in ("naissance", "millesime")
    ]
    return scan(spark, data, EARLIER_OWNERS).select("compte", *string_cols)


@dated
def age_years(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Compute each holder's age on the as-of date."""
    return parse_owner_date(spark, data).withColumn(
        "age", dates.age_years("birth_date", rules.as_of)
    )


@dated
def years_before(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Compute the days from each death to the ownerless property cutoff; negative for deaths after the cutoff."""
    cutoff = dates.subtract_years(rules.as_of, rules.very_old_years)
    days = F.datediff(cutoff, dates.parse_register_date("date_deces"))
    return scan_deaths(spark, data).select(
        "date_deces", cutoff.alias("cutoff"), days.alias("days_before_cutoff")
    )


@dated
def death_recency(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Flag each death as within or beyond the recent-death cutoff; both flags are false on the cutoff date."""
    within, beyond = dates.death_recency_flags(
        dates.parse_register_date("date_deces"), rules.as_of, rules.recent_years
    )
    return scan_deaths(spark, data).select(
        "date_deces", within.alias("is_within"), beyond.alias("is_beyond")
    )


def drop_unknown_births(spark: SparkSession, data: Data) -> DataFrame:
    """Filter out register rows whose birth date is marked as unknown."""
    return register.drop_unknown_births(scan_deaths(spark, data))


def single_holder_accounts(spark: SparkSession, data: Data) -> DataFrame:
    """Return the accounts that have exactly one holder row."""
    return owners.single_holder_accounts(scan_owners(spark, data))


def sole_owners(spark: SparkSession, data: Data) -> DataFrame:
    """Return the holder rows of single-holder accounts."""
    return owners.sole_owners(scan_owners(spark, data)).select(*OWNERS.schema.names)


@dated
def keep_plausible_ages(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the sole owners whose age is within the plausible range."""
    return leads.reportable_owners(spark, data, rules).select(
        "id_dnupro", "jdatnss", "age"
    )


def latest_death_date(spark: SparkSession, data: Data) -> DataFrame:
    """Return the death date reported for each matched account."""
    return reports.owner_death_summary(spark, data).select("id_dnupro", "date_deces")


@dated
def flag_recent_death(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the recent-death flag for each matched account."""
    return reports.owner_death_summary(spark, data, rules).select(
        "id_dnupro", "deces_recent"
    )


@dated
def flag_old_death(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Return the old-death flag for each matched account."""
    return reports.owner_death_summary(spark, data, rules).select(
        "id_dnupro", "deces_ancien"
    )


@dated
def flag_very_old_death(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return whether each matched account has a death older than the legal threshold."""
    return reports.owner_death_summary(spark, data, rules).select(
        "id_dnupro", "deces_tres_ancien"
    )


@dated
def keep_dwellings(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Filter premises to houses and flats."""
    return holdings.keep_dwellings(scan_premises(spark, data), rules)


def lots_with_premises(spark: SparkSession, data: Data) -> DataFrame:
    """Inner join lots to premises of any type."""
    return holdings.lots_with_premises(
        scan_lots(spark, data), scan_premises(spark, data)
    )


@dated
def premises_with_owner(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Inner join dwellings to their sole owners."""
    joined_df = holdings.premises_with_owner(
        keep_dwellings(spark, data, rules), sole_owners(spark, data)
    )
    return joined_df.select("id_local", *OWNERS.schema.names)


def parcels_with_owner(spark: SparkSession, data: Data) -> DataFrame:
    """Return the parcel links that match both a mapped parcel and a sole owner."""
    parcels = scan_parcels(spark, data)
    links = scan_parcel_links(spark, data)
    joined_df = holdings.parcels_with_owner(parcels, links, sole_owners(spark, data))
    return joined_df.select("id_par", "id_com", "dcntpa", *OWNERS.schema.names)


@dated
def keep_deceased(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Return premises of any type, condominium or not, whose sole owner matches the death register."""
    premises = scan_premises(spark, data).select("id_dnupro", "id_local", "dteloc")
    return holdings.keep_deceased(
        premises, reports.owner_death_summary(spark, data, rules)
    )


def attach_geometry(spark: SparkSession, data: Data) -> DataFrame:
    """Inner join premises to mapped parcels to add the raw parcel geometry."""
    return holdings.attach_geometry(
        scan_premises(spark, data).select("id_par", "id_local"),
        scan_parcels(spark, data),
    )


def attach_commune(spark: SparkSession, data: Data) -> DataFrame:
    """Inner join parcels to municipalities to add the municipality name."""
    return holdings.attach_commune(
        scan_parcels(spark, data).drop("geom"), scan_communes(spark, data)
    )


def strip_leading_zeros(spark: SparkSession, data: Data) -> DataFrame:
    """Strip leading zeros from each parcel's section and number for display."""
    display_cols = [
        labels.strip_leading_zeros(name).alias(name) for name in ("section", "parcelle")
    ]
    return scan_parcels(spark, data).select("id_par", *display_cols)


def section_id(spark: SparkSession, data: Data) -> DataFrame:
    """Build the cadastral section ID of each parcel."""
    return scan_parcels(spark, data).select(
        "id_par", labels.section_id("id_com", "pre", "section").alias("id_sec")
    )


def search_label(spark: SparkSession, data: Data) -> DataFrame:
    """Build the search label of each parcel in a known municipality."""
    label = labels.search_label("section", "parcelle", "commune")
    return attach_commune(spark, data).select("id_par", label.alias("recherche"))


def street_address(spark: SparkSession, data: Data) -> DataFrame:
    """Build the street address of each premises row."""
    address = labels.street_address("dnvoiri", "dindic", "dvoilib")
    return scan_premises(spark, data).select("id_local", address.alias("adresse"))


def dwelling_label(spark: SparkSession, data: Data) -> DataFrame:
    """Return the type label of each premises row; null for non-dwellings."""
    return scan_premises(spark, data).select(
        "id_local", "dteloc", labels.dwelling_label("dteloc").alias("type_local")
    )


def built_flag(spark: SparkSession, data: Data) -> DataFrame:
    """Return whether each parcel link marks its parcel as built on."""
    return scan_parcel_links(spark, data).select(
        "id_par", "gparbat", labels.built_flag("gparbat").alias("built")
    )


@dated
def flag_or_false(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Return the recent-death flag as reported for each death; false when the death date is unknown."""
    is_recent = labels.flag_or_false("is_within").alias("deces_recent")
    return death_recency(spark, data, rules).select("date_deces", is_recent)


def to_multipolygon(spark: SparkSession, data: Data) -> DataFrame:
    """Return all parcel geometries with Polygons promoted to MultiPolygons, without validation."""
    return scan_parcels(spark, data).select(
        "id_par", outlines.to_multipolygon("geom").alias("geom")
    )


def require_multipolygon(spark: SparkSession, data: Data) -> DataFrame:
    """Validate every taxed parcel's geometry. If this succeeds, no death record can make the parcel report fail."""
    taxed_df = scan_parcels(spark, data).join(
        scan_parcel_links(spark, data).select("id_par").distinct(), "id_par"
    )
    return taxed_df.select(
        "id_par",
        outlines.require_multipolygon("geom", Sources.of(data).srid).alias("geom"),
    )


@dated
def project_report(spark: SparkSession, data: Data, rules: Rules = TODAY) -> DataFrame:
    """Project the premises report columns for each reported dwelling, before the lot join fans out the rows."""
    return reports.format_dwelling_report(
        leads.reported_premises(spark, data, rules),
        DWELLING_REPORT,
        Sources.of(data).srid,
    )


@dated
def oldest_death_first(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the lots of deceased owners' premises of any type, sorted as in the premises report."""
    lots = holdings.lots_with_premises(
        scan_lots(spark, data), keep_deceased(spark, data, rules)
    )
    return holdings.oldest_death_first(lots.select("date_deces", "id_local", "klot"))
