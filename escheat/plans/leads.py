"""Deceased owners and their property: the base datasets for the reports and all downstream jobs.

A lead is an unformatted report row that still has its account ID, person columns and raw geometry.
"""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators import holdings
from escheat.operators.joins import skew_join
from escheat.operators.linkage import death_flags, death_summary, merged_death_span_aggs
from escheat.operators.owners import sole_owners_at_date, keep_plausible_ages
from escheat.operators.register import filter_by_birth_dates, to_death_records
from escheat.operators.sieves import KeyBloomFilter
from escheat.rules import Rules
from escheat.schemas import LOTS, PARCEL_LINKS, PARCELS, PREMISES
from escheat.scratch import materialize
from escheat.sources.catalog import (
    Data,
    Sources,
    scan_communes,
    scan_deaths,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_parcels,
    scan_premises,
)
from escheat.sources.store import StoredTable


def register(
    spark: SparkSession, data: Data, people: DataFrame | None = None
) -> DataFrame:
    """Read the death records and their raw fields from the prepared register, falling back to the raw register.

    If the ``people`` to be matched are given, a prepared register is filtered to their birth dates.
    """
    if not (prepared_path := Sources.of(data).prepared_register):
        return to_death_records(scan_deaths(spark, data))
    records = StoredTable(spark, prepared_path).read()
    return records if people is None else filter_by_birth_dates(records, people)


def reportable_owners(spark: SparkSession, data: Data, rules: Rules) -> DataFrame:
    """Return sole owners whose age is within the plausible range."""
    return keep_plausible_ages(
        sole_owners_at_date(scan_owners(spark, data), rules.as_of), rules
    )


def deceased_owners(spark: SparkSession, data: Data, rules: Rules) -> DataFrame:
    """Return one row per reportable owner matched in the register, with age, death dates and flags."""
    owners = reportable_owners(spark, data, rules)
    return death_summary(owners, register(spark, data, owners), rules)


def filter_sources_by_owners(
    spark: SparkSession,
    data: Data,
    owners: DataFrame,
    account_filter: KeyBloomFilter | None = None,
) -> Sources:
    """Bloom-filter the sources to the property of the materialized ``owners``, so that later joins shuffle less.

    A few false positives may remain. The parcels are materialized because both reports read them. Pass
    ``account_filter`` to reuse an existing Bloom filter of the account IDs.
    """
    account_filter = account_filter or KeyBloomFilter(owners, ["id_dnupro"])
    links = materialize(account_filter.likely(scan_parcel_links(spark, data)))
    premises = materialize(account_filter.likely(scan_premises(spark, data)))
    lots = KeyBloomFilter(premises, ["id_local"]).likely(scan_lots(spark, data))
    parcel_filter = KeyBloomFilter(
        links.select("id_par").union(premises.select("id_par")), ["id_par"]
    )
    parcels = materialize(parcel_filter.likely(scan_parcels(spark, data)))
    tables = {
        PARCEL_LINKS.name: links,
        PREMISES.name: premises,
        LOTS.name: lots,
        PARCELS.name: parcels,
    }
    return Sources.of(data).with_tables(tables)


def parcel_leads(spark: SparkSession, data: Data, owners: DataFrame) -> DataFrame:
    """Return one row per link between one of ``owners`` and a mapped parcel in a known municipality."""
    owned_parcels = holdings.parcels_with_owner(
        scan_parcels(spark, data), scan_parcel_links(spark, data), owners
    )
    return holdings.attach_commune(owned_parcels, scan_communes(spark, data))


def attach_parcel_location(spark: SparkSession, data: Data, df: DataFrame) -> DataFrame:
    """Join ``df`` to the parcels on ``id_par``, adding the parcel columns and the municipality name."""
    return holdings.attach_commune(
        skew_join(df, scan_parcels(spark, data), ["id_par"]), scan_communes(spark, data)
    )


def held_parcels(spark: SparkSession, data: Data, owners: DataFrame) -> DataFrame:
    """Return one row per distinct ``owners`` row and parcel of its account, with the maximum ``contenance``."""
    links = scan_parcel_links(spark, data).select("id_dnupro", "id_par", "dcntpa")
    by_owner_and_parcel = holdings.keep_deceased(links, owners).groupBy(
        *owners.columns, "id_par"
    )
    return attach_parcel_location(
        spark, data, by_owner_and_parcel.agg(F.max("dcntpa").alias("contenance"))
    )


def reported_parcels(spark: SparkSession, data: Data, rules: Rules) -> DataFrame:
    """Return one row per reported parcel, with its maximum ``contenance``, latest death date and flags set on any row."""
    links = holdings.keep_deceased(
        scan_parcel_links(spark, data), deceased_owners(spark, data, rules)
    )
    parcels = links.groupBy("id_par").agg(
        F.expr("coalesce(max(dcntpa), 0) AS contenance"),
        F.expr("bool_or(gparbat <=> '1') AS built"),
        *merged_death_span_aggs(),
    )
    return attach_parcel_location(spark, data, parcels.withColumns(death_flags(rules)))


def premises_leads(
    spark: SparkSession,
    data: Data,
    owners: DataFrame,
    rules: Rules,
    lots: Literal["each", "any", "none"] = "each",
) -> DataFrame:
    """Return the dwellings of ``owners`` that have a parcel and a known municipality.

    ``lots`` selects one row per lot (``each``), per dwelling with a lot (``any``) or per dwelling without one (``none``).
    """
    dwellings = holdings.premises_with_owner(
        holdings.keep_dwellings(scan_premises(spark, data), rules), owners
    )
    if lots == "each":
        joined = holdings.lots_with_premises(scan_lots(spark, data), dwellings)
    else:
        ids_with_lot = scan_lots(spark, data).select("id_local").distinct()
        joined = dwellings.join(
            ids_with_lot, "id_local", {"any": "semi", "none": "anti"}[lots]
        )
    with_commune = holdings.attach_commune(joined, scan_communes(spark, data))
    return holdings.attach_geometry(with_commune, scan_parcels(spark, data))


def reported_premises(spark: SparkSession, data: Data, rules: Rules) -> DataFrame:
    """Return one row per dwelling in the premises report, regardless of its number of lots."""
    return premises_leads(
        spark, data, deceased_owners(spark, data, rules), rules, lots="any"
    )
