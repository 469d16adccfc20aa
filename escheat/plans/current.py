"""Current-state jobs, which apply the death notice and transfer feeds to the yearly snapshot."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators import deeds
from escheat.operators.holdings import keep_deceased
from escheat.operators.register import with_death_date
from escheat.operators.sieves import KeyBloomFilter
from escheat.plans import leads
from escheat.plans.reports import build_premises_report
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import DEATHS, NOTICES, PREMISES, TRANSFERS
from escheat.scratch import materialize
from escheat.sources.catalog import Data, Sources, scan, scan_deaths, scan_premises


def _sources_with_notices(spark: SparkSession, data: Data) -> Sources:
    """Return the sources with the death notices appended to the death register."""
    deaths = scan_deaths(spark, data).union(
        scan(spark, data, NOTICES).select(*DEATHS.schema.names)
    )
    return replace(
        Sources.of(data).with_tables({DEATHS.name: deaths}), prepared_register=None
    )


def sources_with_transfers(
    spark: SparkSession,
    data: Data,
    deceased: DataFrame,
    accounts: KeyBloomFilter | None = None,
) -> Sources:
    """Return the sources with premises filtered to those still in the estates of the materialized ``deceased`` owners.

    Premises are assigned to the account on their latest deed. Premises transferred to that account after the
    death date their report row would show are not part of an estate. Pass ``accounts`` to reuse an existing
    Bloom filter of the owners' accounts.
    """
    premises = scan_premises(spark, data)
    transfers = scan(spark, data, TRANSFERS)
    accounts = accounts or KeyBloomFilter(deceased, ["id_dnupro"])
    candidate_entries = accounts.likely(
        deeds.all_ownership_entries(premises, transfers)
    )
    premises_filter = KeyBloomFilter(
        materialize(candidate_entries.select("id_local")), ["id_local"]
    )
    premises = materialize(premises_filter.likely(premises))
    holders = deeds.latest_entries(
        deeds.all_ownership_entries(premises, premises_filter.likely(transfers)),
        "id_local",
    )
    acquired_after_death = F.expr(
        "(id_mutation IS NOT NULL AND date_acte > coalesce(death_date, last_death)) IS TRUE"
    )
    in_estates = keep_deceased(
        holders.filter("NOT demolished"), with_death_date(deceased)
    ).filter(~acquired_after_death)
    estate_premises = premises.drop("id_dnupro").join(
        in_estates.select("id_local", "id_dnupro"), "id_local"
    )
    return Sources.of(data).with_tables({PREMISES.name: estate_premises})


@dated
def current_deceased_owner_premises(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Build the premises report including new death notices and excluding premises since transferred or demolished."""
    deceased = materialize(
        leads.deceased_owners(spark, _sources_with_notices(spark, data), rules)
    )
    return build_premises_report(
        spark, sources_with_transfers(spark, data, deceased), deceased, rules
    )


@dated
def premises_held_at_death(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the premises in each deceased owner's estate: those held on their latest matched death date.

    ``left_estate`` is the date of the next deed. ``days_in_estate`` runs to that date, or else to the as-of date.
    """
    owners = leads.deceased_owners(spark, _sources_with_notices(spark, data), rules)
    periods = deeds.build_ownership_periods(
        deeds.all_ownership_entries(
            scan_premises(spark, data), scan(spark, data, TRANSFERS)
        )
    )
    held_at_death = keep_deceased(
        periods, owners.filter(F.col("last_death") <= rules.as_of)
    ).filter("(valid_from > last_death OR valid_to <= last_death) IS NOT TRUE")
    return held_at_death.select(
        "id_dnupro",
        "id_local",
        F.col("last_death").alias("death_date"),
        F.col("valid_to").alias("left_estate"),
        F.datediff(F.coalesce("valid_to", F.lit(rules.as_of)), "last_death").alias(
            "days_in_estate"
        ),
    )
