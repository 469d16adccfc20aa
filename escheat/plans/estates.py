"""Case lists for staff who follow up on the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escheat.functions.dates import subtract_years
from escheat.functions.labels import estate_known
from escheat.operators.holdings import condominium_lots, keep_deceased
from escheat.operators.joins import skew_join, union_all
from escheat.operators.linkage import (
    join_person_results,
    latest_death_date,
    mark_deceased,
)
from escheat.operators.owners import (
    PERSON_COLUMNS,
    distinct_holders,
    keep_complete_identities,
    single_holder_accounts,
)
from escheat.operators.register import with_death_date
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.scratch import materialize
from escheat.sources.catalog import (
    Data,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_premises,
)


def _reported_properties(
    spark: SparkSession, data: Data, owners: DataFrame, rules: Rules
) -> DataFrame:
    """Return the distinct parcels and dwellings in the two reports for ``owners``, identified by ``kind`` and ``id_bien``."""
    owners = materialize(owners)
    detail_cols = ("id_com", "commune", *owners.columns)
    parcels = leads.held_parcels(spark, data, owners).selectExpr(
        "'parcel' AS kind", "id_par AS id_bien", *detail_cols
    )
    premises = leads.premises_leads(spark, data, owners, rules, lots="any")
    return parcels.union(premises.selectExpr("'premises'", "id_local", *detail_cols))


@dated
def ownerless_property_candidates(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return parcels and dwellings whose owner matches a death older than the legal threshold for ownerless property.

    A case is ``contested`` if the owner also matches a death that is not past the threshold.
    """
    long_deceased = leads.deceased_owners(spark, data, rules).filter(
        "deces_tres_ancien"
    )
    contested = F.col("last_death") >= subtract_years(rules.as_of, rules.very_old_years)
    case_cols = ("date_deces", "first_death", "contested", "estate_known")
    owners = long_deceased.withColumns(
        {"contested": contested, "estate_known": estate_known("ccodem")}
    )
    properties = _reported_properties(
        spark, data, owners.select("id_dnupro", *case_cols), rules
    )
    return properties.select(
        "kind", "id_bien", "id_dnupro", "id_com", "commune", *case_cols
    )


@dated
def commune_worklists(
    spark: SparkSession, data: Data, rules: Rules = TODAY, length: int = 10
) -> DataFrame:
    """Return the top ``length`` estates per municipality, prioritised by oldest death date."""
    deceased = with_death_date(leads.deceased_owners(spark, data, rules))
    death_dates = deceased.filter("death_date IS NOT NULL").select(
        "id_dnupro", "death_date"
    )
    cases = (
        _reported_properties(spark, data, death_dates, rules)
        .groupBy("id_com", "commune", "id_dnupro", "death_date")
        .agg(
            F.expr("count_if(kind = 'parcel') AS n_parcels"),
            F.expr("count_if(kind = 'premises') AS n_premises"),
        )
    )
    # Spark applies the top-N limit within each partition before shuffling by municipality.
    priority = F.row_number().over(
        Window.partitionBy("id_com").orderBy("death_date", "id_dnupro")
    )
    return cases.select(
        "id_com", priority.alias("priorite"), *cases.columns[1:]
    ).filter(F.col("priorite") <= length)


@dated
def estate_portfolios(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Aggregate each deceased person's accounts into one estate, with totals for land, premises and municipalities."""
    commune_stack_args = "'commune', id_com, NULL"
    items = union_all(
        [
            scan_owners(spark, data).selectExpr(
                "id_dnupro", "'account' AS kind", "id_dnupro AS item"
            ),
            scan_parcel_links(spark, data).selectExpr(
                "id_dnupro",
                f"stack(2, 'parcel', id_par, dcntpa, {commune_stack_args}) AS (kind, item, amount)",
            ),
            scan_premises(spark, data).selectExpr(
                "id_dnupro",
                f"stack(2, 'premises', id_local, dvltrt, {commune_stack_args}) AS (kind, item, amount)",
            ),
        ]
    )
    estate_items = keep_deceased(
        items.filter("item IS NOT NULL"), leads.deceased_owners(spark, data, rules)
    )
    distinct_items = estate_items.groupBy(
        *PERSON_COLUMNS, "date_deces", "kind", "item"
    ).agg(F.max("amount").alias("amount"))
    return distinct_items.groupBy(*PERSON_COLUMNS).agg(
        F.expr("count_if(kind = 'account') AS n_accounts"),
        latest_death_date(),
        F.expr("count_if(kind = 'parcel') AS n_parcels"),
        F.expr("sum(if(kind = 'parcel', amount, 0)) AS area_m2"),
        F.expr("count_if(kind = 'premises') AS n_premises"),
        F.expr("sum(if(kind = 'premises', amount, 0)) AS rental_value"),
        F.expr("count_if(kind = 'commune') AS n_communes"),
    )


def surviving_co_holders(spark: SparkSession, data: Data) -> DataFrame:
    """Return contacts for each estate: people who share another account with its owner and have no death record."""
    owners = scan_owners(spark, data)
    holders = keep_complete_identities(distinct_holders(owners)).drop("n_rows")
    flagged_holders = materialize(mark_deceased(holders, leads.register(spark, data)))
    deceased = flagged_holders.filter("deceased").drop("deceased")
    estates = skew_join(deceased, single_holder_accounts(owners), ["id_dnupro"], "semi")

    # Filter to persons with an estate before joining to survivors, so the join produces no pairs that are later discarded.
    estate_holders = join_person_results(
        deceased, estates.select(*PERSON_COLUMNS).distinct(), "semi"
    )
    survivors = flagged_holders.filter("NOT deceased").select(
        "id_dnupro", F.struct(*PERSON_COLUMNS).alias("survivor")
    )
    contacts = (
        skew_join(estate_holders, survivors, ["id_dnupro"])
        .groupBy(*PERSON_COLUMNS, "survivor")
        .agg(F.count("*").alias("n_shared"), F.min("id_dnupro").alias("first_shared"))
    )
    return join_person_results(estates, contacts).select(
        "id_dnupro", "survivor.*", "n_shared", "first_shared"
    )


@dated
def condominium_deceased_shares(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return condominiums in which deceased owners hold lots, with the total ownership share of those lots."""
    reported = leads.reported_premises(spark, data, rules).select(
        "id_local", "id_dnupro"
    )
    lots = condominium_lots(scan_lots(spark, data), scan_premises(spark, data))
    by_lot_and_by_account = (
        skew_join(lots, reported, ["id_local"], "left")
        .groupingSets(
            [["id_par", "klot"], ["id_par", "id_dnupro"]], "id_par", "klot", "id_dnupro"
        )
        .agg(
            F.expr("coalesce(max(share), 0) AS share"),
            F.expr("count(id_dnupro) > 0 AS deceased"),
        )
    )
    condominiums = by_lot_and_by_account.groupBy("id_par").agg(
        F.expr("count(klot) AS n_lots"),
        F.expr("count(klot) FILTER (WHERE deceased) AS n_deceased_lots"),
        F.expr("count(id_dnupro) AS n_accounts"),
        F.expr(
            "sum(share) FILTER (WHERE deceased AND klot IS NOT NULL) AS deceased_share"
        ),
    )
    return condominiums.filter("n_deceased_lots > 0")
