"""Coverage jobs: which records the reports exclude, and why."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions.dates import age_years, subtract_years
from escheat.functions.outlines import GEOMETRY_METADATA, require_multipolygon
from escheat.operators.holdings import attach_holding_counts, is_dwelling
from escheat.operators.joins import skew_join
from escheat.operators.linkage import (
    death_summary,
    latest_death_date,
    mark_deceased,
    filter_unmatched,
)
from escheat.operators.owners import (
    accounts,
    distinct_holders,
    sole_owners_at_date,
    is_plausible_age,
    joint_holders,
)
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.sources.catalog import (
    Data,
    Sources,
    scan_communes,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_parcels,
    scan_premises,
)


def _with_account_outcome(
    spark: SparkSession, data: Data, rows: DataFrame, rules: Rules
) -> DataFrame:
    """Add ``account_outcome``: the first rule that excludes the row's account from the reports, else ``reported``."""
    flagged_accounts = mark_deceased(
        accounts(scan_owners(spark, data)), leads.register(spark, data)
    )
    outcome = (
        F.when(F.col("n_rows") > 1, "several_rows")
        .when(F.isnull("birth_date"), "no_birth_date")
        .when(~F.col("deceased"), "no_match")
        .when(
            ~is_plausible_age(age_years("birth_date", rules.as_of), rules),
            "implausible_age",
        )
        .otherwise("reported")
    )
    outcomes = flagged_accounts.select("id_dnupro", outcome.alias("account_outcome"))
    return skew_join(rows, outcomes, ["id_dnupro"], "left").fillna(
        {"account_outcome": "no_owner"}
    )


def _left_join_with_indicator(
    rows: DataFrame, table: DataFrame, indicator_col: str
) -> DataFrame:
    """Left join on the unique first column of ``table``, adding ``indicator_col``, which is null for unmatched rows."""
    return skew_join(
        rows, table.withColumn(indicator_col, F.lit(True)), table.columns[:1], "left"
    )


def _location_outcome() -> Column:
    return F.when(F.isnull("has_parcel"), "no_parcel").when(
        F.isnull("has_commune"), "no_commune"
    )


@dated
def premises_report_exclusions(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Label each lot row with the first reason it is excluded from the premises report, or ``reported``."""
    premises = _with_account_outcome(spark, data, scan_premises(spark, data), rules)
    premises = _left_join_with_indicator(
        premises, scan_parcels(spark, data).select("id_par"), "has_parcel"
    )
    premises = _left_join_with_indicator(
        premises, scan_communes(spark, data).select("id_com"), "has_commune"
    )
    outcome = (
        F.when(~is_dwelling(rules).eqNullSafe(True), "not_dwelling")
        .when(F.col("account_outcome") != "reported", F.col("account_outcome"))
        .otherwise(_location_outcome().otherwise("reported"))
    )
    premises_outcomes = premises.select(
        "id_local", "id_dnupro", outcome.alias("outcome")
    )
    lots = scan_lots(spark, data).select("id_local", "klot")
    return skew_join(lots, premises_outcomes, ["id_local"], "left").fillna(
        {"outcome": "no_premises"}
    )


@dated
def parcel_report_funnel(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Aggregate parcel link counts and land area by municipality and outcome (exclusion reason or ``reported``)."""
    parcels = scan_parcels(spark, data).select("id_par", "id_com")
    parcels = _left_join_with_indicator(
        parcels, scan_communes(spark, data).select("id_com"), "has_commune"
    )
    links = _left_join_with_indicator(
        scan_parcel_links(spark, data),
        parcels.select("id_par", "has_commune"),
        "has_parcel",
    )
    outcome = _location_outcome().otherwise(F.col("account_outcome"))
    return (
        _with_account_outcome(spark, data, links, rules)
        .groupBy("id_com", outcome.alias("outcome"))
        .agg(
            F.expr("count(*) AS n_links"), F.expr("coalesce(sum(dcntpa), 0) AS area_m2")
        )
    )


def repeated_account_diagnosis(spark: SparkSession, data: Data) -> DataFrame:
    """Classify multi-row accounts as joint, duplicated or both, and attach their holding counts."""
    account_counts = (
        distinct_holders(scan_owners(spark, data))
        .groupBy("id_dnupro")
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("count(*) AS n_holders"))
    )
    kind = (
        F.when(F.col("n_holders") == 1, "duplicate")
        .when(F.col("n_holders") == F.col("n_rows"), "joint")
        .otherwise("joint_with_duplicates")
    )
    multi_row_accounts = account_counts.filter("n_rows > 1").withColumn("kind", kind)
    return attach_holding_counts(
        multi_row_accounts, scan_parcel_links(spark, data), scan_premises(spark, data)
    )


@dated
def unmatched_centenarians(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return sole owners aged 100+ with property and no death match; they may have died before the register began."""
    centenarians = sole_owners_at_date(scan_owners(spark, data), rules.as_of).filter(
        F.col("age").between(100, rules.max_age)
    )
    born_in_range = F.col("birth_date").between(
        subtract_years(rules.as_of, rules.max_age + 1), subtract_years(rules.as_of, 100)
    )
    unmatched = filter_unmatched(
        centenarians, leads.register(spark, data).filter(born_in_range)
    )
    owner_details = unmatched.select(
        "id_dnupro", "dnomlp", "dprnlp", "ccodem", "birth_date", "age"
    )
    with_counts = attach_holding_counts(
        owner_details, scan_parcel_links(spark, data), scan_premises(spark, data)
    )
    return with_counts.filter("n_parcels + n_premises > 0")


def _joint_accounts(spark: SparkSession, data: Data, rules: Rules) -> DataFrame:
    holders = death_summary(
        joint_holders(scan_owners(spark, data)),
        leads.register(spark, data),
        rules,
        how="left",
    )
    return holders.groupBy("id_dnupro").agg(
        F.expr("count(*) AS n_holders"),
        F.expr("count(n_matches) AS n_deceased"),
        latest_death_date(),
        F.expr("bool_and(deces_tres_ancien IS TRUE) AS all_tres_ancien"),
    )


@dated
def joint_account_deaths(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Report whether none, some or all of the holders of each multi-row account are deceased."""
    status = "CASE n_deceased WHEN 0 THEN 'none' WHEN n_holders THEN 'all' ELSE 'some' END AS status"
    return _joint_accounts(spark, data, rules).selectExpr(
        "id_dnupro", "n_holders", "n_deceased", status, "date_deces"
    )


@dated
def joint_estate_parcels(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Return the parcels of multi-row accounts whose holders are all deceased, with geometry for mapping."""
    all_deceased = (
        _joint_accounts(spark, data, rules)
        .filter("n_deceased = n_holders")
        .drop("n_deceased")
    )
    geom = require_multipolygon("geom", Sources.of(data).srid).alias("geom")
    parcels = leads.held_parcels(spark, data, all_deceased).select(
        "id_dnupro",
        "id_par",
        "id_com",
        "commune",
        "contenance",
        "n_holders",
        "date_deces",
        "all_tres_ancien",
        geom,
    )
    return parcels.withMetadata("geom", GEOMETRY_METADATA)
