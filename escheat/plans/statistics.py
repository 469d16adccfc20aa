"""Aggregate report statistics by municipality and department."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions.labels import SOCIAL_HOUSING_CODES, department, dwelling_label
from escheat.operators.joins import skew_join
from escheat.operators.linkage import death_band
from escheat.operators.owners import PERSON_COLUMNS
from escheat.operators.ranking import exact_median, rollup_with_total
from escheat.operators.register import with_death_date
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.scratch import materialize
from escheat.sources.catalog import Data, scan_parcel_links

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# Bounds the relative rank error of approximate quantiles at 1/10,000.
_QUANTILE_ACCURACY = 10_000


@dated
def deceased_land_rollup(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Compare deceased owners' land with all taxed land, rolled up by municipality, department and grand total.

    Each parcel is counted once, using the maximum taxed area across its links.
    """
    deceased = leads.deceased_owners(spark, data, rules).selectExpr(
        "id_dnupro", "true AS deceased"
    )
    links = skew_join(scan_parcel_links(spark, data), deceased, ["id_dnupro"], "left")
    parcels = links.groupBy("id_par").agg(
        F.max("dcntpa").alias("area"), F.bool_or("deceased").alias("deceased")
    )
    totals = rollup_with_total(
        leads.attach_parcel_location(spark, data, parcels).withColumn(
            "dep", department("id_com")
        ),
        ["dep", "id_com"],
        F.expr("count(id_par) AS n_parcels"),
        F.expr("coalesce(sum(area), 0) AS area_m2"),
        F.expr("count_if(deceased) AS n_deceased"),
        F.expr("coalesce(sum(area) FILTER (WHERE deceased), 0) AS deceased_m2"),
    )
    level = "CASE WHEN dep IS NULL THEN 'total' WHEN id_com IS NULL THEN 'departement' ELSE 'commune' END AS level"
    return totals.selectExpr(
        level, "*", "try_divide(deceased_m2, area_m2) AS area_share"
    )


@dated
def rental_value_at_stake(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Compute the total and median rental value of reported dwellings by department, type and time-since-death band."""
    group_keys = {
        "dep": F.col("ccodep"),
        "type_local": dwelling_label("dteloc"),
        "band": death_band(),
    }
    by_value = (
        leads.reported_premises(spark, data, rules)
        .withColumns(group_keys)
        .groupBy(*group_keys, "dvltrt")
    )
    social_housing_count = F.count_if(F.col("hlmsem").isin(*SOCIAL_HOUSING_CODES))
    value_counts = materialize(
        by_value.agg(
            F.count("*").alias("count"), social_housing_count.alias("n_social")
        )
    )
    totals = value_counts.groupBy(*group_keys).agg(
        F.expr("sum(count) AS n_premises"),
        F.expr("sum(n_social) AS n_social"),
        F.expr("coalesce(sum(count * dvltrt), 0) AS total_value"),
    )
    medians = exact_median(value_counts, "dvltrt", list(group_keys)).withColumnRenamed(
        "median", "median_value"
    )
    return skew_join(totals, medians, list(group_keys), "left", nulls_equal=True)


@dated
def approx_deceased_owner_counts(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Estimate the distinct person and parcel counts in the parcel report, per department and overall."""
    rows = leads.parcel_leads(spark, data, leads.deceased_owners(spark, data, rules))
    return rollup_with_total(
        rows.select(
            department("id_com").alias("dep"),
            F.xxhash64(*PERSON_COLUMNS).alias("person"),
            "id_par",
        ),
        ["dep"],
        F.count("id_par").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("person", _SKETCH_BITS)).alias(
            "n_persons"
        ),
        F.hll_sketch_estimate(F.hll_sketch_agg("id_par", _SKETCH_BITS)).alias(
            "n_parcels"
        ),
    )


@dated
def approx_days_since_death(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of days since death in the parcel report, by department."""
    owners = with_death_date(leads.deceased_owners(spark, data, rules)).filter(
        F.col("death_date") <= rules.as_of
    )
    days_since_death = F.datediff(F.lit(rules.as_of), "death_date").alias("days")
    percentiles = rollup_with_total(
        leads.parcel_leads(spark, data, owners).select(
            department("id_com").alias("dep"), days_since_death
        ),
        ["dep"],
        F.count("days").alias("n_rows"),
        F.percentile_approx("days", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
            "deciles"
        ),
    )
    return percentiles.selectExpr(
        "dep", "n_rows", "deciles[0] AS p10", "deciles[1] AS p50", "deciles[2] AS p90"
    )
