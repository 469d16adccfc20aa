"""Data quality checks to run on the source tables before relying on the reports."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escheat import schemas
from escheat.functions import outlines
from escheat.functions.dates import (
    UNKNOWN_BIRTH,
    has_unknown_part,
    parse_owner_date,
    parse_register_date,
)
from escheat.geometry.columns import outline_measures
from escheat.operators.holdings import condominium_lots
from escheat.operators.joins import skew_join, union_all
from escheat.operators.owners import sole_owners
from escheat.operators.register import to_death_records, with_death_date
from escheat.rules import TODAY, Rules, dated
from escheat.scratch import materialize, output_folder
from escheat.sources.catalog import (
    Data,
    require_lambert_93,
    scan,
    scan_deaths,
    scan_lots,
    scan_owners,
    scan_parcel_links,
    scan_parcels,
    scan_premises,
)
from escheat.sources.store import StoredTable

# Foreign keys: maps each key column to its parent table and the child tables that reference it.
CODES = {
    "id_com": (
        schemas.COMMUNES,
        (schemas.PARCELS, schemas.PARCEL_LINKS, schemas.PREMISES),
    ),
    "id_par": (schemas.PARCELS, (schemas.PARCEL_LINKS, schemas.PREMISES)),
    "id_dnupro": (schemas.OWNERS, (schemas.PARCEL_LINKS, schemas.PREMISES)),
    "id_local": (schemas.PREMISES, (schemas.LOTS,)),
}
# Date heaping thresholds: a birth date is flagged if its death count is at least HEAP_MIN_DEATHS
# and exceeds HEAP_FACTOR times the mean of the other days within HEAP_RADIUS_DAYS.
HEAP_MIN_DEATHS = 10
HEAP_FACTOR = 5
HEAP_RADIUS_DAYS = 15
SHARE_TOLERANCE = 1e-6


def _find_orphan_keys(
    foreign_keys: DataFrame, parent_keys: DataFrame, table_names: list[str]
) -> DataFrame:
    """Count rows per table for each foreign key with no parent. A single aggregation replaces all the anti joins."""
    key_counts = (
        union_all([foreign_keys.filter("value IS NOT NULL"), parent_keys])
        .groupBy("column_name", "value")
        .agg(
            F.expr("bool_or(table_name IS NULL) AS is_defined"),
            *(
                F.expr(f"count_if(table_name = '{name}') AS {name}")
                for name in table_names
            ),
        )
    )
    orphans = key_counts.filter("NOT is_defined").unpivot(
        ["column_name", "value"], table_names, "table_name", "n_rows"
    )
    return orphans.filter("n_rows > 0").select(
        "table_name", "column_name", "value", "n_rows"
    )


def broken_references(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Count the null and orphan foreign keys that cause the report joins to silently drop rows.

    The orphan keys and their row counts are written to ``out_dir``.
    """
    tables = {table.name: scan(spark, data, table) for table in schemas.LAND_TABLES}
    totals, foreign_keys, parent_keys = [], [], []
    for column, (parent, children) in CODES.items():
        parent_keys.append(
            tables[parent.name].selectExpr(
                f"'{column}' AS column_name", f"{column} AS value"
            )
        )
        for child in children:
            child_df = tables[child.name]
            labels = (f"'{child.name}' AS table_name", f"'{column}' AS column_name")
            foreign_keys.append(child_df.selectExpr(*labels, f"{column} AS value"))
            totals.append(
                child_df.selectExpr(
                    *labels,
                    "count(*) AS n_rows",
                    f"count_if({column} IS NULL) AS n_null",
                )
            )

    orphan_table = StoredTable(spark, output_folder(spark, out_dir))
    join_keys = ["table_name", "column_name"]
    orphan_table.replace(
        _find_orphan_keys(union_all(foreign_keys), union_all(parent_keys), list(tables))
    )
    orphan_counts = (
        orphan_table.read()
        .groupBy(join_keys)
        .agg(F.expr("sum(n_rows) AS n_dangling"), F.expr("count(*) AS n_dangling_keys"))
    )
    return union_all(totals).join(orphan_counts, join_keys, "left").fillna(0)


@dated
def date_quality_profile(
    spark: SparkSession, data: Data, rules: Rules = TODAY
) -> DataFrame:
    """Count each date column's raw strings by quality: missing, sentinel, unreadable, future, partial or complete."""
    deaths = scan_deaths(spark, data)
    date_columns = (
        (scan_owners(spark, data), "jdatnss", parse_owner_date),
        (deaths, "date_naissance", parse_register_date),
        (deaths, "date_deces", parse_register_date),
        (scan_premises(spark, data), "jdatat", parse_owner_date),
    )
    value_counts = union_all(
        df.groupBy(F.col(name).alias("text"))
        .count()
        .withColumns({"column_name": F.lit(name), "day": parse("text")})
        for df, name, parse in date_columns
    )
    quality = (
        F.when(F.expr("text IS NULL OR trim(text) = ''"), "missing")
        .when(F.col("text") == UNKNOWN_BIRTH, "sentinel")
        .when(F.isnull("day"), "unreadable")
        .when(F.col("day") > rules.as_of, "future")
        .when(has_unknown_part("text"), "partial")
        .otherwise("complete")
    )
    return value_counts.groupBy("column_name", quality.alias("quality")).agg(
        F.sum("count").alias("n_rows"),
        F.count("text").alias("n_texts"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
    )


def register_duplicates(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate identities in the death register and report whether their death dates agree.

    Duplicates are rare, so identity hashes are counted first and only rows with a duplicate hash are fully aggregated.
    """
    identity_columns = ("nom_norm", "prenom_norm", "birth_date")
    records = to_death_records(scan_deaths(spark, data)).withColumn(
        "hash", F.xxhash64(*identity_columns)
    )
    duplicate_hashes = materialize(
        records.groupBy("hash").count().filter("count > 1").select("hash")
    )
    variants = (
        records.join(duplicate_hashes, "hash", "semi")
        .groupBy(*identity_columns, *schemas.DEATHS.schema.names)
        .count()
    )
    identities = (
        with_death_date(variants)
        .groupBy(*identity_columns)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_variants"),
            F.count_distinct("death_date").alias("n_death_dates"),
            F.min("death_date").alias("first_death"),
            F.max("death_date").alias("last_death"),
        )
    )
    return identities.filter(
        "n_rows > 1 AND nom_norm != '' AND prenom_norm != '' AND birth_date IS NOT NULL"
    )


def birth_date_heaps(spark: SparkSession, data: Data) -> DataFrame:
    """Count owners, deaths and candidate pairs per birth date, and flag date heaping.

    Heaped dates are likely placeholders, so a match on one is weak evidence.
    """
    owners = sole_owners(scan_owners(spark, data)).selectExpr(
        "birth_date", "1L AS n_owners", "0L AS n_deaths"
    )
    raw_date_counts = scan_deaths(spark, data).groupBy("date_naissance").count()
    deaths = raw_date_counts.select(
        parse_register_date("date_naissance"), F.lit(0), "count"
    )
    births = owners.union(deaths).filter("birth_date IS NOT NULL")
    daily_counts = births.groupBy("birth_date").agg(
        F.sum("n_owners").alias("n_owners"), F.sum("n_deaths").alias("n_deaths")
    )

    # The window is partitioned by year, so dates near a year boundary are replicated into the adjacent partition.
    window_years = F.array(
        *(
            F.year(F.date_add("birth_date", offset))
            for offset in (-HEAP_RADIUS_DAYS, HEAP_RADIUS_DAYS)
        )
    )
    window = Window.partitionBy("year").orderBy(F.unix_date("birth_date"))
    n_nearby = F.sum("n_deaths").over(
        window.rangeBetween(-HEAP_RADIUS_DAYS, HEAP_RADIUS_DAYS)
    ) - F.col("n_deaths")
    heap_condition = f"n_deaths >= {HEAP_MIN_DEATHS} AND n_deaths * {2 * HEAP_RADIUS_DAYS} > n_nearby * {HEAP_FACTOR}"
    return (
        daily_counts.withColumn("year", F.explode(F.array_distinct(window_years)))
        .withColumn("n_nearby", n_nearby)
        .filter("year = year(birth_date)")
        .selectExpr(
            "birth_date",
            "n_owners",
            "n_deaths",
            "n_owners * n_deaths AS n_pairs",
            "n_nearby",
            f"{heap_condition} AS is_heap",
        )
    )


def lot_share_balance(spark: SparkSession, data: Data) -> DataFrame:
    """Check whether each condominium's lot shares sum to 1. Each lot is counted once, using its maximum share."""
    lot_rows = condominium_lots(scan_lots(spark, data), scan_premises(spark, data))
    lots = lot_rows.groupBy("id_par", "klot").agg(F.max("share").alias("share"))
    condominiums = lots.groupBy("id_par").agg(
        F.expr("count(*) AS n_lots"),
        F.expr("count_if(share IS NULL) AS n_without_share"),
        F.expr("coalesce(sum(share), 0) AS share_total"),
    )
    sums_to_one = F.abs(F.col("share_total") - 1) <= SHARE_TOLERANCE
    return condominiums.withColumn(
        "balanced", (F.col("n_without_share") == 0) & sums_to_one
    )


def parcel_area_mismatches(
    spark: SparkSession, data: Data, tolerance: float = 0.1
) -> DataFrame:
    """Find parcels whose geometry area differs from a taxed area by more than ``tolerance`` times the taxed area."""
    taxed_areas = (
        scan_parcel_links(spark, data)
        .filter("dcntpa > 0")
        .selectExpr("id_par", "dcntpa AS contenance")
    )
    parcels = scan_parcels(spark, require_lambert_93(data))
    geometry_areas = parcels.select(
        "id_par", outline_measures("geom")["area"].alias("outline_m2")
    )
    area_diff = F.abs(F.col("outline_m2") - F.col("contenance"))
    mismatches = (
        skew_join(taxed_areas, geometry_areas, ["id_par"])
        .filter(area_diff > tolerance * F.col("contenance"))
        .distinct()
    )
    return mismatches.withColumn("ratio", F.col("outline_m2") / F.col("contenance"))


def validate_parcel_outlines(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Normalize each parcel geometry to a MultiPolygon, with a status of missing, wrapped, kept or rejected.

    A rejected geometry would make a report fail. It is returned as null, and its bytes are quarantined in ``out_dir``.
    """
    status = (
        F.when(F.isnull("geom"), "missing")
        .when(~outlines.is_complete_polygonal_wkb("geom"), "rejected")
        .when(outlines.is_polygon("geom"), "wrapped")
        .otherwise("kept")
    )
    validated = scan_parcels(spark, require_lambert_93(data)).select(
        "id_par", status.alias("status"), "geom"
    )
    StoredTable(spark, output_folder(spark, out_dir)).replace(
        validated.filter("status = 'rejected'").drop("status")
    )
    valid_geom = F.when(F.col("status") != "rejected", outlines.to_multipolygon("geom"))
    return validated.select(
        "id_par",
        "status",
        valid_geom.alias("geom", metadata=outlines.GEOMETRY_METADATA),
    )
