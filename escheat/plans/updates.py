"""Incremental updates of stored tables from death notices, transfers and owners releases.

Each job creates its table in ``out_dir`` on the first run, then writes only changes that haven't been
applied yet. Jobs are idempotent, so input can be replayed and an interrupted job can safely be rerun.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions.dates import utc_date
from escheat.operators import deeds
from escheat.operators.joins import absent_from, skew_join, union_all
from escheat.operators.linkage import (
    DEATH_SPAN_COLUMNS,
    death_flags,
    aggregate_death_matches,
)
from escheat.operators.owners import (
    PERSON_COLUMNS,
    distinct_holders,
    materialize_sole_owners,
)
from escheat.operators.register import to_death_records
from escheat.plans import leads
from escheat.plans.loading import bind_owner_model
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import DEATHS, NOTICES, TRANSFERS
from escheat.scratch import materialize, output_folder
from escheat.sources.catalog import Data, scan, scan_deaths, scan_owners, scan_premises
from escheat.sources.store import StoredTable


def _distinct_periods(rows: DataFrame, column: str) -> list:
    """Collect the distinct calendar periods in ``column``, in ascending order."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())


def merge_death_notices(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Append notice records that have no exact match in the stored register, in monthly batches.

    ``mois_ajout`` is the UTC month of a record's first notice. A single lookup against the register covers all months.
    """
    register = StoredTable(spark, output_folder(spark, out_dir))
    record_cols = DEATHS.schema.names
    if not register.exists():
        register.replace(
            scan_deaths(spark, data).selectExpr("*", "string(NULL) AS mois_ajout")
        )
    first_month = F.date_format(utc_date(F.min("emis_le")), "yyyy-MM").alias(
        "mois_ajout"
    )
    notices = materialize(
        scan(spark, data, NOTICES).groupBy(record_cols).agg(first_month)
    )
    new_records = materialize(
        absent_from(notices, register.read(), record_cols).hint(
            "rebalance", "mois_ajout"
        )
    )
    for month in _distinct_periods(new_records, "mois_ajout"):
        register.append(new_records.filter(F.col("mois_ajout") == month))
    return register.read()


def apply_notices(summary: StoredTable, notice_matches: DataFrame) -> None:
    """Merge deaths matched from notices into the stored summary, upserting only new or changed accounts."""
    existing_df = summary.read().select(
        "id_dnupro", F.struct(*DEATH_SPAN_COLUMNS).alias("stored"), "registered"
    )
    merged_df = skew_join(
        notice_matches, existing_df, ["id_dnupro"], "left"
    ).withColumns(
        {
            "date_deces": F.greatest("date_deces", "stored.date_deces"),
            "first_death": F.least("first_death", "stored.first_death"),
            "last_death": F.greatest("last_death", "stored.last_death"),
        }
    )
    summary.upsert(
        merged_df.filter(
            ~F.col("stored").eqNullSafe(F.struct(*DEATH_SPAN_COLUMNS))
        ).select("id_dnupro", *DEATH_SPAN_COLUMNS, "registered")
    )


@dated
def refresh_death_summary(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Incrementally update the stored death summary from notices; the register is matched only on the initial load.

    Flags depend on the as-of date, so the table stores each account's first and last death dates and the flags
    are derived at read time. ``change`` compares each account with its register-only baseline.
    """
    summary = StoredTable(spark, output_folder(spark, out_dir), key="id_dnupro")
    owners = materialize_sole_owners(scan_owners(spark, data))
    if not summary.exists():
        baseline_df = aggregate_death_matches(
            owners, leads.register(spark, data), sifted=True
        )
        summary.replace(
            baseline_df.select(
                "id_dnupro",
                *DEATH_SPAN_COLUMNS,
                F.struct(*DEATH_SPAN_COLUMNS).alias("registered"),
            )
        )
    apply_notices(
        summary,
        aggregate_death_matches(
            owners, to_death_records(scan(spark, data, NOTICES)), sifted=True
        ),
    )

    flags = death_flags(rules)
    baseline_flags = death_flags(
        rules, "registered.first_death", "registered.last_death"
    )
    is_unchanged = F.expr("date_deces <=> registered.date_deces") & (
        F.array(*flags.values()) == F.array(*baseline_flags.values())
    )
    change_type = (
        F.when(F.isnull("registered"), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    return (
        summary.read()
        .withColumns(flags)
        .select("id_dnupro", "date_deces", *flags, change_type.alias("change"))
    )


def apply_transfers(holdings: StoredTable, transfers: DataFrame) -> None:
    """Upsert the transfers that take precedence over the stored entry for their premises.

    Demolitions are stored as tombstones so that a late-arriving older deed can't reinsert the premises.
    """
    incoming_df = deeds.latest_entries(deeds.transfer_entries(transfers), "id_local")
    existing_df = holdings.read().select(
        "id_local", deeds.entry_precedence().alias("to_beat")
    )
    joined_df = skew_join(incoming_df, existing_df, ["id_local"], "left")
    holdings.upsert(
        joined_df.filter(
            F.isnull("to_beat") | (deeds.entry_precedence() > F.col("to_beat"))
        ).drop("to_beat")
    )


def merge_premises_transfers(
    spark: SparkSession,
    data: Data,
    out_dir: str | None = None,
    months_per_batch: int = 6,
) -> DataFrame:
    """Merge transfers into ``<out_dir>/holdings`` and return the current account of all non-demolished premises.

    Late-arriving and duplicate transfers are handled, and the result doesn't depend on batch boundaries.
    Transfers without a parseable date are written to ``<out_dir>/quarantine``.
    """
    out_dir = output_folder(spark, out_dir)
    transfers = scan(spark, data, TRANSFERS)
    holdings = StoredTable(spark, f"{out_dir}/holdings", key="id_local")
    if not holdings.exists():
        holdings.replace(deeds.tax_record_entries(scan_premises(spark, data)))
    undated_df = (
        deeds.with_deed_date(transfers)
        .filter("date_acte IS NULL")
        .drop("date_acte")
        .distinct()
    )
    StoredTable(spark, f"{out_dir}/quarantine").insert_missing(
        undated_df, ["id_mutation"]
    )

    issue_date = utc_date("emis_le")
    batched_df = transfers.withColumn(
        "period",
        F.floor((F.year(issue_date) * 12 + F.month(issue_date) - 1) / months_per_batch),
    )
    for period in _distinct_periods(batched_df, "period"):
        apply_transfers(holdings, batched_df.filter(F.col("period") == period))
    return holdings.read().filter("NOT demolished").drop("demolished")


def premises_ownership_history(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 ownership history of all premises. ``valid_to`` is exclusive, and null for open periods."""
    entries = deeds.all_ownership_entries(
        scan_premises(spark, data), scan(spark, data, TRANSFERS)
    )
    history = StoredTable(spark, output_folder(spark, out_dir))
    history.replace(deeds.build_ownership_periods(entries))
    return history.read()


def apply_release(
    holders_table: StoredTable, owners: DataFrame, changes_table: StoredTable
) -> None:
    """Sync the stored holders with a new release, writing only the accounts that differ.

    The diff is written to ``changes_table`` first because it can't be recomputed once the holders are updated.
    """
    incoming_df = materialize(distinct_holders(owners))
    combined_df = union_all(
        [
            holders_table.read().withColumnRenamed("n_rows", "old"),
            incoming_df.withColumnRenamed("n_rows", "new"),
        ]
    )
    holder_counts = (
        combined_df.fillna(0)
        .groupBy("id_dnupro", *PERSON_COLUMNS)
        .agg(F.expr("sum(old) AS old"), F.expr("sum(new) AS new"))
    )
    account_diffs = holder_counts.groupBy("id_dnupro").agg(
        F.expr(
            "CASE 0 WHEN sum(old) THEN 'opened' WHEN sum(new) THEN 'closed' ELSE 'changed' END AS change"
        ),
        F.expr("sum(old) AS rows_before"),
        F.expr("sum(new) AS rows_after"),
        F.expr("sum(greatest(new - old, 0)) AS n_added"),
        F.expr("sum(greatest(old - new, 0)) AS n_removed"),
    )
    changes = materialize(account_diffs.filter("n_added + n_removed > 0"))
    if not changes_table.exists() or not changes.isEmpty():
        changes_table.replace(changes)
        holders_table.upsert(
            skew_join(incoming_df, changes, ["id_dnupro"], "semi"),
            delete=changes.filter("change = 'closed'"),
        )


def owner_release_changes(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Apply the current owners release to the stored previous release and return the accounts to rematch.

    Holders are stored in ``<out_dir>/holders``. The diff is retained in ``<out_dir>/changes`` until a different
    release arrives, so reapplying the same release is a no-op that returns the same accounts.
    """
    out_dir = output_folder(spark, out_dir)
    holders_table = StoredTable(spark, f"{out_dir}/holders", key="id_dnupro")
    changes_table = StoredTable(spark, f"{out_dir}/changes")
    if not holders_table.exists():
        holders_table.replace(distinct_holders(bind_owner_model(spark, data)))
    apply_release(holders_table, scan_owners(spark, data), changes_table)
    return changes_table.read()
