"""Streaming jobs that consume the death notice feed.

Each job keeps its tables and checkpoint in ``out_dir``, processes all available data and returns the stored
result. Rerun it with the same folder to process new data incrementally or to resume after an interruption.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions.dates import UNKNOWN_BIRTH, utc_date
from escheat.operators.joins import skew_join
from escheat.operators.linkage import (
    PersonIndex,
    death_flags,
    death_span_aggs,
    join_person_results,
)
from escheat.operators.owners import PERSON_COLUMNS, sole_owners
from escheat.operators.register import (
    PREPARED_COLUMNS,
    to_death_records,
    with_birth_date,
    with_death_date,
    with_normalized_names,
)
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import COMMUNES, NOTICES, PARCEL_LINKS, PARCELS
from escheat.scratch import materialize, output_folder
from escheat.sources.catalog import Data, Sources, scan_owners
from escheat.sources.store import StoredTable
from escheat.streaming.feeds import process_available_batches, open_feed


def match_notices(index: PersonIndex, notices: DataFrame) -> DataFrame:
    """Match a batch of notices against the person index and return the distinct matches, materialized."""
    matches = index.match(to_death_records(notices)).select(
        "id_avis", "emis_le", *PERSON_COLUMNS, "date_deces", "death_date"
    )
    return materialize(matches.distinct())


def stream_register_ingest(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write cleaned notices to ``<out_dir>/register`` and unmatchable ones to ``<out_dir>/quarantine``."""
    out_dir = output_folder(spark, out_dir)
    register = StoredTable(spark, f"{out_dir}/register")
    quarantine = StoredTable(spark, f"{out_dir}/quarantine")
    status = (
        F.when(F.col("date_naissance") == UNKNOWN_BIRTH, "unknown_birth")
        .when(F.isnull("birth_date"), "unreadable_birth")
        .when(F.isnull("nom") | F.isnull("prenom"), "no_name")
        .otherwise("stored")
    )
    cleaned = with_death_date(
        with_birth_date(with_normalized_names(open_feed(spark, data, NOTICES, out_dir)))
    )

    def process_batch(notices: DataFrame) -> None:
        valid_notices = notices.filter("status = 'stored'").select(
            "id_avis", "status", *PREPARED_COLUMNS
        )
        register.insert_missing(valid_notices.distinct(), ["id_avis"])
        quarantine.insert_missing(
            notices.filter("status != 'stored'").distinct(), ["id_avis"]
        )

    process_available_batches(
        cleaned.withColumn("status", status), out_dir, process_batch
    )
    output_cols = (
        "id_avis",
        "status",
        "nom_norm",
        "prenom_norm",
        "birth_date",
        "death_date",
    )
    return (
        register.read()
        .select(*output_cols)
        .union(quarantine.read().select(*output_cols))
    )


@dated
def stream_parcel_alerts(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Append one row to ``<out_dir>/alerts`` for each parcel of each sole owner matched by a notice."""
    out_dir = output_folder(spark, out_dir)
    alerts = StoredTable(spark, f"{out_dir}/alerts")
    owners = materialize(
        leads.reportable_owners(spark, data, rules).select("id_dnupro", *PERSON_COLUMNS)
    )
    index = PersonIndex(owners)
    parcel_sources = Sources.of(data).opened(spark, (PARCEL_LINKS, PARCELS, COMMUNES))

    def process_batch(notices: DataFrame) -> None:
        matches = join_person_results(owners, match_notices(index, notices)).select(
            "id_avis", "id_dnupro", "date_deces"
        )
        parcels = leads.held_parcels(spark, parcel_sources, materialize(matches))
        new_alerts = parcels.select(
            "id_avis",
            "id_dnupro",
            "id_par",
            "id_com",
            "commune",
            "contenance",
            "date_deces",
        )
        alerts.insert_missing(materialize(new_alerts), ["id_avis"])

    process_available_batches(
        open_feed(spark, data, NOTICES, out_dir), out_dir, process_batch
    )
    return alerts.read()


@dated
def stream_death_summary(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Maintain the notice count and death dates of each matched sole owner in ``<out_dir>/summary``.

    The flags are derived from those dates at read time, so they are up to date whenever the job runs.
    The underlying notice matches are stored in ``<out_dir>/matches``.
    """
    out_dir = output_folder(spark, out_dir)
    summary = StoredTable(spark, f"{out_dir}/summary", key="id_dnupro")
    owners = materialize(
        sole_owners(scan_owners(spark, data)).select("id_dnupro", *PERSON_COLUMNS)
    )
    index = PersonIndex(owners)
    match_history = StoredTable(spark, f"{out_dir}/matches")

    def process_batch(notices: DataFrame) -> None:
        matches = match_notices(index, notices)
        match_history.insert_missing(matches, ["id_avis", *PERSON_COLUMNS])
        by_person = skew_join(
            match_history.read(),
            matches.select(*PERSON_COLUMNS).distinct(),
            PERSON_COLUMNS,
            "semi",
        ).groupBy(*PERSON_COLUMNS)
        first_notified = utc_date(F.min("emis_le")).alias("first_notified")
        person_stats = by_person.agg(
            F.count("*").alias("n_notices"), first_notified, *death_span_aggs()
        )
        summary.upsert(
            join_person_results(owners, materialize(person_stats)).drop(*PERSON_COLUMNS)
        )

    process_available_batches(
        open_feed(spark, data, NOTICES, out_dir), out_dir, process_batch
    )
    return (
        summary.read().withColumns(death_flags(rules)).drop("first_death", "last_death")
    )


def stream_notice_delays(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Maintain statistics on the days from death to notice, per UTC week of issue, in ``<out_dir>/weeks``.

    Deduplication and aggregation state is held in RocksDB, so a new checkpoint recomputes every week from the feed.
    """
    out_dir = output_folder(spark, out_dir)
    weeks_table = StoredTable(spark, f"{out_dir}/weeks", key="week_start")
    issue_date = utc_date("emis_le")
    delay_days = F.datediff(issue_date, "death_date")
    weekly_stats = (
        with_death_date(
            open_feed(spark, data, NOTICES, out_dir).dropDuplicates(["id_avis"])
        )
        .withColumn("delay", F.when(delay_days >= 0, delay_days))
        .groupBy(F.trunc(issue_date, "week").alias("week_start"))
        .agg(
            F.expr("count(*) AS n_notices"),
            F.expr("count_if(delay IS NULL) AS n_undated"),
            F.expr("count_if(delay > 365) AS n_over_year"),
            F.expr("avg(delay) AS mean_delay"),
            F.expr("max(delay) AS max_delay"),
        )
    )
    process_available_batches(weekly_stats, out_dir, weeks_table.upsert, "update")
    return weeks_table.read()
