"""Streaming jobs that consume the premises transfer feed. They run and resume the same way as the notice jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.operators.deeds import with_deed_date
from escheat.operators.holdings import premises_with_owner
from escheat.operators.joins import skew_join, union_all
from escheat.operators.linkage import PersonIndex
from escheat.operators.owners import PERSON_COLUMNS, sole_owners
from escheat.operators.register import with_death_date
from escheat.plans import leads
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import NOTICES, TRANSFERS
from escheat.scratch import materialize, output_folder
from escheat.session import side_by_side
from escheat.sources.catalog import Data, scan_owners, scan_premises
from escheat.sources.store import StoredTable
from escheat.streaming.feeds import process_available_batches, open_feed
from escheat.streaming.notices import match_notices


@dated
def stream_close_leads(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Maintain reported dwellings in ``<out_dir>/leads``, closing each when a deed dated after the death arrives.

    A closed lead records the earliest such deed, even if deeds arrive out of order. Duplicate transfers
    have no effect, so the stream needs no state other than the leads table.
    """
    out_dir = output_folder(spark, out_dir)
    leads_table = StoredTable(spark, f"{out_dir}/leads", key="id_local")
    lead_cols = ("id_local", "id_com", "date_deces")
    if not leads_table.exists():
        null_deed_cols = (
            "bigint(NULL) AS id_mutation",
            "string(NULL) AS nature",
            "date(NULL) AS date_acte",
        )
        leads_table.replace(
            leads.reported_premises(spark, data, rules).selectExpr(
                *lead_cols, "'open' AS status", *null_deed_cols
            )
        )

    def close_leads(deeds: DataFrame) -> None:
        deed = F.struct("date_acte", "id_mutation", "nature")
        current_leads = with_death_date(leads_table.read()).select(
            *lead_cols, "death_date", "status", deed.alias("shown")
        )
        earliest_deeds = (
            skew_join(deeds, current_leads, ["id_local"])
            .filter(
                F.expr("date_acte > death_date")
                & ((F.col("status") == "open") | (deed < F.col("shown")))
            )
            .groupBy(*lead_cols)
            .agg(F.min(deed).alias("deed"))
        )
        closed_leads = earliest_deeds.selectExpr(
            *lead_cols,
            "'closed' AS status",
            "deed.id_mutation",
            "deed.nature",
            "deed.date_acte",
        )
        leads_table.upsert(closed_leads)

    process_available_batches(
        with_deed_date(open_feed(spark, data, TRANSFERS, out_dir)), out_dir, close_leads
    )
    return leads_table.read()


def join_transfers_after_notices(
    notices: DataFrame, transfers: DataFrame, within_days: int
) -> DataFrame:
    """Join each matched notice to the same person's transfers issued up to ``within_days`` days after it."""
    notice_times = notices.selectExpr(
        *PERSON_COLUMNS, "id_avis", "unix_micros(emis_le) AS notified"
    )
    in_window = (F.unix_micros("emis_le") - F.col("notified")).between(
        0, within_days * 86_400_000_000
    )
    joined = skew_join(transfers, notice_times, PERSON_COLUMNS).filter(in_window)
    return joined.select(
        "id_avis", "id_mutation", "id_dnupro", "id_local", "nature", "new_account"
    )


def stream_transfers_after_notice(
    spark: SparkSession, data: Data, out_dir: str | None = None, within_days: int = 180
) -> DataFrame:
    """Pair each notice with transfers of the owner's premises issued within ``within_days`` days after it.

    The pairs are appended to ``<out_dir>/pairs`` and identify estates that are already being settled. Either side
    may arrive first and arbitrarily late, so rows that match a sole owner are stored in ``<out_dir>/notices`` and
    ``<out_dir>/transfers``, and the new rows on each side are joined with the full history of the other.
    """
    out_dir = output_folder(spark, out_dir)
    owned_premises = premises_with_owner(
        scan_premises(spark, data), sole_owners(scan_owners(spark, data))
    )
    owned_premises = materialize(
        owned_premises.select("id_local", "id_dnupro", *PERSON_COLUMNS).dropna()
    )
    index = PersonIndex(owned_premises)
    notices, transfers, pairs = (
        StoredTable(spark, f"{out_dir}/{name}")
        for name in ("notices", "transfers", "pairs")
    )

    def ingest_notices(batch_df: DataFrame) -> DataFrame:
        matched_notices = match_notices(
            index, batch_df.filter("id_avis IS NOT NULL").select(*NOTICES.schema.names)
        )
        notices.insert_missing(matched_notices, ["id_avis", *PERSON_COLUMNS])
        return matched_notices

    def ingest_transfers(batch_df: DataFrame) -> DataFrame:
        deeds = batch_df.selectExpr(
            "id_mutation", "emis_le", "id_local", "nature", "id_dnupro AS new_account"
        )
        matched_transfers = materialize(
            skew_join(deeds, owned_premises, ["id_local"]).distinct()
        )
        transfers.insert_missing(matched_transfers, ["id_mutation"])
        return matched_transfers

    def process_batch(batch_df: DataFrame) -> None:
        new_notices, new_transfers = side_by_side(
            spark, lambda ingest: ingest(batch_df), [ingest_notices, ingest_transfers]
        )
        new_pairs = join_transfers_after_notices(
            new_notices, transfers.read(), within_days
        )
        new_pairs = new_pairs.union(
            join_transfers_after_notices(notices.read(), new_transfers, within_days)
        )
        pairs.insert_missing(
            materialize(new_pairs.distinct()), ["id_avis", "id_mutation"]
        )

    process_available_batches(
        union_all(
            open_feed(spark, data, feed, out_dir) for feed in (NOTICES, TRANSFERS)
        ),
        out_dir,
        process_batch,
    )
    return pairs.read()
