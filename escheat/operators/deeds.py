"""Ownership history of premises, built from the tax records and subsequent transfers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.functions.dates import parse_owner_date

# The ``nature`` code of a transfer that records a demolition.
DEMOLITION = "X"


def with_deed_date(df: DataFrame) -> DataFrame:
    """Add ``date_acte``, parsed from ``jdatat``."""
    return df.withColumn("date_acte", with_pushdown_barrier(parse_owner_date("jdatat")))


def tax_record_entries(premises: DataFrame) -> DataFrame:
    """Convert the tax records of premises to ownership entries with a null transfer id."""
    return with_deed_date(premises).selectExpr(
        "id_local",
        "id_dnupro",
        "date_acte",
        "bigint(NULL) AS id_mutation",
        "false AS demolished",
    )


def transfer_entries(transfers: DataFrame) -> DataFrame:
    """Convert transfers to ownership entries, dropping those without a parseable date."""
    valid_transfers = with_deed_date(transfers).filter("date_acte IS NOT NULL")
    return valid_transfers.selectExpr(
        "id_local",
        "id_dnupro",
        "date_acte",
        "id_mutation",
        f"nature = '{DEMOLITION}' AS demolished",
    )


def all_ownership_entries(premises: DataFrame, transfers: DataFrame) -> DataFrame:
    """Union the ownership entries from the tax records and the transfers."""
    return tax_record_entries(premises).union(transfer_entries(transfers))


def entry_precedence() -> Column:
    """Return the precedence key: later date first, then transfers over tax records, then the greater transfer id."""
    return F.struct("date_acte", "id_mutation")


def latest_entries(entries: DataFrame, *keys: str) -> DataFrame:
    """Return the highest-precedence entry for each key."""
    value_cols = [name for name in entries.columns if name not in keys]
    return (
        entries.groupBy(*keys)
        .agg(F.max_by(F.struct(*value_cols), entry_precedence()).alias("entry"))
        .select(*keys, "entry.*")
    )


def build_ownership_periods(entries: DataFrame) -> DataFrame:
    """Build validity periods that run from each entry to the next. A demolition closes a period and opens none."""
    # Deduplicating to one entry per day bounds the window partition, however many transfers the premises have.
    daily_entries = latest_entries(entries, "id_local", "date_acte")
    valid_to = F.lead("date_acte").over(
        Window.partitionBy("id_local").orderBy("date_acte")
    )
    periods = daily_entries.withColumn("valid_to", valid_to).filter("NOT demolished")
    return periods.selectExpr(
        "id_local", "date_acte AS valid_from", "valid_to", "id_dnupro", "id_mutation"
    )
