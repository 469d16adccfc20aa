"""Time-series analyses of the backlog of deceased-owner accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from escheat.functions.dates import age_years, anniversary_date, parse_owner_date
from escheat.operators.joins import skew_join, union_all
from escheat.operators.linkage import (
    join_person_results,
    latest_death_date,
    match_persons,
)
from escheat.operators.owners import PERSON_COLUMNS, accounts, sole_owners
from escheat.operators.register import with_death_date
from escheat.plans import leads
from escheat.plans.loading import bind_owner_model
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import TRANSFERS
from escheat.sources.catalog import Data, scan, scan_owners


def _explode_rows(rows: Sequence[tuple]) -> Column:
    """Build a ``stack`` expression that emits one row per tuple of columns or literals."""
    return F.stack(F.lit(len(rows)), *(F.lit(value) for row in rows for value in row))


def _threshold_crossing_date(death: Column, years: int) -> Column:
    """Return the first date on which a death is strictly more than ``years`` years old."""
    return anniversary_date(F.date_add(death, 1), years)


@dated
def upcoming_threshold_crossings(
    spark: SparkSession, data: Data, rules: Rules = TODAY, months: int = 12
) -> DataFrame:
    """Return the dates in the next ``months`` months when an estate stops being recent or becomes old or very old."""
    flag_changes = (
        (
            "deces_recent",
            False,
            anniversary_date(F.col("last_death"), rules.recent_years),
        ),
        (
            "deces_ancien",
            True,
            _threshold_crossing_date(F.col("first_death"), rules.old_years),
        ),
        (
            "deces_tres_ancien",
            True,
            _threshold_crossing_date(F.col("first_death"), rules.very_old_years),
        ),
    )
    crossings = leads.deceased_owners(spark, data, rules).select(
        "id_dnupro",
        _explode_rows(flag_changes).alias("flag", "new_value", "change_date"),
    )
    as_of = F.lit(rules.as_of)
    return crossings.filter(
        (F.col("change_date") > as_of)
        & (F.col("change_date") <= F.add_months(as_of, months))
    )


def _measure_intervals(deaths: DataFrame, rules: Rules) -> DataFrame:
    """Return the half-open intervals [``start``, ``end``) during which a person counts toward each ``measure``.

    ``deaths`` has one row per person and death date, so each window partition has at most one row per day.
    An ``n_recent`` interval is truncated at the person's next death date so that intervals don't overlap.
    """
    person_window = Window.partitionBy(*PERSON_COLUMNS).orderBy("death_date")
    sequenced_df = deaths.withColumns(
        {
            "is_first": F.row_number().over(person_window) == 1,
            "next_death": F.lead("death_date").over(person_window),
        }
    )
    death_date = F.col("death_date")
    is_first = F.col("is_first")
    open_end = F.lit(None).cast("date")
    intervals = (
        ("n_accounts", is_first, death_date, open_end),
        (
            "n_recent",
            True,
            death_date,
            F.least(anniversary_date(death_date, rules.recent_years), "next_death"),
        ),
        (
            "n_ancien",
            is_first,
            _threshold_crossing_date(death_date, rules.old_years),
            open_end,
        ),
        (
            "n_tres_ancien",
            is_first,
            _threshold_crossing_date(death_date, rules.very_old_years),
            open_end,
        ),
    )
    return (
        sequenced_df.select(
            "*", _explode_rows(intervals).alias("measure", "applies", "start", "end")
        )
        .filter("applies")
        .withColumn(
            "start",
            F.greatest("start", anniversary_date(F.col("birth_date"), rules.min_age)),
        )
        .withColumn(
            "end",
            F.least("end", anniversary_date(F.col("birth_date"), rules.max_age + 1)),
        )
    )


@dated
def backlog_by_month_end(
    spark: SparkSession,
    data: Data,
    rules: Rules = TODAY,
    since: date = date(2015, 1, 1),
) -> DataFrame:
    """Count matched accounts, in total and per flag, as of each month end from ``since`` to the last full month.

    Each interval emits a positive delta in its start month and a negative delta in its end month. The counts
    are running totals of those deltas, so the cost doesn't grow with the number of months.
    """
    owners = sole_owners(scan_owners(spark, data))
    this_month = rules.as_of.replace(day=1)
    deaths = (
        match_persons(owners, leads.register(spark, data))
        .select(*PERSON_COLUMNS, "death_date")
        .dropna()
        .distinct()
    )
    deltas = (
        _measure_intervals(
            join_person_results(deaths, owners.groupBy(*PERSON_COLUMNS).count()), rules
        )
        .withColumns(
            {
                "start": F.greatest("start", F.lit(since)),
                "end": F.least("end", F.lit(this_month)),
            }
        )
        .filter("start < end")
        .selectExpr(
            "measure",
            "stack(2, last_day(start), count, last_day(end), -count) AS (as_of, step)",
        )
        .filter(F.col("as_of") < this_month)
    )
    n_months = (this_month.year - since.year) * 12 + this_month.month - since.month
    month_ends = spark.range(max(n_months, 0)).selectExpr(
        f"last_day(add_months('{since}', int(id))) AS as_of"
    )
    measures = ("n_accounts", "n_recent", "n_ancien", "n_tres_ancien")
    net_delta_exprs = [
        F.expr(f"sum(if(measure = '{name}', step, 0)) AS {name}") for name in measures
    ]
    monthly_df = union_all([month_ends, deltas]).groupBy("as_of").agg(*net_delta_exprs)
    # There is only one row per month, so an unpartitioned window is safe for the running totals.
    return monthly_df.select(
        "as_of",
        *(F.sum(name).over(Window.orderBy("as_of")).alias(name) for name in measures),
    )


def lead_turnover(spark: SparkSession, data: Data) -> DataFrame:
    """Classify deceased-owner accounts as new, persisting or gone since the previous owners release, with a reason.

    Most persons appear in both releases, so the releases are unioned and matched against the register once.
    """
    previous_release = accounts(bind_owner_model(spark, data)).withColumn(
        "is_current", F.lit(False)
    )
    releases = previous_release.union(
        accounts(scan_owners(spark, data)).withColumn("is_current", F.lit(True))
    )
    matches = match_persons(releases, leads.register(spark, data))
    deaths = matches.groupBy(*PERSON_COLUMNS).agg(
        latest_death_date(), F.lit("matched").alias("state")
    )
    match_states = join_person_results(releases, deaths, "left").selectExpr(
        "id_dnupro",
        "is_current",
        "date_deces",
        "coalesce(state, if(n_rows > 1, 'several_rows', 'no_match')) AS state",
    )
    comparison_df = match_states.groupBy("id_dnupro").agg(
        F.expr(
            "coalesce(max(state) FILTER (WHERE NOT is_current), 'absent') AS before"
        ),
        F.expr("coalesce(max(state) FILTER (WHERE is_current), 'absent') AS after"),
        F.expr("max(date_deces) FILTER (WHERE NOT is_current) AS date_deces_before"),
        F.expr("max(date_deces) FILTER (WHERE is_current) AS date_deces_after"),
    )
    return comparison_df.filter("'matched' IN (before, after)").selectExpr(
        "id_dnupro",
        "CASE WHEN before = after THEN 'persisting' WHEN after = 'matched' THEN 'new' ELSE 'gone' END AS status",
        "coalesce(nullif(before, 'matched'), nullif(after, 'matched')) AS reason",
        "date_deces_before",
        "date_deces_after",
    )


@dated
def estate_settlement_curve(
    spark: SparkSession, data: Data, rules: Rules = TODAY, year: int | None = None
) -> DataFrame:
    """Estimate the probability that a reported dwelling is transferred within a year, by years since the owner's death.

    Rates are measured over the calendar ``year``, which defaults to the last full year. ``still_open`` is the
    resulting survival curve: the share of estates that would remain unsettled after that many years.
    """
    year = year or rules.as_of.year - 1
    year_start = date(year, 1, 1)
    transfers = scan(spark, data, TRANSFERS).filter(
        F.year(parse_owner_date("jdatat")) == year
    )
    settled_df = (
        transfers.select("id_local").distinct().withColumn("settled", F.lit(True))
    )
    at_risk_df = with_death_date(leads.reported_premises(spark, data, rules)).filter(
        F.col("death_date") < year_start
    )
    rates = (
        skew_join(at_risk_df, settled_df, ["id_local"], "left")
        .groupBy(age_years("death_date", year_start).alias("years_since_death"))
        .agg(F.count("*").alias("n_premises"), F.count("settled").alias("n_settled"))
        .withColumn("settle_rate", F.col("n_settled") / F.col("n_premises"))
    )
    # There is only one row per year, so an unpartitioned window is safe for the cumulative product.
    return rates.withColumn(
        "still_open",
        F.product(1 - F.col("settle_rate")).over(Window.orderBy("years_since_death")),
    )
