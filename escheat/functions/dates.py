"""Date string parsing and date arithmetic.

A date string has a four-digit year and a one- or two-digit day and month; surrounding spaces are
ignored. A zero day or month means unknown and is parsed as 1. Invalid input returns null and never raises.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder that the death register uses for an unknown birth date.
UNKNOWN_BIRTH = "0--"

_YEAR_FIRST = r"\A *{year}-{part}-{part} *\z"
_DAY_FIRST = r"\A *{part}/{part}/{year} *\z"
_YEAR = "(?!0000)[0-9]{4}"
_ANY_PART = "[0-9][0-9]?"
_KNOWN_PART = "(?!00)[0-9][0-9]"
_ZERO_PART = "(?<![0-9])00?(?![0-9])"


def _parse_date_with_layout(column: str, layout: str, year_first_sql: str) -> Column:
    """Parse a date string matching ``layout``, given a SQL expression that reorders it to year-month-day.

    Most dates have no zero day or month, so they take a fast path that skips the regex replacement.
    """
    strict_pattern, lenient_pattern = (
        layout.format(year=_YEAR, part=part) for part in (_KNOWN_PART, _ANY_PART)
    )
    return F.expr(
        f"try_cast(CASE WHEN {column} RLIKE r'{strict_pattern}' THEN {year_first_sql}"
        f" WHEN {column} RLIKE r'{lenient_pattern}' THEN regexp_replace({year_first_sql}, '{_ZERO_PART}', '1') END AS date)"
    )


def parse_register_date(column: str) -> Column:
    """Parse a ``YYYY-MM-DD`` date from the death register."""
    return _parse_date_with_layout(column, _YEAR_FIRST, column)


def parse_owner_date(column: str) -> Column:
    """Parse a ``DD/MM/YYYY`` date from the tax records."""
    trimmed = f"trim({column})"
    month = f"substring_index(substring_index({trimmed}, '/', 2), '/', -1)"
    return _parse_date_with_layout(
        column,
        _DAY_FIRST,
        f"concat_ws('-', right({trimmed}, 4), {month}, substring_index({trimmed}, '/', 1))",
    )


def has_unknown_part(column: str) -> Column:
    """Return whether a parseable date string has a zero day or month."""
    return F.col(column).rlike(_ZERO_PART)


def known_parts(column: str) -> Column:
    """Return a struct flagging whether the ``month`` and ``day`` are known, for a parseable date in either format."""
    trimmed = F.trim(column)
    return F.struct(
        (~trimmed.rlike("[-/]00?[-/]")).alias("month"),
        (~trimmed.rlike("^00?/|-00?$")).alias("day"),
    )


def subtract_years(start_date: Column | date, years: int) -> Column:
    """Subtract ``years`` from a date; 29 February becomes 28 February in a non-leap year."""
    return F.add_months(F.lit(start_date), -12 * years)


def anniversary_date(start_date: Column, years: int) -> Column:
    """Return the first date on which ``years`` full years have elapsed; 29 February becomes 1 March in a non-leap year."""
    return F.date_add(
        F.add_months(F.trunc(start_date, "month"), 12 * years), F.day(start_date) - 1
    )


def _to_yyyymmdd(value: Column | str | date) -> Column:
    if isinstance(value, date):
        return F.lit(value.year * 10000 + value.month * 100 + value.day)
    return F.year(value) * 10000 + F.month(value) * 100 + F.day(value)


def age_years(birth_date: Column | str, as_of: Column | str | date) -> Column:
    """Return the number of full years from ``birth_date`` to ``as_of``, truncated toward zero."""
    return ((_to_yyyymmdd(as_of) - _to_yyyymmdd(birth_date)) / 10000).cast("int")


def death_recency_flags(
    death_date: Column, as_of: date, years: int
) -> tuple[Column, Column]:
    """Return flags for a death strictly after, and strictly before, the cutoff ``years`` years before ``as_of``."""
    cutoff = subtract_years(as_of, years)
    return death_date > cutoff, death_date < cutoff


def classify_date_typo(left: Column | str, right: Column | str) -> Column:
    """Classify the typo that would explain the difference between two dates: day, month, year, swapped, or null."""
    year_diff = F.abs(F.year(left) - F.year(right))
    same_year = year_diff == 0
    same_month = F.month(left) == F.month(right)
    same_day = F.day(left) == F.day(right)
    day_month_swapped = (F.day(left) == F.month(right)) & (
        F.month(left) == F.day(right)
    )
    return (
        F.when(same_year & same_month & ~same_day, "day")
        .when(same_year & ~same_month & same_day, "month")
        .when((year_diff == 1) & same_month & same_day, "year")
        .when(same_year & ~same_day & day_month_swapped, "swapped")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))
