"""The standard record linkage rule between owners and death records, and per-owner aggregates of the matches.

An owner matches a record when the birth dates are equal and the record's surname and given names
contain the owner's. The rule is applied to deduplicated persons, and accounts are joined back
afterwards, so the matching cost doesn't depend on how many accounts a person has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.functions.dates import (
    death_recency_flags,
    parse_owner_date,
    parse_register_date,
)
from escheat.functions.labels import flag_or_false
from escheat.functions.names import extract_literal_substring, name_contains
from escheat.operators.blocking import HOT_BLOCK_THRESHOLD, FiledProbes
from escheat.operators.joins import skew_join
from escheat.operators.owners import PERSON_COLUMNS
from escheat.operators.register import (
    filter_by_birth_dates,
    cluster_by_birth,
    with_death_date,
)
from escheat.operators.sieves import sifted_join
from escheat.rules import Rules
from escheat.scratch import materialize

# These fully summarize an owner's matched deaths. Unlike the flags, they don't depend on the as-of date.
DEATH_SPAN_COLUMNS = ("date_deces", "first_death", "last_death")
DEATH_FLAG_COLUMNS = ("deces_recent", "deces_ancien", "deces_tres_ancien")


def same_birth_date(register_col: str, owner_col: str) -> Column:
    """Check whether a register date and a tax-record date, each parsed in its own format, are equal."""
    return parse_register_date(register_col) == parse_owner_date(owner_col)


def names_match(record_surname: Column, record_given_names: Column) -> Column:
    """Check whether a record's normalised names contain the row's ``surname`` and ``given_names``."""
    return name_contains(record_surname, F.col("surname")) & name_contains(
        record_given_names, F.col("given_names")
    )


def matchable_persons(people: DataFrame) -> DataFrame:
    """Return the distinct persons with no null fields. An empty name matches every name; a null matches none."""
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in PERSON_COLUMNS)
    return people.filter(all_not_null).select(*PERSON_COLUMNS).distinct()


def _index_persons(people: DataFrame, crowd: int) -> FiledProbes:
    search_terms = extract_literal_substring(
        F.col("surname")
    ), extract_literal_substring(F.col("given_names"))
    return FiledProbes.of(matchable_persons(people), search_terms, crowd)


def _match_indexed_persons(index: FiledProbes, records: DataFrame) -> DataFrame:
    pairs = index.join(
        records,
        ("nom_norm", "prenom_norm"),
        names_match(F.col("nom_norm"), F.col("prenom_norm")),
    )
    return pairs if "death_date" in records.columns else with_death_date(pairs)


def match_persons(
    people: DataFrame, records: DataFrame, crowd: int = HOT_BLOCK_THRESHOLD
) -> DataFrame:
    """Return one row per distinct person and matching record, with ``PERSON_COLUMNS`` and the record's columns."""
    return _match_indexed_persons(_index_persons(people, crowd), records)


class PersonIndex:
    """A blocking index of deduplicated persons, materialized once for matching against many small batches."""

    def __init__(self, people: DataFrame):
        index = _index_persons(people, HOT_BLOCK_THRESHOLD)
        self._filed = index._replace(rows=materialize(cluster_by_birth(index.rows)))

    def match(self, records: DataFrame) -> DataFrame:
        """Match a materialized batch like ``match_persons``, reading only the persons with a birth date in it."""
        return _match_indexed_persons(
            self._filed._replace(rows=filter_by_birth_dates(self._filed.rows, records)),
            records,
        )


def join_person_results(
    people: DataFrame, results: DataFrame, how: str = "inner", sifted: bool = False
) -> DataFrame:
    """Join per-person results back to the rows of ``people``.

    ``sifted`` enables a Bloom filter and suits materialized ``people``: the results are computed eagerly, and
    rows without a result aren't shuffled.
    """
    join_fn = sifted_join if sifted else skew_join
    return join_fn(people, results, PERSON_COLUMNS, how)


def link_deaths(people: DataFrame, records: DataFrame) -> DataFrame:
    """Join each row of ``people`` to every record that it matches, keeping the columns of both."""
    return join_person_results(people, match_persons(people, records))


def mark_deceased(
    people: DataFrame, records: DataFrame, sifted: bool = False
) -> DataFrame:
    """Add a ``deceased`` flag to each row of ``people``, true if any record matches it."""
    matched = (
        match_persons(people, records)
        .select(*PERSON_COLUMNS)
        .distinct()
        .withColumn("deceased", F.lit(True))
    )
    return join_person_results(people, matched, "left", sifted).withColumn(
        "deceased", flag_or_false("deceased")
    )


def filter_unmatched(
    people: DataFrame, records: DataFrame, sifted: bool = False
) -> DataFrame:
    """Return the rows of ``people`` with no matching record."""
    return (
        mark_deceased(people, records, sifted).filter("NOT deceased").drop("deceased")
    )


def latest_death_date() -> Column:
    """Return a group's maximum ``date_deces``. Values are compared as strings, so unparseable dates are included."""
    return F.max("date_deces").alias("date_deces")


def death_span_aggs() -> list[Column]:
    """Return the aggregates that compute ``DEATH_SPAN_COLUMNS`` for a group of matches."""
    return [
        latest_death_date(),
        F.expr("min(death_date) AS first_death"),
        F.expr("max(death_date) AS last_death"),
    ]


def merged_death_span_aggs() -> list[Column]:
    """Return the aggregates that merge the ``DEATH_SPAN_COLUMNS`` of several groups."""
    return [
        latest_death_date(),
        F.expr("min(first_death) AS first_death"),
        F.expr("max(last_death) AS last_death"),
    ]


def flag_recent_death(last_death_col: str, rules: Rules) -> Column:
    """Check whether any death is recent, based on the latest one."""
    is_recent, _ = death_recency_flags(
        F.col(last_death_col), rules.as_of, rules.recent_years
    )
    return flag_or_false(is_recent)


def flag_old_death(first_death_col: str, rules: Rules) -> Column:
    """Check whether any death is old, based on the earliest one."""
    _, is_old = death_recency_flags(
        F.col(first_death_col), rules.as_of, rules.old_years
    )
    return flag_or_false(is_old)


def flag_very_old_death(first_death_col: str, rules: Rules) -> Column:
    """Check whether any death is older than the legal threshold, based on the earliest one."""
    _, is_very_old = death_recency_flags(
        F.col(first_death_col), rules.as_of, rules.very_old_years
    )
    return flag_or_false(is_very_old)


def death_flags(
    rules: Rules,
    first_death_col: str = "first_death",
    last_death_col: str = "last_death",
) -> dict[str, Column]:
    """Return ``DEATH_FLAG_COLUMNS`` expressions by name. They cover all matches, so recent and old can both be true."""
    flags = (
        flag_recent_death(last_death_col, rules),
        flag_old_death(first_death_col, rules),
        flag_very_old_death(first_death_col, rules),
    )
    return dict(zip(DEATH_FLAG_COLUMNS, flags))


def death_band() -> Column:
    """Return the oldest band indicated by a row's flags: tres_ancien, ancien, recent or other."""
    return (
        F.when(F.col("deces_tres_ancien"), "tres_ancien")
        .when(F.col("deces_ancien"), "ancien")
        .when(F.col("deces_recent"), "recent")
        .otherwise("other")
    )


def aggregate_death_matches(
    people: DataFrame, records: DataFrame, how: str = "inner", sifted: bool = False
) -> DataFrame:
    """Add ``n_matches`` and ``DEATH_SPAN_COLUMNS`` to matched ``people``. Use ``how="left"`` to keep unmatched rows."""
    match_stats = (
        match_persons(people, records)
        .groupBy(*PERSON_COLUMNS)
        .agg(F.expr("count(*) AS n_matches"), *death_span_aggs())
    )
    return join_person_results(people, match_stats, how, sifted)


def death_summary(
    people: DataFrame, records: DataFrame, rules: Rules, how: str = "inner"
) -> DataFrame:
    """Return ``aggregate_death_matches`` with ``DEATH_FLAG_COLUMNS`` evaluated on the as-of date."""
    return aggregate_death_matches(people, records, how).withColumns(death_flags(rules))
