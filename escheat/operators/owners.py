"""Derive accounts and persons from holder rows."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.functions.dates import age_years, parse_owner_date
from escheat.functions.labels import flag_or_false
from escheat.functions.names import normalize_name
from escheat.operators.joins import skew_join
from escheat.rules import Rules
from escheat.scratch import materialize

# The key that identifies a person across accounts. Matching uses only these columns.
PERSON_COLUMNS = ("surname", "given_names", "birth_date")


def with_person_columns(owners: DataFrame) -> DataFrame:
    """Add ``PERSON_COLUMNS``: both normalised names and the parsed birth date."""
    person_exprs = (
        normalize_name("dnomlp"),
        normalize_name("dprnlp"),
        parse_owner_date("jdatnss"),
    )
    return owners.withColumns(dict(zip(PERSON_COLUMNS, person_exprs)))


def holders(owners: DataFrame) -> DataFrame:
    """Return the holder rows with a non-null account id, adding ``PERSON_COLUMNS``."""
    return with_person_columns(owners.filter("id_dnupro IS NOT NULL"))


def accounts(owners: DataFrame) -> DataFrame:
    """Return one row per account with ``n_rows``. The holder columns are null unless it has exactly one row."""
    holder_rows = holders(owners)
    holder_cols = [name for name in holder_rows.columns if name != "id_dnupro"]
    holder_aggs = [
        F.expr(f"if(count(*) = 1, any_value({name}), NULL) AS {name}")
        for name in holder_cols
    ]
    return holder_rows.groupBy("id_dnupro").agg(
        F.expr("count(*) AS n_rows"), *holder_aggs
    )


def sole_owners(owners: DataFrame) -> DataFrame:
    """Return the holders of accounts with exactly one row. A second row, even a duplicate, makes it ambiguous."""
    return accounts(owners).filter("n_rows = 1").drop("n_rows")


def materialize_sole_owners(owners: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize the ``id_dnupro``, ``PERSON_COLUMNS`` and ``extra_cols`` of sole owners, to group accounts only once.

    Only the raw columns are shuffled. The person columns are derived from them afterwards.
    """
    return materialize(
        with_person_columns(sole_owners(owners).drop(*PERSON_COLUMNS)).select(
            "id_dnupro", *PERSON_COLUMNS, *extra_cols
        )
    )


def single_holder_accounts(owners: DataFrame) -> DataFrame:
    """Return the ``id_dnupro`` of accounts with exactly one row."""
    return sole_owners(owners).select("id_dnupro")


def sole_owners_at_date(owners: DataFrame, as_of: date) -> DataFrame:
    """Return sole owners with their ``age`` on ``as_of``, whether or not they are still alive."""
    return sole_owners(owners).withColumn("age", age_years("birth_date", as_of))


def is_plausible_age(age: Column, rules: Rules) -> Column:
    """Check whether an age is within the configured range. A null age gives false."""
    return flag_or_false(age.between(rules.min_age, rules.max_age))


def keep_plausible_ages(owners: DataFrame, rules: Rules) -> DataFrame:
    """Drop the owners whose ``age`` is null or out of range, which indicates an invalid birth date."""
    return owners.filter(is_plausible_age(F.col("age"), rules))


def distinct_holders(owners: DataFrame) -> DataFrame:
    """Deduplicate holders within each account, treating nulls as equal, and count their rows in ``n_rows``."""
    return (
        holders(owners)
        .groupBy("id_dnupro", *PERSON_COLUMNS)
        .agg(F.expr("count(*) AS n_rows"))
    )


def joint_holders(owners: DataFrame) -> DataFrame:
    """Return the distinct holders of accounts with more than one row."""
    multi_row_accounts = owners.groupBy("id_dnupro").count().filter("count > 1")
    return distinct_holders(
        skew_join(owners, multi_row_accounts, ["id_dnupro"], "semi")
    )


def keep_complete_identities(people: DataFrame) -> DataFrame:
    """Keep the rows with both names non-empty and a non-null birth date."""
    return people.filter(
        "surname != '' AND given_names != '' AND birth_date IS NOT NULL"
    )
