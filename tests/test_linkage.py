"""Test that the blocked join returns exactly the same pairs as a brute-force comparison."""

import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from escheat.functions.names import deletion_keys
from escheat.operators.linkage import match_persons
from escheat.plans.missed_matches import misspelt_surname_matches
from escheat.plans.missed_matches_sql import MISSPELT_SURNAME_MATCHES
from tests.compare import assert_matches_sql, assert_same_rows

BIRTH_DATES = [
    date(1900, 1, 1),
    date(1900, 1, 1),
    date(1900, 1, 1),
    date(1950, 5, 5),
    None,
]


def is_like(text, name):
    tokens = re.findall(r"\\.|.", f"%{name}%", re.DOTALL)
    pattern = "".join(
        {"%": ".*", "_": "."}.get(token, re.escape(token[-1])) for token in tokens
    )
    return re.fullmatch(pattern, text, re.DOTALL)


def check(spark, persons, records, max_block_size):
    expected = [
        (*person, *record[:2])
        for person in set(persons)
        for record in records
        if None not in (*person, *record)
        and person[2] == record[2]
        and all(map(is_like, record[:2], person))
    ]
    persons_df = spark.createDataFrame(
        persons, "surname string, given_names string, birth_date date"
    )
    deaths_df = spark.createDataFrame(
        records, "nom_norm string, prenom_norm string, birth_date date"
    )
    actual_df = match_persons(
        persons_df, deaths_df.selectExpr("*", "'' AS date_deces"), max_block_size
    ).drop("date_deces", "death_date")
    assert_same_rows(actual_df.collect(), expected)
    return expected


@pytest.mark.parametrize("crowd", [0, 3, 40, 10_000])
def test_matches_are_independent_of_blocking_depth(spark, crowd):
    rng = random.Random(crowd)

    def make_rows(alphabet, max_length):
        def random_name():
            return "".join(rng.choices(alphabet, k=rng.randint(0, max_length)))

        return [
            (random_name(), random_name(), rng.choice(BIRTH_DATES)) for _ in range(400)
        ]

    persons = make_rows("AÉ" * 12 + "%_\\", 8)
    records = make_rows("AÉ" * 12 + "%_\\\n𝒜", 14)
    assert len(check(spark, persons, records + records[:50], crowd)) > 1000


def people_strategy(alphabet):
    name = st.none() | st.text(alphabet, max_size=7)
    return st.lists(
        st.tuples(name, name, st.sampled_from(BIRTH_DATES)), min_size=15, max_size=40
    )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(people_strategy("AB%_\\."), people_strategy("AB%\\\n"), st.integers(0, 4))
def test_arbitrary_names(spark, persons, records, max_block_size):
    check(spark, persons, records + persons, max_block_size)


def test_deletion_key_blocking_finds_all_misspellings(spark, tables):
    assert_matches_sql(
        misspelt_surname_matches(spark, tables, heap_size=0),
        tables,
        MISSPELT_SURNAME_MATCHES,
    )


def test_names_two_edits_apart_share_a_deletion_key(spark):
    rng = random.Random(6)

    def add_typo(name):
        pos = rng.randint(0, len(name))
        return name[:pos] + rng.choice(["", "Z", " "]) + name[pos + rng.randint(0, 1) :]

    names = [
        "".join(rng.sample("ABCDEFGHIJKÉ𝒜", rng.randint(0, 12))) for _ in range(3000)
    ]
    pairs_df = spark.createDataFrame(
        [(name, add_typo(add_typo(name))) for name in names], "a string, b string"
    )
    assert pairs_df.filter(
        ~F.arrays_overlap(deletion_keys("a", 2), deletion_keys("b", 2))
    ).isEmpty()


@pytest.mark.parametrize("surname", ["sha1(string(id))", "'MARTIN'"])
def test_matching_on_skewed_birth_date_is_not_quadratic(spark, surname):
    """Comparing all pairs would take 10^10 comparisons here."""
    synthetic_df = spark.range(100_000).selectExpr(
        surname, "left(md5(string(id)), 12)", "DATE '1900-01-01'"
    )
    deaths_df = synthetic_df.selectExpr("*", "''").toDF(
        "nom_norm", "prenom_norm", "birth_date", "date_deces"
    )
    assert (
        match_persons(
            synthetic_df.toDF("surname", "given_names", "birth_date"), deaths_df
        ).count()
        == 100_000
    )
