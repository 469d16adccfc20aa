from datetime import date

import pytest
from pyspark.sql import functions as F

from escheat.functions import dates, labels, names


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression over string columns a, b and c against ``(*inputs, expected)`` cases."""

    def assert_expression(expression, cases):
        schema = ", ".join(f"{name} string" for name in "abc"[: len(cases[0]) - 1])
        df = spark.createDataFrame([case[:-1] for case in cases], schema).select(
            "*", expression
        )
        assert [tuple(row) for row in df.collect()] == cases

    return assert_expression


def day(column):
    return F.col(column).cast("date")


def test_register_name_must_contain_owner_name(check):
    check(
        names.name_contains(names.normalize_name("b"), names.normalize_name("a")),
        [
            (" martin ", "MARTIN", True),
            ("MARTIN", "MARTINEZ", True),
            ("MARTINEZ", "MARTIN", False),
            ("GALL", "LE GALL", True),
            ("LE  GALL", "LE GALL", False),
            ("\tGALL", "GALL", False),
            ("JEAN-PAUL", "JEAN PAUL", False),
            ("lefèvre", "LEFÈVRE", True),
            ("LEFÈVRE", "LEFEVRE", False),
            ("", "MARTIN", True),
            (None, "MARTIN", None),
            ("MARTIN", None, None),
        ],
    )


def test_owner_name_is_treated_as_like_pattern(check):
    check(
        names.name_contains(F.col("b"), F.col("a")),
        [
            ("M_RTIN", "MARTIN", True),
            ("M_RTIN", "M𝒜RTIN", True),
            ("M%N", "MAR\nTIN", True),
            ("M\\_RTIN", "MARTIN", False),
            ("M\\_RTIN", "M_RTIN", True),
            ("A\\B", "AB", True),
            ("A\\\\B", "A\\B", True),
            ("AB\\", "AB", False),
            ("AB\\", "AB%", True),
            ("A.%", "AB", False),
        ],
    )


def test_extract_literal_substring_prefers_long_substrings(check):
    cases = [
        ("MARTIN", "MARTIN"),
        ("M_RTINEZ", "RTINEZ"),
        ("A%BCD_E", "BCD"),
        ("\\A", "A"),
        ("%_", ""),
    ]
    check(names.extract_literal_substring(F.col("a")), cases)


def test_fold_name_normalizes_case_accents_and_punctuation(check):
    cases = [
        ("Lefèvre", "LEFEVRE"),
        (" d'Œuf--ǽ ñ. ", "D OEUF AE N"),
        ("Nguyễn", "NGUYEN"),
        ("Ørn", "RN"),
    ]
    check(names.fold_name("a"), [*cases, ("Weiß", "WEISS"), ("1?", ""), (None, None)])


def test_normalize_surname_drops_particles_and_expands_abbreviations(check):
    cases = [
        ("DE LA TOUR", "TOUR"),
        ("TOUR DU PIN LE", "TOUR PIN"),
        ("STE MARIE", "SAINTE MARIE"),
        ("ST", "SAINT"),
    ]
    check(
        names.normalize_surname(F.col("a")),
        [*cases, ("DELA STEIN", "DELA STEIN"), ("DE LA", "")],
    )


def test_classify_name_containment(check):
    check(
        names.classify_name_containment(F.col("b"), F.col("a")),
        [
            ("", "", "blank"),
            ("ANNE", "ANNE", "equal"),
            ("ANNE", "JEANNE,ANNE", "word"),
            ("(A)", "D'(A)-B", "word"),
            ("ANNE", "ANNE\n", "inside"),
            ("A_NE", "ANNE", "pattern"),
        ],
    )


def test_parse_owner_date(check):
    invalid_dates = [
        None,
        "",
        "31/02/1950",
        "01/13/1950",
        "01/01/50",
        "01/01/0000",
        "1950-01-01",
        "1/1/1950\n",
        "١/1/1950",
    ]
    check(
        dates.parse_owner_date("a"),
        [
            ("15/06/1950", date(1950, 6, 15)),
            (" 1/2/1950 ", date(1950, 2, 1)),
            ("00/00/2000", date(2000, 1, 1)),
            ("0/10/0900", date(900, 10, 1)),
            *((text, None) for text in invalid_dates),
        ],
    )


def test_parse_register_date(check):
    invalid_dates = [
        None,
        "0--",
        "1950",
        "1950-01",
        "1900-02-29",
        "0000-01-01",
        "1950-01-1T",
        "\t1950-01-01",
        "19500-1-1",
    ]
    check(
        dates.parse_register_date("a"),
        [
            ("2000-02-29", date(2000, 2, 29)),
            (" 1950-6-5", date(1950, 6, 5)),
            ("1990-00-20", date(1990, 1, 20)),
            ("1990-10-0", date(1990, 10, 1)),
            *((text, None) for text in invalid_dates),
        ],
    )


def test_age_years_truncates_toward_zero(check):
    check(
        dates.age_years(day("a"), day("b")),
        [
            ("1950-06-15", "2025-06-15", 75),
            ("1950-06-16", "2025-06-15", 74),
            ("2000-02-29", "2025-02-28", 24),
            ("2000-02-29", "2025-03-01", 25),
            ("2026-06-14", "2025-06-15", 0),
            ("2026-06-15", "2025-06-15", -1),
            (None, "2025-06-15", None),
        ],
    )


def test_leap_days_in_year_arithmetic(check):
    check(dates.subtract_years(day("a"), 3), [("2024-02-29", date(2021, 2, 28))])
    check(
        dates.anniversary_date(day("a"), 10),
        [("2016-02-29", date(2026, 3, 1)), ("2014-02-28", date(2024, 2, 28))],
    )


def test_street_address_preserves_leading_zeros_and_space_for_missing_suffix(check):
    cases = [
        ("0012", "B", "RUE HAUTE", "0012 B RUE HAUTE"),
        ("0012", None, "RUE HAUTE", "0012  RUE HAUTE"),
    ]
    check(labels.street_address("a", "b", "c"), [*cases, (None, None, None, "")])


def test_search_label(check):
    cases = [
        ("0A", "0120", "Ville", "A 120 Ville"),
        ("0A", "0000", "Ville", "A  Ville"),
        ("0A", None, "Ville", None),
    ]
    check(labels.search_label("a", "b", "c"), cases)


def test_lot_share(check):
    invalid_fractions = [
        ("1", "0"),
        ("1.0", "2"),
        ("-1", "2"),
        ("", "2"),
        (None, "2"),
        ("1", "1000000000"),
    ]
    check(
        labels.lot_share("a", "b"),
        [
            (" 001 ", "4", 0.25),
            ("0", "4", 0.0),
            *((*fraction, None) for fraction in invalid_fractions),
        ],
    )
