"""Test jobs against hand-computed results for a small synthetic dataset with data quality issues.

Only Jean and Zoé match the death register as is. Every other owner's record has one distinct defect.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from escheat.jobs import JOBS
from tests.compare import assert_same_rows
from tests.tables import write_tables
from tests.test_village import DEATH_RECORD_COLUMNS, day, make_review_rows, rows

JEAN = ("ROUX", "JEAN", "10/03/1930")
JEANS_DEATH = ("ROUX", "JEAN", "1930-03-10", "2000-01-01")
LEROUX_DEATH_RECORD = ("LEROUX", "JEAN,LUC", "1930-03-10", "1920-01-01")

HAMLET_TABLES = {
    "commune": rows("id_com texte", ("01001", "Combe")),
    "parcelle": rows(
        "id_par id_com pre section parcelle",
        ("P1", "01001", "000", "0A", "0012"),
        ("P2", "01001", None, "ZB", "0000"),
    ),
    "nb_10_parcelle": rows(
        "id_par id_dnupro dnvoiri dindic cconvo dvoilib dcntpa gparbat",
        *(
            ("P1", "A1", "0003", " ", "RUE ", "HAUTE", 90, "1"),
            ("P2", None, None, None, None, None, None, "0"),
        ),
        ("P9", "A1"),
    ),
    "bati_0010_local": rows(
        "id_local id_par id_dnupro jdatat",
        ("L1", "P1", "A1", "2/2/2002"),
        ("L2", "P1", "A2", " "),
        ("L3", "P2", "A2"),
    ),
    "lot_local": rows(
        "id_local klot dnumql ddenql",
        *(
            ("L1", "K1", "1", "8"),
            ("L2", "K1", " 1", "4 "),
            ("L2", "K2", "750", "1000"),
            ("L2", None, "1", "2"),
        ),
        *(("L3", "K3", "1", "1"), ("L3", "K4", "1", "0")),
    ),
    "proprietaire": rows(
        "id_dnupro dnomlp dprnlp jdatnss",
        *(
            ("A1", *JEAN),
            ("A2", "FONTAINE (DE LA)", "M C", "10/03/1930"),
            ("A3", "BLANC", "EVA", "03/10/1930"),
        ),
        *(("A4", "PETIT", "LEA", "00/00/1930"), ("A5", "NOIR", "GUY", "31/02/1930")),
        ("A6", "VERT", "ZOÉ", "1/1/1900"),
    ),
    "personnes_deces": rows(
        DEATH_RECORD_COLUMNS,
        *(
            JEANS_DEATH,
            JEANS_DEATH,
            (" roux", "Jean", "1930-3-10", "2030-01-01"),
            LEROUX_DEATH_RECORD,
        ),
        ("DE LA FONTAINE", "MARIE CLAIRE", "1930-03-10", "2000-01-01"),
        *(
            ("BLANC", "EVA LISE", "1930-03-10", "2000-01-01"),
            ("PETIT", "LEA", "1930-03-10", "2000-01-01"),
        ),
        *(
            ("NOIR", "GUY", "0--", "1999-00-00"),
            ("NOIR", "GUY", "1930-03-12", "2000-01-01"),
        ),
        *(
            ("VERT", "ZOÉ", "1900-01-01", "2020-01-01"),
            *[(None, None, "1900-01-01", None)] * 10,
        ),
    ),
    "verifications": make_review_rows(
        ("A1", *JEAN, *JEANS_DEATH, True),
        ("A1", *JEAN, *JEANS_DEATH, None),
        ("A1", *JEAN, *LEROUX_DEATH_RECORD, False),
        (
            "A3",
            "BLANC",
            "EVA",
            "03/10/1930",
            "BLANC",
            "EVA LISE",
            "1930-03-10",
            None,
            True,
        ),
        ("A5", "NOIR", None, "31/02/1930", "NOIR", "GUY", "0--", None, False),
    ),
}


def on(first, last=None):
    return day(first), day(last or first)


EXPECTED = {
    "parcel_search_directory": [
        ("P1", "A1", "010010000A", "A 12 Combe", "0003 RUE HAUTE", 90, "1"),
        ("P2", None, None, "ZB  Combe", "", None, None),
    ],
    "date_quality_profile": [
        ("jdatnss", "complete", 4, 3, *on("1900-01-01", "1930-10-03")),
        ("jdatnss", "partial", 1, 1, *on("1930-01-01")),
        ("jdatnss", "unreadable", 1, 1, None, None),
        ("date_naissance", "complete", 19, 4, *on("1900-01-01", "1930-03-12")),
        ("date_naissance", "sentinel", 1, 1, None, None),
        ("date_deces", "complete", 8, 3, *on("1920-01-01", "2020-01-01")),
        ("date_deces", "partial", 1, 1, *on("1999-01-01")),
        ("date_deces", "future", 1, 1, *on("2030-01-01")),
        ("date_deces", "missing", 10, 0, None, None),
        ("jdatat", "complete", 1, 1, *on("2002-02-02")),
        ("jdatat", "missing", 2, 1, None, None),
    ],
    "register_duplicates": [
        ("ROUX", "JEAN", day("1930-03-10"), 3, 2, 2, *on("2000-01-01", "2030-01-01"))
    ],
    "birth_date_heaps": [
        (day("1900-01-01"), 1, 11, 11, 0, True),
        (day("1930-01-01"), 1, 0, 0, 0, False),
        (day("1930-03-10"), 2, 7, 14, 1, False),
        (day("1930-03-12"), 0, 1, 0, 7, False),
        (day("1930-10-03"), 1, 0, 0, 0, False),
    ],
    "lot_share_balance": [("P1", 2, 0, 1.0, True), ("P2", 2, 1, 1.0, False)],
    "implausible_matches": [
        (
            "A1",
            *on("1920-01-01", "1930-03-10"),
            day("2002-02-02"),
            True,
            False,
            False,
            True,
        ),
        (
            "A1",
            *on("2000-01-01", "1930-03-10"),
            day("2002-02-02"),
            False,
            False,
            False,
            True,
        ),
        (
            "A1",
            *on("2030-01-01", "1930-03-10"),
            day("2002-02-02"),
            False,
            True,
            False,
            False,
        ),
        ("A6", *on("2020-01-01", "1900-01-01"), None, False, False, True, False),
    ],
    "name_rarity_weights": [
        ("A1", "ROUX", "JEAN", 3, 4, 7, 3 * 4 * 7 / 400),
        ("A1", "LEROUX", "JEAN,LUC", 1, 4, 7, 4 * 7 / 400),
        ("A6", "VERT", "ZOÉ", 1, 1, 11, 11 / 400),
    ],
    "match_rule_accuracy": [
        ("names_only", 2, 1, 0, 1, 2 / 3, 1.0),
        ("standard", 1, 1, 1, 1, 0.5, 0.5),
        ("exact", 1, 0, 1, 2, 1.0, 0.5),
    ],
    "particle_and_initial_matches": [
        ("A2", "DE LA FONTAINE", "MARIE CLAIRE", "2000-01-01")
    ],
    "near_birth_date_matches": [
        ("A3", "BLANC", "EVA LISE", "1930-03-10", "2000-01-01", "swapped")
    ],
    "partial_birth_date_matches": [
        ("A4", "PETIT", "LEA", "1930-03-10", "2000-01-01", "year")
    ],
    "unknown_birth_candidates": [("A5", False, 2, *on("1999-01-01", "2000-01-01"))],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    source_dir = write_tables(tmp_path_factory.mktemp("hamlet"), **HAMLET_TABLES)
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, source_dir).collect(), JOBS[name])
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])
