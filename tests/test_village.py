"""End-to-end tests against hand-computed results for a small synthetic village dataset.

Anne matches two death records, one of which belongs to a namesake. Paul died on a leap day. Luc's death appears in
the notice feed but not in the register, and Rose's is registered under an accented name. Flat L6 was sold to Paul's
account years after his death.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, date, datetime
from inspect import signature

import pytest

from escheat import schemas
from escheat.jobs import JOBS
from escheat.sources.store import StoredTable
from tests.compare import assert_same_rows
from tests.tables import write_tables

day = date.fromisoformat
ANNE = ("Gall", "Anne", "04/03/1930")
PAUL = ("MARTIN", "PAUL", "14/07/1940")
LUC = ("GALL", "LUC", "02/01/1960")
ROSE = ("LEFEVRE", "ROSE", "05/05/1920")
ANNE_DEATH_RECORD = ("LE GALL", "ANNE MARIE", "1930-03-04", "1990-01-01")
NAMESAKE_DEATH_RECORD = ("GALLET", "ANNE", "1930-03-04", "2023-02-28")
PAUL_DEATH_RECORD = ("MARTIN", "PAUL", "1940-07-14", "2016-02-29")
ROSE_DEATH_RECORD = ("LEFÈVRE", "ROSE", "1920-05-05", "2005-05-05")
DEATH_RECORD_COLUMNS = "nom prenom date_naissance date_deces"


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def make_review_rows(*reviews):
    reviews_with_ids = (
        (review_id, *review) for review_id, review in enumerate(reviews)
    )
    return rows(
        f"id_verif id_dnupro dnomlp dprnlp jdatnss {DEATH_RECORD_COLUMNS} meme_personne",
        *reviews_with_ids,
    )


VILLAGE_TABLES = {
    "commune": rows("id_com texte", ("01001", "Villeneuve"), ("02002", "Bourg")),
    "parcelle": rows(
        "id_par id_com",
        ("P1", "01001"),
        ("P2", "01001"),
        ("P3", "02002"),
        ("P4", "09999"),
    ),
    "personnes_deces": rows(
        DEATH_RECORD_COLUMNS,
        ANNE_DEATH_RECORD,
        NAMESAKE_DEATH_RECORD,
        PAUL_DEATH_RECORD,
        ROSE_DEATH_RECORD,
    ),
    "proprietaire": rows(
        "id_dnupro dnomlp dprnlp jdatnss ccodem",
        *(
            ("A1", *ANNE, "S"),
            ("A2", *PAUL),
            ("A3", *ANNE),
            ("A3", *LUC),
            ("A4", *ANNE),
            ("A4", *PAUL),
        ),
        *(
            ("A5", *LUC),
            ("A6", *ROSE),
            ("A7", *PAUL),
            ("A7", *PAUL),
            ("A8", "SCI DU PONT"),
        ),
    ),
    "proprietaire_prec": rows(
        "compte patronyme prenoms naissance millesime",
        ("A0", "MARTIN", "PAUL", day("1940-07-14"), 2023),
        ("A1", "GALL", "ANNE", day("1930-03-04"), 2023),
        ("A5", "MARTIN", "PAUL", day("1940-07-14"), 2023),
    ),
    "nb_10_parcelle": rows(
        "id_par id_dnupro id_com dcntpa",
        *(
            ("P1", "A1", "01001", 100),
            ("P1", "A1", "01001", 120),
            ("P2", "A2", "01001", 200),
            ("P2", "A9", "01001"),
        ),
        *(
            ("P3", "A4", "02002", 300),
            ("P3", "A6", "02002", 310),
            ("P4", "A1", "09999", 400),
            ("P9", "A2", None, 50),
        ),
    ),
    "bati_0010_local": rows(
        "id_local id_par id_dnupro id_com ccodep dteloc dvltrt jdatat",
        ("L1", "P1", "A1", "01001", "01", "2", 1000, "01/01/1980"),
        ("L2", "P1", "A2", "01001", "01", "2", 3000, "01/01/2000"),
        ("L3", "P1", "A5", "01001", "01", "1", 500, "01/01/2010"),
        ("L4", "P1", "A1", "01001", "01", "3", 10),
        ("L5", "P3", "A6", "02002", "02", "1", 700),
        ("L6", "P1", "A5", "01001", "01", "2", 600, "01/01/2010"),
    ),
    "lot_local": rows(
        "id_local klot dnumql ddenql",
        *(
            ("L1", "K1", "100", "1000"),
            ("L1", "K2", "50", "1000"),
            ("L2", "K3", "250", "1000"),
            ("L4", "K5"),
        ),
        *(
            ("L3", "K4", "300", "1000"),
            ("L5", "K6", "1", "1"),
            ("L6", "K7", "300", "1000"),
            ("L9", "K9"),
        ),
    ),
    "mutation_local": rows(
        "id_mutation emis_le id_local nature id_dnupro jdatat",
        (1, parse_utc_timestamp("2024-06-10"), "L2", "S", "A5", "01/06/2024"),
        (2, parse_utc_timestamp("2025-03-20"), "L6", "V", "A2", "12/03/2025"),
        (3, parse_utc_timestamp("2024-03-01"), "L1", "V", "A8", "31/02/2024"),
        (3, parse_utc_timestamp("2024-03-01"), "L1", "V", "A8", "31/02/2024"),
    ),
    "deces_avis": rows(
        f"id_avis emis_le {DEATH_RECORD_COLUMNS}",
        (2, parse_utc_timestamp("2025-02-02"), " Roy ", "ève", "0--", "last week"),
        (2, parse_utc_timestamp("2025-02-02"), " Roy ", "ève", "0--", "last week"),
        (
            1,
            parse_utc_timestamp("2025-02-01"),
            "GALL",
            "LUC",
            "1960-01-02",
            "2025-01-10",
        ),
    ),
    "verifications": make_review_rows(
        ("A1", *ANNE, *NAMESAKE_DEATH_RECORD, False),
        ("A2", *PAUL, *PAUL_DEATH_RECORD, True),
        ("A2", *PAUL, *PAUL_DEATH_RECORD, False),
        ("A6", *ROSE, *ROSE_DEATH_RECORD, True),
        ("A5", *LUC, "GALL", "LUC", "1960-01-02", "2001-01-01", True),
        ("A3", *LUC, *PAUL_DEATH_RECORD, True),
    ),
}

EXPECTED = {
    "upcoming_threshold_crossings": [
        ("A1", "deces_recent", False, day("2026-02-28")),
        ("A2", "deces_ancien", True, day("2026-03-01")),
    ],
    "lead_turnover": [
        ("A0", "gone", "absent", "2016-02-29", None),
        ("A1", "persisting", None, "2023-02-28", "2023-02-28"),
        ("A2", "new", "absent", None, "2016-02-29"),
        ("A5", "gone", "no_match", "2016-02-29", None),
    ],
    "estate_settlement_curve": [(0, 1, 0, 0.0, 1.0), (7, 1, 1, 1.0, 0.0)],
    "premises_report_exclusions": [
        *(
            ("L1", "K1", "A1", "reported"),
            ("L1", "K2", "A1", "reported"),
            ("L2", "K3", "A2", "reported"),
        ),
        *(
            ("L3", "K4", "A5", "no_match"),
            ("L4", "K5", "A1", "not_dwelling"),
            ("L5", "K6", "A6", "no_match"),
        ),
        *(("L6", "K7", "A5", "no_match"), ("L9", "K9", None, "no_premises")),
    ],
    "parcel_report_funnel": [
        *(
            ("01001", "reported", 3, 420),
            ("01001", "no_owner", 1, 0),
            ("02002", "several_rows", 1, 300),
        ),
        *(
            ("02002", "no_match", 1, 310),
            ("09999", "no_commune", 1, 400),
            (None, "no_parcel", 1, 50),
        ),
    ],
    "repeated_account_diagnosis": [
        ("A3", 2, 2, "joint", 0, 0),
        ("A4", 2, 2, "joint", 1, 0),
        ("A7", 2, 1, "duplicate", 0, 0),
    ],
    "joint_account_deaths": [
        ("A3", 2, 1, "some", "2023-02-28"),
        ("A4", 2, 2, "all", "2023-02-28"),
        ("A7", 1, 1, "all", "2016-02-29"),
    ],
    "joint_estate_parcels": [
        ("A4", "P3", "02002", "Bourg", 300, 2, "2023-02-28", False, None)
    ],
    "unmatched_centenarians": [
        ("A6", "LEFEVRE", "ROSE", None, day("1920-05-05"), 105, 1, 1)
    ],
    "ownerless_property_candidates": [
        (
            "parcel",
            "P1",
            "A1",
            "01001",
            "Villeneuve",
            "2023-02-28",
            day("1990-01-01"),
            True,
            True,
        ),
        (
            "premises",
            "L1",
            "A1",
            "01001",
            "Villeneuve",
            "2023-02-28",
            day("1990-01-01"),
            True,
            True,
        ),
    ],
    "commune_worklists": [
        ("01001", 1, "Villeneuve", "A2", day("2016-02-29"), 1, 1),
        ("01001", 2, "Villeneuve", "A1", day("2023-02-28"), 1, 1),
    ],
    "estate_portfolios": [
        ("GALL", "ANNE", day("1930-03-04"), 1, "2023-02-28", 2, 520, 2, 1010, 2),
        ("MARTIN", "PAUL", day("1940-07-14"), 1, "2016-02-29", 2, 250, 1, 3000, 1),
    ],
    "surviving_co_holders": [("A1", "GALL", "LUC", day("1960-01-02"), 1, "A3")],
    "condominium_deceased_shares": [("P1", 6, 3, 2, 0.4)],
    "deceased_land_rollup": [
        ("commune", "01", "01001", 2, 320, 2, 320, 1.0),
        ("commune", "02", "02002", 1, 310, 0, 0, 0.0),
        ("departement", "01", None, 2, 320, 2, 320, 1.0),
        ("departement", "02", None, 1, 310, 0, 0, 0.0),
        ("total", None, None, 3, 630, 2, 320, 320 / 630),
    ],
    "rental_value_at_stake": [
        ("01", "Appartement", "tres_ancien", 1, 0, 1000, 1000.0),
        ("01", "Appartement", "other", 1, 0, 3000, 3000.0),
    ],
    "match_grades": [
        ("A1", "LE GALL", "ANNE MARIE", "1990-01-01", "word", "word", True),
        ("A1", "GALLET", "ANNE", "2023-02-28", "inside", "equal", False),
        ("A2", "MARTIN", "PAUL", "2016-02-29", "equal", "equal", True),
    ],
    "namesake_conflicts": [("A1", 2, 2, day("1990-01-01"), day("2023-02-28"), True)],
    "estate_code_agreement": [
        ("S", True, 1, 1, 1, 1, 1, 1.0),
        (None, False, 4, 1, 0, 0, 0, 0.25),
    ],
    "identity_clusters": [("A1", "A1", 1, 2), ("A2", "A2", 1, 1)],
    "premises_ownership_history": [
        *(
            ("L1", day("1980-01-01"), None, "A1", None),
            ("L3", day("2010-01-01"), None, "A5", None),
        ),
        *(
            ("L2", day("2000-01-01"), day("2024-06-01"), "A2", None),
            ("L2", day("2024-06-01"), None, "A5", 1),
        ),
        *(("L4", None, None, "A1", None), ("L5", None, None, "A6", None)),
        *(
            ("L6", day("2010-01-01"), day("2025-03-12"), "A5", None),
            ("L6", day("2025-03-12"), None, "A2", 2),
        ),
    ],
    "premises_held_at_death": [
        *(
            ("A1", "L1", day("2023-02-28"), None, 838),
            ("A1", "L4", day("2023-02-28"), None, 838),
        ),
        *(
            ("A5", "L2", day("2025-01-10"), None, 156),
            ("A5", "L3", day("2025-01-10"), None, 156),
        ),
        ("A2", "L2", day("2016-02-29"), day("2024-06-01"), 3015),
        ("A5", "L6", day("2025-01-10"), day("2025-03-12"), 61),
    ],
    "run_linkage_cascade": [
        ("A1", "standard", 2, "2023-02-28", True, True, True, 2, 2),
        ("A2", "standard", 1, "2016-02-29", False, False, False, 2, 1),
        ("A6", "accents", 1, "2005-05-05", False, True, False, 1, 1),
    ],
    "apply_clerk_reviews": [
        ("A1", "unconfirmed", "1990-01-01", False, True, True, 2, 2),
        ("A2", "unconfirmed", "2016-02-29", False, False, False, 1, 1),
        ("A6", "added", "2005-05-05", False, True, False, 1, 1),
    ],
    "stream_transfers_after_notice": [(1, 2, "A5", "L6", "V", "A2")],
    "stream_close_leads": [
        ("L1", "01001", "2023-02-28", "open", None, None, None),
        ("L2", "01001", "2016-02-29", "closed", 1, "S", day("2024-06-01")),
    ],
}
JOBS_TESTED_ELSEWHERE = """
    backlog_by_month_end current_deceased_owner_premises broken_references merge_premises_transfers
    stream_register_ingest
""".split()


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return tmp_path_factory.mktemp("village")


@pytest.fixture(scope="module")
def result_of(spark, out):
    """Run the jobs concurrently and return a lookup of result rows by job name. Outputs go to `out / name`."""
    source_dir = write_tables(out / "sources", **VILLAGE_TABLES)

    def run_job(name):
        has_out_dir = "out_dir" in signature(JOBS[name]).parameters
        return JOBS[name](
            spark, source_dir, **{"out_dir": out / name} if has_out_dir else {}
        ).collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_job, name)
            for name in [*EXPECTED, *JOBS_TESTED_ELSEWHERE]
        }
    return lambda name: futures[name].result()


@pytest.fixture
def stored(spark, out, result_of):
    return (
        lambda path, *columns: StoredTable(spark, out / path)
        .read()
        .select(*columns)
        .collect()
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(result_of, name):
    assert_same_rows(result_of(name), EXPECTED[name])


def test_backlog_counts_at_boundary_dates(result_of):
    counts = {str(row.as_of): row[1:] for row in result_of("backlog_by_month_end")}
    expected_counts = {
        "2016-01-31": (1, 0, 1, 0),
        "2016-02-29": (2, 1, 1, 0),
        "2019-02-28": (2, 1, 1, 0),
        "2019-03-31": (2, 0, 1, 0),
        "2020-01-31": (2, 0, 1, 1),
        "2025-05-31": (2, 1, 1, 1),
    }
    assert len(counts) == 125 and expected_counts.items() <= counts.items()


def test_current_report_excludes_dwellings_acquired_after_death(result_of):
    assert_same_rows(
        [
            (row.id_local, row.klot, row.date_deces)
            for row in result_of("current_deceased_owner_premises")
        ],
        [
            ("L1", "K1", "2023-02-28"),
            ("L1", "K2", "2023-02-28"),
            ("L2", "K3", "2025-01-10"),
            ("L3", "K4", "2025-01-10"),
        ],
    )


def test_orphaned_foreign_keys_are_persisted(stored):
    assert_same_rows(
        stored("broken_references", "table_name", "column_name", "value", "n_rows"),
        [("parcelle", "id_com", "09999", 1), ("lot_local", "id_local", "L9", 1)]
        + [
            ("nb_10_parcelle", *orphaned_key, 1)
            for orphaned_key in (
                ("id_com", "09999"),
                ("id_par", "P9"),
                ("id_dnupro", "A9"),
            )
        ],
    )


def test_quarantined_rows_are_deduplicated_and_keep_raw_values(stored):
    assert stored("merge_premises_transfers/quarantine", "id_mutation", "jdatat") == [
        (3, "31/02/2024")
    ]
    assert stored(
        "stream_register_ingest/quarantine", "id_avis", *DEATH_RECORD_COLUMNS.split()
    ) == [(2, " Roy ", "ève", "0--", "last week")]


def test_linkage_cascade_persists_match_evidence(stored):
    assert_same_rows(
        stored(
            "run_linkage_cascade/evidence",
            "rule",
            "id_dnupro",
            "dnomlp",
            "dprnlp",
            "jdatnss",
            *DEATH_RECORD_COLUMNS.split(),
        ),
        [
            ("standard", "A1", *ANNE, *record)
            for record in (ANNE_DEATH_RECORD, NAMESAKE_DEATH_RECORD)
        ]
        + [
            ("standard", "A2", *PAUL, *PAUL_DEATH_RECORD),
            ("accents", "A6", *ROSE, *ROSE_DEATH_RECORD),
        ],
    )


def test_corrected_reports_are_overwritten_when_reviews_change(spark, out, stored):
    assert_same_rows(
        stored("apply_clerk_reviews/premises", "klot", "date_deces"),
        [
            ("K1", "1990-01-01"),
            ("K2", "1990-01-01"),
            ("K3", "2016-02-29"),
            ("K6", "2005-05-05"),
        ],
    )
    updated_reviews = make_review_rows(
        ("A1", *ANNE, *ANNE_DEATH_RECORD, True),
        ("A2", *PAUL, *PAUL_DEATH_RECORD, False),
        ("A6", *ROSE, *ROSE_DEATH_RECORD, False),
    )
    source_dir = write_tables(
        out / "later", **VILLAGE_TABLES | {"verifications": updated_reviews}
    )
    assert_same_rows(
        JOBS["apply_clerk_reviews"](
            spark, source_dir, out / "apply_clerk_reviews"
        ).collect(),
        [
            ("A1", "confirmed", "2023-02-28", True, True, True, 2, 2),
            ("A2", "withdrawn", None, False, False, False, 0, 0),
        ],
    )
    assert [
        row.id_par
        for row in stored("apply_clerk_reviews/parcels", *schemas.PARCEL_REPORT.names)
    ] == ["P1", "P1"]
