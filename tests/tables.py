"""Builders for test source tables. All persons, places and corrupt values are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from escheat.schemas import ALL_TABLES
from tests.shapes import POINT, multipolygon, polygon, square

SURNAMES = [
    *["MARTIN"] * 6,
    *["LE GALL"] * 2,
    *(
        " martin ",
        "MARTINEZ",
        "MARTIM",
        "MRATIN",
        "SAINT-MARTIN",
        "ST MARTIN",
        "GALL",
        "GALL (LE)",
        "LE GALL",
    ),
    *(
        "LEFÈVRE",
        "LEFEVRE",
        "Lefèvre",
        "D'ŒUF",
        "OEUF",
        "Strauß",
        "LY",
        "O",
        "DE",
        "MAR\nTIN",
        "𝒜RTIN",
    ),
    *(
        "M_RTIN",
        "M%N",
        "%",
        "MAR\\TIN",
        "MARTIN\\",
        "MARTIN%",
        "M\\_RTIN",
        "",
        "  ",
        None,
    ),
]
GIVEN_NAMES = [
    *["JEAN"] * 5,
    *(
        "jean ",
        "JEAN PAUL",
        "JEAN-PAUL",
        "JEAN,PAUL",
        "JEAN  PAUL",
        "PAUL JEAN",
        "JEANNE",
        "J.",
        "J P",
        "J",
        ",JEAN",
    ),
    *("HÉLÈNE", "HELENE", "\tJEAN", "J_AN", "", None),
]
# (year, month, day) tuples. The first date is a hot key covering about a third of the rows.
BIRTH_DATES = [
    *[(1900, 1, 1)] * 8,
    *(
        (1900, 0, 0),
        (1930, 3, 4),
        (1930, 4, 3),
        (1930, 3, 5),
        (1930, 5, 4),
        (1931, 3, 4),
        (1924, 2, 29),
    ),
    *((1930, 0, 0), (1930, 3, 0), (1930, 0, 4), (2030, 1, 1), (950, 5, 5)),
    *(
        (1825, 6, 15),
        (1825, 6, 16),
        (1820, 2, 29),
        (2016, 2, 29),
        (2023, 6, 15),
        (2023, 6, 16),
    ),
]
DEATH_DATES = [
    *((year, 6, day) for year in (1995, 2015, 2022) for day in (14, 15, 16)),
    *(
        (1890, 1, 1),
        (1975, 0, 0),
        (1990, 12, 31),
        (1996, 2, 29),
        (2012, 2, 28),
        (2016, 2, 29),
        (2020, 2, 29),
    ),
    *((2023, 2, 28), (2024, 5, 1), (2025, 6, 15), (2061, 1, 1)),
]
DEED_DATES = [
    (1980, 0, 0),
    (2015, 6, 15),
    (2023, 12, 31),
    (2024, 1, 1),
    (2024, 5, 1),
    (2024, 12, 31),
    (2025, 2, 2),
]
INVALID_DATES = [
    None,
    "",
    " ",
    "0--",
    " 0--",
    "0000-01-01",
    "01/01/0000",
    "31/02/1950",
    "1950-02-31",
    "1/1/50",
    "1900",
]
COMMUNES = {"01001": "L'Étang", "01002": None, "2A003": 'Pont; "Neuf"', "97004": ""}


def write_table(path, table, rows):
    """Write a list of row dicts to a single Parquet file. Omitted columns are null."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(table.schema)), path)


def write_tables(output_dir, **rows):
    """Write every source table to ``output_dir``. Tables that aren't provided are written empty."""
    for table in ALL_TABLES:
        write_table(
            Path(output_dir, f"{table.name}.parquet"), table, rows.get(table.name, [])
        )
    return str(output_dir)


def make_single_estate_tables():
    """Build tables in which one deceased owner has one parcel and one flat."""
    return {
        "commune": [{"id_com": "01001", "texte": "Villeneuve"}],
        "parcelle": [
            {
                "id_par": "P1",
                "id_com": "01001",
                "parcelle": "0012",
                "section": "0A",
                "pre": "000",
            }
            | {"geom": polygon(square(0, 0))}
        ],
        "nb_10_parcelle": [
            {"id_par": "P1", "id_dnupro": "A1", "dcntpa": 10_000, "gparbat": "1"}
        ],
        "bati_0010_local": [
            {
                "id_local": "L1",
                "id_par": "P1",
                "id_dnupro": "A1",
                "id_com": "01001",
                "ccodep": "01",
                "dteloc": "2",
            }
            | {"cconlc": "AP", "dnvoiri": "0012", "dvoilib": "RUE HAUTE"}
        ],
        "lot_local": [{"id_local": "L1", "klot": "K1", "dnulot": "0000001"}],
        "proprietaire": [
            {
                "id_dnupro": "A1",
                "dnomlp": "Gall",
                "dprnlp": "Anne",
                "jdatnss": "04/03/1930",
            }
        ],
        "personnes_deces": [death("1990-01-01")],
    }


def death(date_deces):
    """Build a death register row that matches the owner in ``make_single_estate_tables``."""
    return {
        "nom": "LE GALL",
        "prenom": "ANNE MARIE",
        "date_naissance": "1930-03-04",
        "date_deces": date_deces,
    }


def _generate_outlines(rng):
    """Generate a parcel grid covering the geometry variants that reports accept, with a few overlapping parcels."""
    geometries = []
    for cell in range(196):
        ring = square(*divmod(cell, 14))[:: rng.choice([1, -1])]
        byte_order = rng.choice("<<>")
        geometries.append(
            rng.choice(
                [
                    polygon(ring, order=byte_order),
                    multipolygon(polygon(ring), order=byte_order),
                ]
            )
        )
    duplicate_vertex_ring = [square(30, 0)[0], *square(30, 0)]
    return [
        *geometries,
        *(
            polygon(square(20, 0, 3), square(21, 1)),
            polygon(square(21, 1)),
            polygon(duplicate_vertex_ring),
        ),
        multipolygon(
            polygon(square(14, 0), order=">"), polygon(), polygon(square(31, 0))
        ),
        *[polygon(square(40, 0))] * 3,
        *(
            polygon(square(41, 0)),
            polygon(square(50, 50, 40)),
            None,
            polygon(),
            polygon([]),
            multipolygon(),
        ),
    ]


def make_edge_case_tables(seed=7):
    """Build small, low-cardinality tables that combine nulls, duplicates, ties, wildcards and hot keys."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_date_string(dates, formats):
        return (
            pick(INVALID_DATES)
            if rng.random() < 0.1
            else pick(formats).format(*pick(dates))
        )

    def random_dmy_date(dates):
        return random_date_string(
            dates, [*["{2:02}/{1:02}/{0:04}"] * 4, " {2}/{1}/{0:04} "]
        )

    def random_death_record():
        formats = [*["{0:04}-{1:02}-{2:02}"] * 4, "{0:04}-{1}-{2} "]
        dates = {
            "date_naissance": random_date_string(BIRTH_DATES, formats),
            "date_deces": random_date_string(DEATH_DATES, formats),
        }
        return {"nom": pick(SURNAMES), "prenom": pick(GIVEN_NAMES), **dates}

    def random_foreign_key(keys):
        return rng.choices([keys[0], pick(keys), None, "NOWHERE"], [30, 62, 4, 4])[0]

    def random_issued_at():
        jitter = timedelta(microseconds=pick([-1, 0, 0, 1]))
        return (
            datetime(2024, 7, 1, tzinfo=UTC)
            + timedelta(days=pick([0, 0, 7, 180, 180, 250]))
            + jitter
        )

    def with_duplicates(rows):
        return rows + rng.sample(rows, len(rows) // 8)

    def random_address():
        return {
            "dnvoiri": pick(["0012", None]),
            "dindic": pick(["B", " ", None]),
            "dvoilib": pick([" DU\nPONT ", "", None]),
        }

    communes = list(COMMUNES)
    accounts = ["A1", *(f"A{i:03}" for i in range(220))]
    outlines = _generate_outlines(rng)
    parcels = [f"P{i:03}" for i in range(len(outlines))]
    premises = [f"L{i:03}" for i in range(300)]
    valid_wkb = polygon(square(0, -1))
    invalid_wkbs = [
        POINT,
        b"",
        valid_wkb[:-1],
        valid_wkb + b"\0",
        multipolygon(POINT),
        b"\1\3\0\0\0\xff\xff\xff\xff",
    ]

    owners = [
        {
            "id_dnupro": account,
            "dnomlp": pick(SURNAMES),
            "dprnlp": pick(GIVEN_NAMES),
            "jdatnss": random_dmy_date(BIRTH_DATES),
        }
        | {"ccodem": pick(["S", " V", "s", "I", " ", None, None])}
        for account in [*accounts[1:], *rng.choices([*accounts[1:50], None], k=60)]
    ]
    owners.append(owners[0] | {"id_dnupro": "A2", "dnomlp": "MARTINE"})
    previous_owners = [
        {
            "compte": row["id_dnupro"],
            "patronyme": row["dnomlp"],
            "prenoms": row["dprnlp"],
            "millesime": 2023,
        }
        | {
            "naissance": pick(
                [
                    date(1900, 1, 1),
                    date(1900, 1, 1),
                    date(1930, 3, 4),
                    date(950, 5, 5),
                    None,
                ]
            )
        }
        for row in [
            *owners[20:-20],
            *({**row, "id_dnupro": f"OLD{i}"} for i, row in enumerate(owners[:20])),
        ]
    ]
    register = [death("1990-01-01"), *(random_death_record() for _ in range(500))]
    fields = ["A", " b ", "", '""', '"x;y"', '"a""b"', "\\", '"\\"', "é"] * 4 + [
        'a"b',
        '"a"b',
        ' "a"',
        '"open',
        "a\r",
    ]
    lines = [
        ";".join(rng.choices(fields, k=pick([3, 4, 4, 4, 4, 5]))) + pick(["", "\r"])
        for _ in range(200)
    ]
    lines += [
        "",
        "\r",
        "\r\r",
        "nom;prenom;date_naissance;date_deces\r",
        '"' + 'x""' * 50_000 + '";;;',
    ]
    share_terms = ["1", "2", " 0004 ", "4", "0", "", "1.5", "-1", "1234567890", None]
    return {
        "commune": [{"id_com": code, "texte": name} for code, name in COMMUNES.items()],
        "parcelle": [
            {
                "id_par": f"P{i:03}",
                "id_com": random_foreign_key(communes),
                "parcelle": pick(["0012", "0100", "0000", None]),
            }
            | {
                "section": pick(["0A", "0A", "ZB", None]),
                "pre": pick(["000", "000", "001", None]),
                "geom": outline,
            }
            for i, outline in enumerate(outlines + invalid_wkbs)
        ],
        "nb_10_parcelle": with_duplicates(
            [
                {
                    "id_par": parcel,
                    "id_com": random_foreign_key(communes),
                    "id_dnupro": account,
                    "cconvo": pick(["RUE ", None]),
                }
                | {
                    "dcntpa": pick([10_000, 10_500, 20_000, 0, None]),
                    "gparbat": pick(["1", "0", "", None]),
                    **random_address(),
                }
                for parcel, account in [
                    *((parcel, random_foreign_key(accounts)) for parcel in parcels),
                    *(
                        (random_foreign_key(parcels), random_foreign_key(accounts))
                        for _ in range(150)
                    ),
                    *((parcel, "A1") for parcel in parcels[196:]),
                ]
            ]
        ),
        "bati_0010_local": [
            {
                "id_local": key,
                "id_par": random_foreign_key(parcels[170:]),
                "id_dnupro": random_foreign_key(accounts),
                "id_com": random_foreign_key(communes),
            }
            | {
                "ccodep": pick(["01", "2A", "", None]),
                "dteloc": pick(["1", "1", "2", "2", "2", "3", "01", "1 ", None]),
            }
            | {
                "cconlc": pick(["AP", "", None]),
                "dvltrt": pick([0, 100, 101, 700, 5000, None]),
            }
            | {
                "hlmsem": pick(["5", "6", "5 ", None]),
                "jdatat": random_dmy_date(DEED_DATES),
                **random_address(),
            }
            for key in premises
        ],
        "lot_local": with_duplicates(
            [
                {
                    "id_local": random_foreign_key(premises),
                    "klot": pick(["K1", "K2", "K3", "K4", None]),
                    "dnulot": pick(["007", None]),
                }
                | {"dnumql": pick(share_terms), "ddenql": pick(share_terms)}
                for _ in range(450)
            ]
        ),
        "proprietaire": make_single_estate_tables()["proprietaire"]
        + with_duplicates(owners),
        "personnes_deces": with_duplicates(register),
        "proprietaire_prec": with_duplicates(previous_owners),
        "deces_avis": with_duplicates(
            [
                {
                    "id_avis": i,
                    "emis_le": random_issued_at(),
                    **pick(
                        [random_death_record(), random_death_record(), pick(register)]
                    ),
                }
                for i in range(200)
            ]
        ),
        "deces_fichiers": [
            {"fichier": f"f{i % 3}.csv", "num_ligne": i // 3 + 1, "ligne": line}
            for i, line in enumerate(lines)
        ],
        "mutation_local": with_duplicates(
            [
                {
                    "id_mutation": key,
                    "emis_le": random_issued_at(),
                    "id_local": random_foreign_key(premises) or "NEW",
                    "nature": pick("VSDX"),
                }
                | {
                    "id_dnupro": random_foreign_key(accounts),
                    "jdatat": random_dmy_date(DEED_DATES),
                }
                for key in rng.sample(range(400), 400)
            ]
        ),
        "verifications": [
            {
                "id_verif": i,
                **pick(owners),
                **random_death_record(),
                "meme_personne": pick([True, False, None]),
            }
            for i in range(600)
        ],
    }
