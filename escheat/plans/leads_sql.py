"""Shared CTEs and expressions for the DuckDB SQL reference implementations.

The SQL computes each result as directly as possible, comparing all pairs where that is simplest, so
that it is an independent check of the Spark plans. It reads the sources as views of the same names.
"""

import re

from escheat.rules import SNAPSHOT

AS_OF_DATE = f"DATE '{SNAPSHOT.as_of}'"
RECENT_CUTOFF = f"({AS_OF_DATE} - INTERVAL {SNAPSHOT.recent_years} YEAR)"
OLD = f"({AS_OF_DATE} - INTERVAL {SNAPSHOT.old_years} YEAR)"
VERY_OLD_CUTOFF = f"({AS_OF_DATE} - INTERVAL {SNAPSHOT.very_old_years} YEAR)"
PLAUSIBLE_AGE_RANGE = f"BETWEEN {SNAPSHOT.min_age} AND {SNAPSHOT.max_age}"

DEATH_AGGREGATES = f"""max(date_deces) AS date_deces,
    bool_or(death_date > {RECENT_CUTOFF}) IS TRUE AS deces_recent,
    bool_or(death_date < {OLD}) IS TRUE AS deces_ancien,
    bool_or(death_date < {VERY_OLD_CUTOFF}) IS TRUE AS deces_tres_ancien"""
DEATH_BAND = """CASE WHEN deces_tres_ancien THEN 'tres_ancien' WHEN deces_ancien THEN 'ancien'
    WHEN deces_recent THEN 'recent' ELSE 'other' END"""
NAMES_MATCH = r"""(nom_norm LIKE '%' || surname || '%' ESCAPE '\'
    AND prenom_norm LIKE '%' || given_names || '%' ESCAPE '\')"""
MULTIPOLYGON = """CASE WHEN left(hex(geom), 10) NOT IN ('0103000000', '0000000003') THEN geom
    WHEN octet_length(geom) = 9 THEN unhex('010600000000000000') ELSE unhex('010600000001000000') || geom END"""
ADDRESS = "trim(concat(dnvoiri, ' ', dindic, ' ', dvoilib), ' ')"
TYPE_LABEL = "MAP {'1': 'Maison', '2': 'Appartement'}[dteloc]"
SEARCH_TEXT = "ltrim(section, '0') || ' ' || ltrim(parcelle, '0') || ' ' || commune"


def _parse_date(
    column: str, pattern: str, year_group: int, month_group: int, day_group: int
) -> str:
    def extract_int(group: int) -> str:
        return f"try_cast(regexp_extract({column}, '^ *{pattern} *$', {group}) AS INT)"

    return f"try(make_date(nullif({extract_int(year_group)}, 0), greatest({extract_int(month_group)}, 1), greatest({extract_int(day_group)}, 1)))"


def owner_date(column: str) -> str:
    """Return SQL that parses a ``DD/MM/YYYY`` string as a date."""
    return _parse_date(column, r"(\d\d?)/(\d\d?)/(\d{4})", 3, 2, 1)


def register_date(column: str) -> str:
    """Return SQL that parses a ``YYYY-MM-DD`` string as a date."""
    return _parse_date(column, r"(\d{4})-(\d\d?)-(\d\d?)", 1, 2, 3)


def normalised(column: str) -> str:
    """Return SQL that trims and upper-cases a name, expanding the sharp s to ``SS`` because DuckDB's ``upper`` doesn't."""
    return f"upper(replace(trim({column}, ' '), 'ß', 'SS'))"


def years_between(start: str, end: str) -> str:
    """Return SQL for the number of full years between ``start`` and ``end``."""
    return f"date_part('year', age({end}, {start}))::INT"


def count_where(condition: str) -> str:
    """Return SQL that counts the rows matching ``condition`` as a BIGINT."""
    return f"count(*) FILTER (WHERE {condition})"


def total(expr: str) -> str:
    """Return SQL that sums ``expr`` as a BIGINT, defaulting to 0 when there are no values."""
    return f"coalesce(sum({expr}), 0)::BIGINT"


def connected_components_sql(links: str) -> str:
    """Return SQL that labels each ``node`` in ``links(node, shared)`` with ``first``, the lowest node in its component."""
    return f"""(WITH RECURSIVE
        step AS (SELECT DISTINCT a.node, b.node AS beside FROM {links} a JOIN {links} b USING (shared)),
        reach AS (SELECT node, node AS origin FROM {links}
                  UNION SELECT beside, origin FROM reach JOIN step USING (node) WHERE origin < beside)
        SELECT node, min(origin) AS first FROM reach GROUP BY node)"""


_PERSON_COLUMNS = f"""{normalised("dnomlp")} AS surname, {normalised("dprnlp")} AS given_names,
    {owner_date("jdatnss")} AS birth_date"""
_NAME_COLUMNS = (
    f"{normalised('nom')} AS nom_norm, {normalised('prenom')} AS prenom_norm"
)
_RECORD_COLUMNS = f"{_NAME_COLUMNS}, {register_date('date_naissance')} AS birth_date, {register_date('date_deces')} AS death_date"

# In dependency order: each CTE may reference the ones before it.
_COMMON_CTES = {
    "holder": f"""
        SELECT *, {_PERSON_COLUMNS}, {years_between("birth_date", AS_OF_DATE)} AS age FROM proprietaire""",
    "earlier_holder": f"""
        SELECT compte AS id_dnupro, {normalised("patronyme")} AS surname, {normalised("prenoms")} AS given_names,
               naissance AS birth_date
        FROM proprietaire_prec""",
    "death": f"SELECT *, {_RECORD_COLUMNS} FROM personnes_deces",
    "notice": f"SELECT DISTINCT *, {_RECORD_COLUMNS}, (emis_le AT TIME ZONE 'UTC')::DATE AS issued FROM deces_avis",
    "transfer": f"""
        SELECT DISTINCT *, {owner_date("jdatat")} AS date_acte FROM mutation_local""",
    "checked_pair": f"""
        SELECT *, {_PERSON_COLUMNS}, {_NAME_COLUMNS}, birth_date = {register_date("date_naissance")} AS same_birth
        FROM verifications""",
    "account": "SELECT id_dnupro, count(*) AS n_rows FROM proprietaire WHERE id_dnupro IS NOT NULL GROUP BY ALL",
    "sole": "SELECT holder.* FROM holder JOIN account USING (id_dnupro) WHERE n_rows = 1",
    "same_day": "SELECT * FROM sole JOIN death USING (birth_date)",
    "pair": f"SELECT * FROM same_day WHERE {NAMES_MATCH}",
    "holder_pair": f"SELECT * FROM holder JOIN death USING (birth_date) WHERE {NAMES_MATCH}",
    "summary": f"""
        SELECT id_dnupro, surname, given_names, birth_date, age, ccodem, count(*) AS n_matches,
               min(death_date) AS first_death, max(death_date) AS last_death, {DEATH_AGGREGATES}
        FROM pair GROUP BY ALL""",
    "deceased": f"SELECT * FROM summary WHERE age {PLAUSIBLE_AGE_RANGE}",
    "town": "SELECT id_com, texte AS commune FROM commune",
    "mapped_parcel": "SELECT * FROM parcelle JOIN town USING (id_com)",
    "mapped_link": "SELECT * FROM (SELECT * EXCLUDE (id_com) FROM nb_10_parcelle) JOIN mapped_parcel USING (id_par)",
    "parcel_lead": "SELECT * FROM mapped_link JOIN deceased USING (id_dnupro)",
    "dwelling_lead": f"""
        SELECT * FROM bati_0010_local JOIN deceased USING (id_dnupro) JOIN town USING (id_com)
        JOIN (SELECT id_par, geom FROM parcelle) USING (id_par) WHERE {TYPE_LABEL} IS NOT NULL""",
    "lot_lead": "SELECT * FROM lot_local JOIN dwelling_lead USING (id_local)",
    "condominium_lot": f"""
        SELECT id_par, klot, id_local,
               try_cast(regexp_extract(dnumql, '^ *([0-9]{{1,9}}) *$', 1) AS INT)
               / nullif(try_cast(regexp_extract(ddenql, '^ *([0-9]{{1,9}}) *$', 1) AS INT), 0) AS share
        FROM lot_local JOIN bati_0010_local USING (id_local) WHERE klot IS NOT NULL AND id_par IS NOT NULL""",
}


def query(select: str) -> str:
    """Build a complete statement by prepending the common CTEs that ``select`` depends on."""
    ctes: list[str] = []
    for name, definition in reversed(_COMMON_CTES.items()):
        if re.search(rf"\b{name}\b", " ".join([select, *ctes])):
            ctes.insert(0, f"{name} AS ({definition})")
    return f"WITH {', '.join(ctes)} SELECT * FROM ({select})" if ctes else select
