"""DuckDB SQL equivalents of the individual report transformations."""

from escheat.plans.leads_sql import (
    ADDRESS,
    MULTIPOLYGON,
    PLAUSIBLE_AGE_RANGE,
    RECENT_CUTOFF,
    SEARCH_TEXT,
    TYPE_LABEL,
    VERY_OLD_CUTOFF,
    query,
)
from escheat.plans.reports_sql import dwelling_rows

_OWNER_COLUMNS = "id_dnupro, dnomlp, dprnlp, jdatnss, ccodem"

NORMALIZE_NAME = query("SELECT nom, prenom, nom_norm, prenom_norm FROM death")
CONTAINS_PATTERN = query(r"""
    SELECT id_dnupro, dnomlp, regexp_replace('%' || surname || '%', '(\\[%_\\])|\\', '\1', 'g') AS pattern
    FROM holder""")
NAME_CONTAINS = query(
    r"SELECT id_verif, dnomlp, nom, nom_norm LIKE '%' || surname || '%' ESCAPE '\' AS contained FROM checked_pair"
)
SAME_BIRTH_DATE = query(
    "SELECT id_verif, jdatnss, date_naissance, same_birth FROM checked_pair"
)
PARSE_OWNER_DATE = query("SELECT id_dnupro, jdatnss, birth_date FROM holder")
PARSE_REGISTER_DATE = query(
    "SELECT date_naissance, date_deces, birth_date, death_date FROM death"
)
AS_TEXT = "SELECT compte, naissance::VARCHAR AS naissance, millesime::VARCHAR AS millesime FROM proprietaire_prec"
AGE_YEARS = query("SELECT id_dnupro, jdatnss, birth_date, age FROM holder")
YEARS_BEFORE = query(
    f"SELECT date_deces, {VERY_OLD_CUTOFF}::DATE AS cutoff, (cutoff - death_date)::INT AS days_before_cutoff FROM death"
)
DEATH_RECENCY = query(
    f"SELECT date_deces, death_date > {RECENT_CUTOFF} AS is_within, death_date < {RECENT_CUTOFF} AS is_beyond FROM death"
)
DROP_UNKNOWN_BIRTHS = (
    "SELECT * FROM personnes_deces WHERE (date_naissance = '0--') IS NOT TRUE"
)
SINGLE_HOLDER_ACCOUNTS = query("SELECT id_dnupro FROM account WHERE n_rows = 1")
SOLE_OWNERS = query(f"SELECT {_OWNER_COLUMNS} FROM sole")
KEEP_PLAUSIBLE_AGES = query(
    f"SELECT id_dnupro, jdatnss, age FROM sole WHERE age {PLAUSIBLE_AGE_RANGE}"
)
LATEST_DEATH_DATE = query("SELECT id_dnupro, date_deces FROM summary")
FLAG_RECENT_DEATH = query("SELECT id_dnupro, deces_recent FROM summary")
FLAG_OLD_DEATH = query("SELECT id_dnupro, deces_ancien FROM summary")
FLAG_VERY_OLD_DEATH = query("SELECT id_dnupro, deces_tres_ancien FROM summary")
KEEP_DWELLINGS = f"SELECT * FROM bati_0010_local WHERE {TYPE_LABEL} IS NOT NULL"
LOTS_WITH_PREMISES = "SELECT * FROM lot_local JOIN bati_0010_local USING (id_local)"
PREMISES_WITH_OWNER = query(
    f"SELECT id_local, {_OWNER_COLUMNS} FROM ({KEEP_DWELLINGS}) JOIN sole USING (id_dnupro)"
)
PARCELS_WITH_OWNER = query(f"""
    SELECT id_par, p.id_com, dcntpa, {_OWNER_COLUMNS}
    FROM nb_10_parcelle JOIN sole USING (id_dnupro) JOIN parcelle p USING (id_par)""")
KEEP_DECEASED = query("""
    SELECT id_dnupro, id_local, dteloc, n_matches, date_deces, deces_recent, deces_ancien, deces_tres_ancien
    FROM bati_0010_local JOIN summary USING (id_dnupro)""")
ATTACH_GEOMETRY = (
    "SELECT id_par, id_local, geom FROM bati_0010_local JOIN parcelle USING (id_par)"
)
ATTACH_COMMUNE = query(
    "SELECT id_com, id_par, parcelle, section, pre, commune FROM mapped_parcel"
)
STRIP_LEADING_ZEROS = """
    SELECT id_par, regexp_replace(section, '^0+', '') AS section, regexp_replace(p.parcelle, '^0+', '') AS parcelle
    FROM parcelle p"""
SECTION_ID = "SELECT id_par, id_com || pre || section AS id_sec FROM parcelle"
SEARCH_LABEL = query(f"SELECT id_par, {SEARCH_TEXT} AS recherche FROM mapped_parcel")
STREET_ADDRESS = f"SELECT id_local, {ADDRESS} AS adresse FROM bati_0010_local"
DWELLING_LABEL = (
    f"SELECT id_local, dteloc, {TYPE_LABEL} AS type_local FROM bati_0010_local"
)
BUILT_FLAG = (
    "SELECT id_par, gparbat, if(gparbat = '1', '1', NULL) AS built FROM nb_10_parcelle"
)
FLAG_OR_FALSE = query(
    f"SELECT date_deces, (death_date > {RECENT_CUTOFF}) IS TRUE AS deces_recent FROM death"
)
TO_MULTIPOLYGON = f"SELECT id_par, {MULTIPOLYGON} AS geom FROM parcelle"
REQUIRE_MULTIPOLYGON = f"{TO_MULTIPOLYGON} SEMI JOIN nb_10_parcelle USING (id_par)"
PROJECT_REPORT = query(
    dwelling_rows("id_local", "dwelling_lead SEMI JOIN lot_local USING (id_local)")
)
OLDEST_DEATH_FIRST = (
    query(
        """
    SELECT date_deces, id_local, klot
    FROM lot_local JOIN bati_0010_local USING (id_local) JOIN summary USING (id_dnupro)"""
    )
    + " ORDER BY date_deces NULLS LAST"
)
