"""DuckDB SQL equivalents of the reports."""

from escheat.plans.leads_sql import (
    ADDRESS,
    MULTIPOLYGON,
    PLAUSIBLE_AGE_RANGE,
    SEARCH_TEXT,
    TYPE_LABEL,
    query,
)


def parcel_rows(leads_table: str) -> str:
    """Build a query that selects the parcel report columns from ``leads_table``."""
    return f"""
    SELECT age, id_com, ltrim(parcelle, '0') AS parcelle, ltrim(section, '0') AS section, id_par,
           id_com || pre || section AS id_sec, commune, {SEARCH_TEXT} AS recherche, dcntpa AS contenance,
           {MULTIPOLYGON} AS geom, date_deces, deces_recent, deces_ancien, if(gparbat = '1', '1', NULL) AS gparbat
    FROM {leads_table}"""


def dwelling_rows(id_columns: str, leads_table: str) -> str:
    """Build a query that selects ``id_columns`` and the remaining premises report columns from ``leads_table``."""
    return f"""
    SELECT {id_columns}, id_com, commune, ccodep AS dep, {ADDRESS} AS adresse, {TYPE_LABEL} AS type_local,
           cconlc AS nature_local, age AS age_proprietaire, date_deces, deces_recent, deces_ancien,
           deces_tres_ancien, {MULTIPOLYGON} AS geom
    FROM {leads_table}"""


DECEASED_OWNER_PARCELS = query(parcel_rows("parcel_lead"))

DECEASED_OWNER_PREMISES = (
    query(dwelling_rows("id_local, klot, dnulot AS num_lot", "lot_lead"))
    + " ORDER BY date_deces NULLS LAST"
)

DECEASED_OWNER_DWELLINGS_WITHOUT_LOT = query(
    dwelling_rows("id_local", "dwelling_lead ANTI JOIN lot_local USING (id_local)")
)

SOLE_OWNERS_WITH_AGE = query(f"""
    SELECT id_dnupro, dnomlp, dprnlp, jdatnss, ccodem, birth_date, age, (age {PLAUSIBLE_AGE_RANGE}) IS TRUE AS age_plausible
    FROM sole""")

OWNER_DEATH_MATCHES = query(
    "SELECT id_dnupro, dnomlp, dprnlp, birth_date, nom, prenom, date_deces FROM pair"
)

OWNER_DEATH_SUMMARY = query(
    "SELECT id_dnupro, n_matches, date_deces, deces_recent, deces_ancien, deces_tres_ancien FROM summary"
)

DWELLING_LOTS = f"SELECT * FROM lot_local JOIN bati_0010_local USING (id_local) WHERE {TYPE_LABEL} IS NOT NULL"

PARCEL_SEARCH_DIRECTORY = query(f"""
    SELECT id_par, id_dnupro, id_com || pre || section AS id_sec, {SEARCH_TEXT} AS recherche,
           concat_ws(' ', nullif(trim(dnvoiri, ' '), ''), nullif(trim(dindic, ' '), ''),
                     nullif(trim(cconvo, ' '), ''), nullif(trim(dvoilib, ' '), '')) AS adresse,
           dcntpa AS contenance, if(gparbat = '1', '1', NULL) AS gparbat
    FROM mapped_link""")
