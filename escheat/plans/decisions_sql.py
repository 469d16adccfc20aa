"""DuckDB SQL reference implementations of the linkage cascade and the clerk review corrections."""

from escheat.plans import missed_matches_sql as missed
from escheat.plans.leads_sql import (
    DEATH_AGGREGATES,
    PLAUSIBLE_AGE_RANGE,
    TYPE_LABEL,
    query,
    register_date,
)

_RECORD_COLUMNS = "nom, prenom, date_naissance, date_deces"
_RULES = {
    "standard": "FROM pair",
    "accents": missed.ACCENT_FOLDED_PAIRS,
    "particles": missed.PARTICLE_AND_INITIAL_PAIRS,
    "misspelt": missed.MISSPELT_SURNAME_PAIRS,
    "partial_birth": missed.PARTIAL_BIRTH_DATE_MATCHES,
    "near_birth": missed.NEAR_BIRTH_DATE_MATCHES,
}
_CANDIDATE_PAIRS = " UNION ".join(
    f"SELECT id_dnupro, {_RECORD_COLUMNS}, '{rule}' AS rule, {priority} AS trust FROM ({pairs_sql})"
    for priority, (rule, pairs_sql) in enumerate(_RULES.items())
)
ACCEPTED_PAIRS = f"SELECT * FROM ({_CANDIDATE_PAIRS}) QUALIFY trust = min(trust) OVER (PARTITION BY id_dnupro)"
VERDICTS = f"""
    SELECT id_dnupro, [{_RECORD_COLUMNS}] AS texts, nullif(sign(avg(meme_personne::INT) - 0.5), 0) > 0 AS verdict
    FROM verifications
    WHERE [{_RECORD_COLUMNS}]::JSON IN (SELECT [{_RECORD_COLUMNS}]::JSON FROM personnes_deces)
      AND [id_dnupro, dnomlp, dprnlp, jdatnss]::JSON IN (SELECT [id_dnupro, dnomlp, dprnlp, jdatnss]::JSON FROM sole)
    GROUP BY ALL"""

RUN_LINKAGE_CASCADE = query(f"""
    SELECT id_dnupro, rule, count(*) AS n_records, {DEATH_AGGREGATES},
           (SELECT count(DISTINCT id_par) FROM nb_10_parcelle n WHERE n.id_dnupro = a.id_dnupro) AS n_parcels,
           (SELECT count(*) FROM bati_0010_local b WHERE b.id_dnupro = a.id_dnupro) AS n_premises
    FROM (SELECT *, {register_date("date_deces")} AS death_date FROM ({ACCEPTED_PAIRS})) a
    GROUP BY id_dnupro, rule""")

APPLY_CLERK_REVIEWS = query(f"""
    WITH weighed AS (
        SELECT id_dnupro, linked IS TRUE AS linked, verdict, coalesce(verdict, linked, false) AS stands,
               if(stands, texts[4], NULL) AS date_deces, {register_date("date_deces")} AS death_date
        FROM (SELECT DISTINCT id_dnupro, [{_RECORD_COLUMNS}] AS texts, true AS linked FROM pair)
        FULL JOIN ({VERDICTS}) USING (id_dnupro, texts)
    ), outcome AS (
        SELECT id_dnupro, bool_or(stands AND age {PLAUSIBLE_AGE_RANGE}) IS TRUE AS shown,
               CASE WHEN NOT bool_or(stands) THEN 'withdrawn' WHEN NOT bool_or(linked) THEN 'added'
                    WHEN bool_or(verdict) THEN 'confirmed' ELSE 'unconfirmed' END AS status, {DEATH_AGGREGATES}
        FROM weighed JOIN sole USING (id_dnupro) GROUP BY id_dnupro HAVING bool_or(linked OR stands)
    )
    SELECT * EXCLUDE (shown),
           (SELECT count(*) FROM mapped_link m WHERE m.id_dnupro = a.id_dnupro AND shown) AS parcel_rows,
           (SELECT count(*) FROM lot_local JOIN bati_0010_local b USING (id_local) JOIN town USING (id_com)
            SEMI JOIN parcelle USING (id_par)
            WHERE b.id_dnupro = a.id_dnupro AND shown AND {TYPE_LABEL} IS NOT NULL) AS premises_rows
    FROM outcome a""")
