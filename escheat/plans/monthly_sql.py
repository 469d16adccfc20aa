"""DuckDB SQL equivalent of the monthly pipeline."""

from escheat.plans.decisions_sql import ACCEPTED_PAIRS, VERDICTS
from escheat.plans.leads_sql import (
    DEATH_AGGREGATES,
    MULTIPOLYGON,
    PLAUSIBLE_AGE_RANGE,
    TYPE_LABEL,
    query,
    register_date,
)
from escheat.plans.loading_sql import LOAD_DEATH_FILES
from escheat.plans.updates_sql import MERGE_PREMISES_TRANSFERS

_RECORD_COLUMNS = "nom, prenom, date_naissance, date_deces"
_OUTPUT_COLUMNS = f"id_com, id_dnupro, basis, date_deces, deces_recent, deces_ancien, {MULTIPOLYGON} AS geom"

_ALL_DEATHS = f"""
    SELECT {_RECORD_COLUMNS} FROM personnes_deces UNION SELECT {_RECORD_COLUMNS} FROM deces_avis
    UNION SELECT {_RECORD_COLUMNS} FROM ({LOAD_DEATH_FILES}) WHERE status = 'loaded'"""

_REPORT_ROWS = query(
    f"""
    WITH standing AS (
        SELECT id_dnupro, rule, verdict, texts[4] AS date_deces, {register_date("date_deces")} AS death_date
        FROM (SELECT id_dnupro, [{_RECORD_COLUMNS}] AS texts, rule FROM ({ACCEPTED_PAIRS}))
        FULL JOIN ({VERDICTS}) USING (id_dnupro, texts)
        WHERE coalesce(verdict, rule IS NOT NULL)
    ), estate AS (
        SELECT id_dnupro, if(bool_or(verdict), 'clerk', min(rule)) AS basis, max(death_date) AS last_death,
               {DEATH_AGGREGATES}
        FROM standing JOIN sole USING (id_dnupro) WHERE age {PLAUSIBLE_AGE_RANGE} GROUP BY id_dnupro
    )
    SELECT 'parcels' AS report, id_par AS id_bien, {_OUTPUT_COLUMNS} FROM mapped_link JOIN estate USING (id_dnupro)
    UNION ALL
    SELECT 'premises', id_local, {_OUTPUT_COLUMNS}
    FROM lot_local JOIN (SELECT * EXCLUDE (id_dnupro) FROM bati_0010_local) USING (id_local)
    JOIN ({MERGE_PREMISES_TRANSFERS}) USING (id_local) JOIN estate USING (id_dnupro)
    JOIN town USING (id_com) JOIN (SELECT id_par, geom FROM parcelle) USING (id_par)
    WHERE {TYPE_LABEL} IS NOT NULL
      AND (id_mutation IS NULL OR date_acte <= coalesce({register_date("date_deces")}, last_death, 'infinity'))"""
)

RUN_MONTHLY_CYCLE = f"WITH all_deaths AS ({_ALL_DEATHS}) FROM ({_REPORT_ROWS.replace('personnes_deces', 'all_deaths')})"
