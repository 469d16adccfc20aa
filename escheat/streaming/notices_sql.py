"""DuckDB reference queries that compute the final results of the notice streams from the full feed."""

from escheat.plans.leads_sql import (
    DEATH_AGGREGATES,
    NAMES_MATCH,
    PLAUSIBLE_AGE_RANGE,
    count_where,
    query,
)

NOTIFIED_OWNERS = f"(FROM sole JOIN notice USING (birth_date) WHERE {NAMES_MATCH})"

STREAM_REGISTER_INGEST = query("""
    SELECT id_avis,
           CASE WHEN date_naissance = '0--' THEN 'unknown_birth' WHEN birth_date IS NULL THEN 'unreadable_birth'
                WHEN nom IS NULL OR prenom IS NULL THEN 'no_name' ELSE 'stored' END AS status,
           nom_norm, prenom_norm, birth_date, death_date
    FROM notice""")

STREAM_PARCEL_ALERTS = query(
    f"""
    SELECT id_avis, id_dnupro, id_par, id_com, commune, max(dcntpa) AS contenance, date_deces
    FROM {NOTIFIED_OWNERS} JOIN mapped_link USING (id_dnupro) WHERE age {PLAUSIBLE_AGE_RANGE} GROUP BY ALL"""
)

STREAM_DEATH_SUMMARY = query(f"""
    SELECT id_dnupro, count(DISTINCT id_avis) AS n_notices, min(issued) AS first_notified, {DEATH_AGGREGATES}
    FROM {NOTIFIED_OWNERS} GROUP BY ALL""")

STREAM_NOTICE_DELAYS = query(
    f"""
    SELECT date_trunc('week', issued)::DATE AS week_start, count(*) AS n_notices,
           {count_where("delay IS NULL")} AS n_undated, {count_where("delay > 365")} AS n_over_year,
           avg(delay) AS mean_delay, max(delay)::INT AS max_delay
    FROM (SELECT issued, if(death_date <= issued, issued - death_date, NULL) AS delay FROM notice) GROUP BY ALL"""
)
