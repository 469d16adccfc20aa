"""DuckDB SQL equivalents of the time-series analyses, evaluated by brute force for every day or month."""

from escheat.plans.leads_sql import (
    AS_OF_DATE,
    NAMES_MATCH,
    PLAUSIBLE_AGE_RANGE,
    count_where,
    query,
    register_date,
    years_between,
)

UPCOMING_THRESHOLD_CROSSINGS = query(f"""
    WITH daily AS (
        UNPIVOT (SELECT id_dnupro, moment::DATE AS on_day,
                        bool_or(death_date > moment - INTERVAL 3 YEAR) AS deces_recent,
                        bool_or(death_date < moment - INTERVAL 10 YEAR) AS deces_ancien,
                        bool_or(death_date < moment - INTERVAL 30 YEAR) AS deces_tres_ancien
                 FROM (SELECT *, unnest(generate_series({AS_OF_DATE}, {AS_OF_DATE} + INTERVAL 1 YEAR, INTERVAL 1 DAY)) AS moment
                       FROM pair WHERE age {PLAUSIBLE_AGE_RANGE})
                 GROUP BY ALL)
        ON deces_recent, deces_ancien, deces_tres_ancien INTO NAME flag VALUE new_value)
    SELECT id_dnupro, flag, new_value, min(on_day) AS change_date
    FROM daily GROUP BY ALL HAVING change_date > {AS_OF_DATE}""")

BACKLOG_BY_MONTH_END = query(f"""
    SELECT as_of, count(DISTINCT id_dnupro) AS n_accounts,
           count(DISTINCT id_dnupro) FILTER (WHERE death_date > as_of - INTERVAL 3 YEAR) AS n_recent,
           count(DISTINCT id_dnupro) FILTER (WHERE death_date < as_of - INTERVAL 10 YEAR) AS n_ancien,
           count(DISTINCT id_dnupro) FILTER (WHERE death_date < as_of - INTERVAL 30 YEAR) AS n_tres_ancien
    FROM (SELECT last_day(unnest(range(DATE '2015-01-01', date_trunc('month', {AS_OF_DATE}), INTERVAL 1 MONTH))) AS as_of)
    LEFT JOIN pair ON death_date <= as_of AND {years_between("birth_date", "as_of")} {PLAUSIBLE_AGE_RANGE}
    GROUP BY as_of""")


def _release_lead_status(holders_table: str) -> str:
    return f"""(
        SELECT id_dnupro, CASE WHEN n_rows > 1 THEN 'several_rows' WHEN count(nom) = 0 THEN 'no_match' END AS reason,
               n_rows = 1 AND count(nom) > 0 AS is_lead, max(date_deces) FILTER (WHERE n_rows = 1) AS date_deces
        FROM (SELECT *, count(*) OVER (PARTITION BY id_dnupro) AS n_rows FROM {holders_table} WHERE id_dnupro IS NOT NULL) h
        LEFT JOIN death ON death.birth_date = h.birth_date AND {NAMES_MATCH}
        GROUP BY id_dnupro, n_rows)"""


LEAD_TURNOVER = query(f"""
    SELECT id_dnupro,
           CASE WHEN a.is_lead AND b.is_lead THEN 'persisting' WHEN b.is_lead THEN 'new' ELSE 'gone' END AS status,
           if(status = 'persisting', NULL, coalesce(a.reason, b.reason, 'absent')) AS reason,
           a.date_deces AS date_deces_before, b.date_deces AS date_deces_after
    FROM {_release_lead_status("earlier_holder")} a FULL JOIN {_release_lead_status("holder")} b USING (id_dnupro)
    WHERE a.is_lead OR b.is_lead""")

ESTATE_SETTLEMENT_CURVE = query(f"""
    SELECT *, product(1 - settle_rate) OVER (ORDER BY years_since_death) AS still_open
    FROM (SELECT {years_between("died", "DATE '2024-01-01'")} AS years_since_death, count(*) AS n_premises,
                 {count_where("settled")} AS n_settled, n_settled / n_premises AS settle_rate
          FROM (SELECT DISTINCT id_local, {register_date("date_deces")} AS died,
                       id_local IN (SELECT id_local FROM transfer WHERE year(date_acte) = 2024) AS settled
                FROM lot_lead)
          WHERE died < DATE '2024-01-01' GROUP BY years_since_death)""")
