"""DuckDB SQL reference implementations of the jobs in ``coverage``."""

from escheat.plans.leads_sql import (
    MULTIPOLYGON,
    PLAUSIBLE_AGE_RANGE,
    VERY_OLD_CUTOFF,
    count_where,
    query,
    total,
)

_ACCOUNT_JOINS = """
    LEFT JOIN account USING (id_dnupro) LEFT JOIN sole USING (id_dnupro) LEFT JOIN summary USING (id_dnupro)"""
_ACCOUNT_OUTCOMES = f"""
    WHEN n_rows IS NULL THEN 'no_owner' WHEN n_rows > 1 THEN 'several_rows'
    WHEN sole.birth_date IS NULL THEN 'no_birth_date' WHEN n_matches IS NULL THEN 'no_match'
    WHEN sole.age NOT {PLAUSIBLE_AGE_RANGE} THEN 'implausible_age'"""
_LOCATION_OUTCOMES = (
    "WHEN p.id_par IS NULL THEN 'no_parcel' WHEN town.id_com IS NULL THEN 'no_commune'"
)
_HOLDING_COUNTS = """
    (SELECT count(DISTINCT id_par) FROM nb_10_parcelle n WHERE n.id_dnupro = a.id_dnupro) AS n_parcels,
    (SELECT count(*) FROM bati_0010_local b WHERE b.id_dnupro = a.id_dnupro) AS n_premises"""
_JOINT_ACCOUNTS = f"""(
    SELECT id_dnupro, count(*) AS n_holders, {count_where("is_dead")} AS n_deceased, max(date_deces) AS date_deces,
           bool_and(long_dead IS TRUE) AS all_tres_ancien
    FROM (SELECT DISTINCT id_dnupro, surname, given_names, birth_date FROM holder JOIN account USING (id_dnupro)
          WHERE n_rows > 1)
    NATURAL LEFT JOIN (
        SELECT id_dnupro, surname, given_names, birth_date, true AS is_dead, max(date_deces) AS date_deces,
               bool_or(death_date < {VERY_OLD_CUTOFF}) AS long_dead
        FROM holder_pair GROUP BY ALL)
    GROUP BY id_dnupro)"""

PREMISES_REPORT_EXCLUSIONS = query(
    f"""
    SELECT l.id_local, klot, id_dnupro,
           CASE WHEN b.id_local IS NULL THEN 'no_premises' WHEN (dteloc IN ('1', '2')) IS NOT TRUE THEN 'not_dwelling'
                {_ACCOUNT_OUTCOMES} {_LOCATION_OUTCOMES} ELSE 'reported' END AS outcome
    FROM lot_local l LEFT JOIN bati_0010_local b ON b.id_local = l.id_local {_ACCOUNT_JOINS}
    LEFT JOIN parcelle p ON p.id_par = b.id_par LEFT JOIN town ON town.id_com = b.id_com"""
)

PARCEL_REPORT_FUNNEL = query(f"""
    SELECT n.id_com, CASE {_LOCATION_OUTCOMES} {_ACCOUNT_OUTCOMES} ELSE 'reported' END AS outcome,
           count(*) AS n_links, {total("dcntpa")} AS area_m2
    FROM nb_10_parcelle n {_ACCOUNT_JOINS}
    LEFT JOIN parcelle p ON p.id_par = n.id_par LEFT JOIN town ON town.id_com = p.id_com
    GROUP BY ALL""")

REPEATED_ACCOUNT_DIAGNOSIS = query(
    f"""
    SELECT *, CASE n_holders WHEN 1 THEN 'duplicate' WHEN n_rows THEN 'joint' ELSE 'joint_with_duplicates' END AS kind,
           {_HOLDING_COUNTS}
    FROM (SELECT id_dnupro, n_rows, count(DISTINCT (surname, given_names, birth_date)) AS n_holders
          FROM holder JOIN account USING (id_dnupro) WHERE n_rows > 1 GROUP BY ALL) a"""
)

UNMATCHED_CENTENARIANS = query(f"""
    FROM (SELECT id_dnupro, dnomlp, dprnlp, ccodem, birth_date, age, {_HOLDING_COUNTS}
          FROM sole a ANTI JOIN summary USING (id_dnupro))
    WHERE age BETWEEN 100 AND 199 AND (n_parcels > 0 OR n_premises > 0)""")

JOINT_ACCOUNT_DEATHS = query(f"""
    SELECT id_dnupro, n_holders, n_deceased,
           CASE WHEN n_deceased = 0 THEN 'none' WHEN n_deceased < n_holders THEN 'some' ELSE 'all' END AS status,
           date_deces
    FROM {_JOINT_ACCOUNTS}""")

JOINT_ESTATE_PARCELS = query(
    f"""
    SELECT id_dnupro, id_par, id_com, commune, max(dcntpa) AS contenance, n_holders, date_deces, all_tres_ancien,
           {MULTIPOLYGON} AS geom
    FROM {_JOINT_ACCOUNTS} JOIN mapped_link USING (id_dnupro) WHERE n_deceased = n_holders GROUP BY ALL"""
)
