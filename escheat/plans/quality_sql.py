"""DuckDB SQL equivalents of the data quality checks."""

from escheat.plans.leads_sql import AS_OF_DATE, count_where, owner_date, query, total
from escheat.plans.quality import CODES

BROKEN_REFERENCES = " UNION ALL ".join(
    f"""
    SELECT '{child.name}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
           {count_where("used IS NULL")} AS n_null, count(dangling) AS n_dangling,
           count(DISTINCT dangling) AS n_dangling_keys
    FROM (SELECT u.{column} AS used,
                 if(EXISTS (FROM {parent.name} t WHERE t.{column} = u.{column}), NULL, u.{column}) AS dangling
          FROM {child.name} u)"""
    for column, (parent, children) in CODES.items()
    for child in children
)

DATE_QUALITY_PROFILE = query(f"""
    SELECT column_name,
           CASE WHEN coalesce(trim(stored, ' '), '') = '' THEN 'missing' WHEN stored = '0--' THEN 'sentinel'
                WHEN as_read IS NULL THEN 'unreadable' WHEN as_read > {AS_OF_DATE} THEN 'future'
                WHEN list_has_any(regexp_extract_all(stored, '[0-9]+'), ['0', '00']) THEN 'partial'
                ELSE 'complete' END AS quality,
           count(*) AS n_rows, count(DISTINCT stored) AS n_texts, min(as_read) AS first_date, max(as_read) AS last_date
    FROM (SELECT 'jdatnss' AS column_name, jdatnss AS stored, birth_date AS as_read FROM holder
          UNION ALL SELECT 'date_naissance', date_naissance, birth_date FROM death
          UNION ALL SELECT 'date_deces', date_deces, death_date FROM death
          UNION ALL SELECT 'jdatat', jdatat, {owner_date("jdatat")} FROM bati_0010_local)
    GROUP BY ALL""")

REGISTER_DUPLICATES = query("""
    SELECT nom_norm, prenom_norm, birth_date, count(*) AS n_rows,
           count(DISTINCT (nom, prenom, date_naissance, date_deces)) AS n_variants,
           count(DISTINCT death_date) AS n_death_dates, min(death_date) AS first_death, max(death_date) AS last_death
    FROM death WHERE nom_norm != '' AND prenom_norm != '' AND birth_date IS NOT NULL
    GROUP BY ALL HAVING count(*) > 1""")

BIRTH_DATE_HEAPS = query(f"""
    WITH days AS (
        SELECT birth_date, {count_where("is_owner")} AS n_owners, {count_where("NOT is_owner")} AS n_deaths
        FROM (SELECT birth_date, true AS is_owner FROM sole UNION ALL SELECT birth_date, false FROM death)
        WHERE birth_date IS NOT NULL GROUP BY ALL)
    SELECT a.*, a.n_owners * a.n_deaths AS n_pairs, {total("b.n_deaths")} - a.n_deaths AS n_nearby,
           a.n_deaths >= 10 AND 6 * a.n_deaths > n_nearby AS is_heap
    FROM days a JOIN days b ON b.birth_date BETWEEN a.birth_date - 15 AND a.birth_date + 15
    GROUP BY a.birth_date, a.n_owners, a.n_deaths""")

LOT_SHARE_BALANCE = query(
    f"""
    SELECT id_par, count(*) AS n_lots, {count_where("share IS NULL")} AS n_without_share,
           coalesce(sum(share), 0) AS share_total, n_without_share = 0 AND abs(share_total - 1) <= 1e-6 AS balanced
    FROM (SELECT id_par, klot, max(share) AS share FROM condominium_lot GROUP BY ALL) GROUP BY id_par"""
)
