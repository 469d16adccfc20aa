"""DuckDB SQL equivalents of the incremental updates, computing each table's final state without batching."""

from escheat.plans.leads_sql import (
    DEATH_AGGREGATES,
    NAMES_MATCH,
    count_where,
    owner_date,
    query,
)

_ENTRIES = f"""(
    SELECT id_local, id_dnupro, {owner_date("jdatat")} AS date_acte, NULL::BIGINT AS id_mutation, '' AS nature
    FROM bati_0010_local
    UNION ALL SELECT id_local, id_dnupro, date_acte, id_mutation, nature FROM transfer WHERE date_acte IS NOT NULL)"""

SUMMARY_WITH_NOTICES = f"""(
    SELECT id_dnupro, age, max(death_date) AS last_death, {DEATH_AGGREGATES}
    FROM sole JOIN (FROM death UNION ALL BY NAME FROM notice) USING (birth_date) WHERE {NAMES_MATCH} GROUP BY ALL)"""

MERGE_DEATH_NOTICES = query(
    """
    SELECT *, NULL::VARCHAR AS mois_ajout FROM personnes_deces
    UNION ALL
    SELECT nom, prenom, date_naissance, date_deces, strftime(min(issued), '%Y-%m')
    FROM (FROM notice UNION ALL BY NAME FROM personnes_deces) GROUP BY ALL HAVING count(issued) = count(*)"""
)

REFRESH_DEATH_SUMMARY = query(f"""
    SELECT b.* EXCLUDE (age, last_death),
           CASE WHEN a.id_dnupro IS NULL THEN 'inserted'
                WHEN (a.date_deces, a.deces_recent, a.deces_ancien, a.deces_tres_ancien)
                     IS DISTINCT FROM (b.date_deces, b.deces_recent, b.deces_ancien, b.deces_tres_ancien) THEN 'updated'
                ELSE 'unchanged' END AS change
    FROM summary a RIGHT JOIN {SUMMARY_WITH_NOTICES} b ON a.id_dnupro = b.id_dnupro""")

MERGE_PREMISES_TRANSFERS = query(
    f"""
    SELECT id_local, id_dnupro, date_acte, id_mutation FROM {_ENTRIES}
    QUALIFY nature != 'X' AND row_number() OVER (
        PARTITION BY id_local ORDER BY date_acte DESC NULLS LAST, id_mutation DESC NULLS LAST) = 1"""
)

PREMISES_OWNERSHIP_HISTORY = query(f"""
    SELECT id_local, date_acte AS valid_from,
           lead(date_acte) OVER (PARTITION BY id_local ORDER BY date_acte NULLS FIRST) AS valid_to,
           id_dnupro, id_mutation
    FROM (FROM {_ENTRIES}
          QUALIFY row_number() OVER (PARTITION BY id_local, date_acte ORDER BY id_mutation DESC NULLS LAST) = 1)
    QUALIFY nature != 'X'""")

OWNER_RELEASE_CHANGES = query(f"""
    WITH later_holder AS (SELECT id_dnupro, surname, given_names, birth_date FROM holder),
         tally AS (
            SELECT id_dnupro, {count_where("part = 1")} AS rows_before, {count_where("part = 2")} AS rows_after,
                   {count_where("part = 3")} AS n_added, {count_where("part = 4")} AS n_removed
            FROM (SELECT *, 1 AS part FROM earlier_holder UNION ALL SELECT *, 2 FROM later_holder
                  UNION ALL SELECT *, 3 FROM (FROM later_holder EXCEPT ALL FROM earlier_holder)
                  UNION ALL SELECT *, 4 FROM (FROM earlier_holder EXCEPT ALL FROM later_holder))
            WHERE id_dnupro IS NOT NULL GROUP BY id_dnupro)
    SELECT id_dnupro,
           CASE WHEN rows_before = 0 THEN 'opened' WHEN rows_after = 0 THEN 'closed' ELSE 'changed' END AS change,
           * EXCLUDE (id_dnupro)
    FROM tally WHERE n_added > 0 OR n_removed > 0""")
