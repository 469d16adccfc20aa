"""DuckDB SQL equivalents of the account clustering jobs, computed by transitive closure."""

from escheat.plans.leads_sql import connected_components_sql, query

IDENTITY_CLUSTERS = query(
    f"""
    WITH link AS (SELECT id_dnupro AS node, to_json([nom, prenom, date_naissance, date_deces]) AS shared FROM pair)
    SELECT DISTINCT node AS id_dnupro, first AS cluster_id, count(DISTINCT node) OVER cluster AS n_accounts,
           count(DISTINCT shared) OVER cluster AS n_records
    FROM link JOIN {connected_components_sql("link")} USING (node) WINDOW cluster AS (PARTITION BY first)"""
)

CO_OWNERSHIP_NETWORKS = query(
    f"""
    WITH link AS (
        SELECT id_dnupro AS node, is_dead,
               if(surname != '' AND given_names != '', birth_date || to_json([surname, given_names]), NULL) AS shared
        FROM holder
        NATURAL LEFT JOIN (SELECT DISTINCT surname, given_names, birth_date, true AS is_dead FROM holder_pair)
        WHERE id_dnupro IS NOT NULL)
    SELECT DISTINCT node AS id_dnupro, first AS network_id, count(DISTINCT node) OVER network AS n_accounts,
           count(DISTINCT shared) OVER network AS n_persons,
           count(DISTINCT if(is_dead, shared, NULL)) OVER network AS n_deceased
    FROM link JOIN {connected_components_sql("link")} USING (node) WINDOW network AS (PARTITION BY first)"""
)
