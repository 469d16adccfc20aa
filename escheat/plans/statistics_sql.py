"""DuckDB SQL equivalents of the exact (non-approximate) statistics."""

from escheat.plans.leads_sql import DEATH_BAND, TYPE_LABEL, count_where, query, total

DECEASED_LAND_ROLLUP = query(f"""
    SELECT CASE grouping(dep, id_com) WHEN 0 THEN 'commune' WHEN 1 THEN 'departement' ELSE 'total' END AS level,
           dep, id_com, count(*) AS n_parcels, {total("area")} AS area_m2, {count_where("is_dead")} AS n_deceased,
           {total("if(is_dead, area, 0)")} AS deceased_m2, deceased_m2 / nullif(area_m2, 0) AS area_share
    FROM (SELECT left(id_com, 2) AS dep, id_com, max(dcntpa) AS area,
                 id_par IN (SELECT id_par FROM parcel_lead) AS is_dead
          FROM mapped_link GROUP BY id_com, id_par)
    GROUP BY ROLLUP (dep, id_com)""")

RENTAL_VALUE_AT_STAKE = query(f"""
    SELECT ccodep AS dep, {TYPE_LABEL} AS type_local, {DEATH_BAND} AS band, count(*) AS n_premises,
           {count_where("hlmsem IN ('5', '6')")} AS n_social, {total("dvltrt")} AS total_value,
           median(dvltrt)::DOUBLE AS median_value
    FROM dwelling_lead SEMI JOIN lot_local USING (id_local) GROUP BY ALL""")
