"""DuckDB SQL equivalents of the publishing jobs' outputs."""

from escheat.plans.leads_sql import PLAUSIBLE_AGE_RANGE, count_where, query
from escheat.plans.reports_sql import DECEASED_OWNER_PREMISES, parcel_rows
from escheat.plans.updates_sql import SUMMARY_WITH_NOTICES

RUN_BOTH_REPORTS = query(f"""
    SELECT report, id_com, count(*) AS n_rows, count(DISTINCT property) AS n_properties,
           {count_where("deces_recent")} AS n_recent, {count_where("deces_ancien")} AS n_ancien,
           {count_where("date_deces IS NULL")} AS n_undated
    FROM (SELECT 'parcels' AS report, id_par AS property, * FROM parcel_lead
          UNION ALL BY NAME SELECT 'premises' AS report, id_local AS property, * FROM lot_lead)
    GROUP BY ALL""")

PUBLISH_PARCEL_LAYER = query(parcel_rows("parcel_lead"))

PUBLISH_PREMISES_LAYER = f"""
    SELECT *, rank() OVER (ORDER BY date_deces NULLS LAST) AS priorite FROM ({DECEASED_OWNER_PREMISES})"""

REFRESH_PARCEL_LAYER = query(f"""
    WITH earlier AS ({parcel_rows("parcel_lead")}),
         later AS ({parcel_rows(f"mapped_link JOIN {SUMMARY_WITH_NOTICES} USING (id_dnupro)")} WHERE age {PLAUSIBLE_AGE_RANGE})
    SELECT id_com, {count_where("part = 1")} AS rows_before, {count_where("part = 2")} AS rows_after,
           {count_where("part = 3")} AS rows_changed, rows_changed > 0 AS rewritten
    FROM (SELECT id_com, 1 AS part FROM earlier UNION ALL SELECT id_com, 2 FROM later
          UNION ALL SELECT id_com, 3 FROM (FROM later EXCEPT ALL FROM earlier))
    GROUP BY id_com""")
