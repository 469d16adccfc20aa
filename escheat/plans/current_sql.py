"""DuckDB SQL reference implementations of the jobs in ``current``."""

from escheat.plans.leads_sql import (
    AS_OF_DATE,
    PLAUSIBLE_AGE_RANGE,
    TYPE_LABEL,
    query,
    register_date,
)
from escheat.plans.reports_sql import dwelling_rows
from escheat.plans.updates_sql import (
    MERGE_PREMISES_TRANSFERS,
    PREMISES_OWNERSHIP_HISTORY,
    SUMMARY_WITH_NOTICES,
)

_CURRENT_LEADS = f"""
    lot_local JOIN (SELECT * EXCLUDE (id_dnupro) FROM bati_0010_local) USING (id_local)
    JOIN ({MERGE_PREMISES_TRANSFERS}) USING (id_local) JOIN {SUMMARY_WITH_NOTICES} USING (id_dnupro)
    JOIN town USING (id_com) JOIN (SELECT id_par, geom FROM parcelle) USING (id_par)
    WHERE age {PLAUSIBLE_AGE_RANGE} AND {TYPE_LABEL} IS NOT NULL
      AND (id_mutation IS NULL OR date_acte <= coalesce({register_date("date_deces")}, last_death, 'infinity'))"""

CURRENT_DECEASED_OWNER_PREMISES = query(
    dwelling_rows("id_local, klot, dnulot AS num_lot", _CURRENT_LEADS)
)

PREMISES_HELD_AT_DEATH = query(
    f"""
    SELECT id_dnupro, id_local, last_death AS death_date, valid_to AS left_estate,
           (coalesce(valid_to, {AS_OF_DATE}) - last_death)::INT AS days_in_estate
    FROM ({PREMISES_OWNERSHIP_HISTORY}) JOIN {SUMMARY_WITH_NOTICES} USING (id_dnupro)
    WHERE age {PLAUSIBLE_AGE_RANGE} AND last_death <= {AS_OF_DATE}
      AND last_death >= coalesce(valid_from, '-infinity') AND last_death < coalesce(valid_to, 'infinity')"""
)
