"""DuckDB reference queries that compute the final results of the transfer streams from the full feeds."""

from escheat.plans.leads_sql import query, register_date
from escheat.streaming.notices_sql import NOTIFIED_OWNERS

STREAM_CLOSE_LEADS = query(
    f"""
    SELECT l.id_local, id_com, date_deces, if(id_mutation IS NULL, 'open', 'closed') AS status,
           id_mutation, nature, date_acte
    FROM (SELECT *, {register_date("date_deces")} AS died FROM lot_lead) l
    LEFT JOIN transfer t ON t.id_local = l.id_local AND date_acte > died
    QUALIFY row_number() OVER (PARTITION BY l.id_local ORDER BY date_acte, id_mutation) = 1"""
)

STREAM_TRANSFERS_AFTER_NOTICE = query(
    f"""
    SELECT id_avis, id_mutation, n.id_dnupro, b.id_local, nature, t.id_dnupro AS new_account
    FROM {NOTIFIED_OWNERS} n JOIN bati_0010_local b ON b.id_dnupro = n.id_dnupro
    JOIN transfer t ON t.id_local = b.id_local AND t.emis_le BETWEEN n.emis_le AND n.emis_le + to_hours(180 * 24)"""
)
