"""DuckDB SQL reference implementations of the case lists."""

from escheat.plans.leads_sql import VERY_OLD_CUTOFF, count_where, query, total

_PROPERTIES = """(
    SELECT 'parcel' AS kind, id_par AS id_bien, id_dnupro, id_com, commune FROM parcel_lead
    UNION SELECT 'premises', id_local, id_dnupro, id_com, commune FROM lot_lead)"""

OWNERLESS_PROPERTY_CANDIDATES = query(
    f"""
    SELECT kind, id_bien, id_dnupro, id_com, commune, max(date_deces) AS date_deces, min(death_date) AS first_death,
           bool_or(death_date >= {VERY_OLD_CUTOFF}) AS contested, (trim(ccodem, ' ') IN ('S', 'V')) IS TRUE AS estate_known
    FROM {_PROPERTIES} JOIN pair USING (id_dnupro) GROUP BY ALL HAVING bool_or(death_date < {VERY_OLD_CUTOFF})"""
)

COMMUNE_WORKLISTS = query(f"""
    SELECT id_com, (row_number() OVER (PARTITION BY id_com ORDER BY death_date, id_dnupro))::INT AS priorite,
           commune, id_dnupro, death_date, {count_where("kind = 'parcel'")} AS n_parcels,
           {count_where("kind = 'premises'")} AS n_premises
    FROM {_PROPERTIES} JOIN summary USING (id_dnupro)
    JOIN (SELECT DISTINCT date_deces, death_date FROM death WHERE death_date IS NOT NULL) USING (date_deces)
    GROUP BY id_com, commune, id_dnupro, death_date QUALIFY priorite <= 10""")

ESTATE_PORTFOLIOS = query(f"""
    WITH estate AS (SELECT *, min(id_dnupro) OVER (PARTITION BY surname, given_names, birth_date) AS id FROM deceased),
         land AS (SELECT * FROM estate JOIN nb_10_parcelle USING (id_dnupro)),
         built AS (SELECT * FROM estate JOIN bati_0010_local USING (id_dnupro)),
         plot AS (SELECT id, id_par, max(dcntpa) AS area FROM land WHERE id_par IS NOT NULL GROUP BY ALL),
         place AS (SELECT id, id_com FROM land UNION SELECT id, id_com FROM built)
    SELECT surname, given_names, birth_date, count(*) AS n_accounts, max(date_deces) AS date_deces,
           (SELECT count(*) FROM plot WHERE plot.id = estate.id) AS n_parcels,
           (SELECT {total("area")} FROM plot WHERE plot.id = estate.id) AS area_m2,
           (SELECT count(*) FROM built WHERE built.id = estate.id) AS n_premises,
           (SELECT {total("dvltrt")} FROM built WHERE built.id = estate.id) AS rental_value,
           (SELECT count(id_com) FROM place WHERE place.id = estate.id) AS n_communes
    FROM estate GROUP BY id, surname, given_names, birth_date""")

SURVIVING_CO_HOLDERS = query("""
    WITH named AS (SELECT * FROM holder WHERE surname != '' AND given_names != '' AND birth_date IS NOT NULL),
         living AS (SELECT * FROM named ANTI JOIN holder_pair USING (surname, given_names, birth_date))
    SELECT summary.id_dnupro, living.surname, living.given_names, living.birth_date,
           count(DISTINCT living.id_dnupro) AS n_shared, min(living.id_dnupro) AS first_shared
    FROM summary JOIN named USING (surname, given_names, birth_date) JOIN living ON living.id_dnupro = named.id_dnupro
    GROUP BY ALL""")

CONDOMINIUM_DECEASED_SHARES = query(f"""
    WITH reported AS (SELECT c.id_par, c.klot, id_dnupro FROM condominium_lot c JOIN lot_lead USING (id_local)),
         lot AS (SELECT id_par, klot, coalesce(max(share), 0) AS share, count(id_dnupro) > 0 AS is_dead
                 FROM condominium_lot LEFT JOIN reported USING (id_par, klot) GROUP BY ALL)
    SELECT id_par, count(*) AS n_lots, {count_where("is_dead")} AS n_deceased_lots, n_accounts,
           sum(share) FILTER (WHERE is_dead) AS deceased_share
    FROM lot JOIN (SELECT id_par, count(DISTINCT id_dnupro) AS n_accounts FROM reported GROUP BY ALL) USING (id_par)
    GROUP BY ALL""")
