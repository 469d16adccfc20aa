"""DuckDB SQL equivalents of the quality checks for the standard matches."""

from escheat.plans.leads_sql import (
    AS_OF_DATE,
    DEATH_BAND,
    NAMES_MATCH,
    OLD,
    RECENT_CUTOFF,
    VERY_OLD_CUTOFF,
    count_where,
    owner_date,
    query,
    years_between,
)


def _grade_name_match(owner_col: str, register_col: str) -> str:
    return f"""CASE WHEN {owner_col} = '' THEN 'blank' WHEN {owner_col} = {register_col} THEN 'equal'
        WHEN regexp_matches({register_col}, '(^|[ ,''-])' || regexp_escape({owner_col}) || '($|[ ,''-])') THEN 'word'
        WHEN contains({register_col}, {owner_col}) THEN 'inside' ELSE 'pattern' END"""


MATCH_GRADES = query(f"""
    SELECT DISTINCT id_dnupro, nom, prenom, date_deces, {_grade_name_match("surname", "nom_norm")} AS surname_grade,
           {_grade_name_match("given_names", "prenom_norm")} AS given_grade,
           list_has_all(['equal', 'word'], [surname_grade, given_grade]) AS strong
    FROM pair""")

IMPLAUSIBLE_MATCHES = query(f"""
    SELECT DISTINCT id_dnupro, death_date, birth_date, last_transfer, death_date < birth_date AS before_birth,
           death_date > {AS_OF_DATE} AS in_future, {years_between("birth_date", "death_date")} >= 120 AS too_old,
           (last_transfer > death_date) IS TRUE AS later_transfer
    FROM pair LEFT JOIN (SELECT id_dnupro, max({owner_date("jdatat")}) AS last_transfer
                         FROM bati_0010_local GROUP BY ALL) USING (id_dnupro)
    WHERE before_birth OR in_future OR too_old OR later_transfer""")

NAMESAKE_CONFLICTS = query(f"""
    SELECT id_dnupro, count(*) AS n_matches, count(DISTINCT death_date) AS n_dates,
           min(death_date) AS first_death, max(death_date) AS last_death,
           count(DISTINCT (death_date > {RECENT_CUTOFF}, death_date < {OLD}, death_date < {VERY_OLD_CUTOFF}))
               FILTER (WHERE death_date IS NOT NULL) > 1 AS flags_disagree
    FROM pair GROUP BY id_dnupro HAVING n_dates > 1""")

NAME_RARITY_WEIGHTS = query("""
    SELECT DISTINCT id_dnupro, nom_norm, prenom_norm, n_surname, n_given, n_birth,
           n_surname::DOUBLE * n_given * n_birth / (n_all::DOUBLE * n_all) AS expected_namesakes
    FROM pair JOIN (
        SELECT DISTINCT nom_norm, prenom_norm, birth_date, count(*) OVER (PARTITION BY nom_norm) AS n_surname,
               count(*) OVER (PARTITION BY regexp_extract(prenom_norm, '^[^ ,]*')) AS n_given,
               count(*) OVER (PARTITION BY birth_date) AS n_birth, count(*) OVER () AS n_all
        FROM death) USING (nom_norm, prenom_norm, birth_date)""")

ESTATE_CODE_AGREEMENT = query(f"""
    SELECT nullif(trim(sole.ccodem, ' '), '') AS ccodem, (trim(sole.ccodem, ' ') IN ('S', 'V')) IS TRUE AS estate_known,
           count(*) AS n_accounts, count(n_matches) AS n_matched, {count_where("deces_recent")} AS n_recent,
           {count_where("deces_ancien")} AS n_ancien, {count_where("deces_tres_ancien")} AS n_tres_ancien,
           count(n_matches) / count(*) AS match_rate
    FROM sole LEFT JOIN summary USING (id_dnupro) GROUP BY ALL""")

MATCH_RULE_ACCURACY = query(
    " UNION ALL ".join(
        f"""
    SELECT '{rule}' AS rule,
           {count_where("accepted AND meme_personne")} AS tp, {count_where("accepted AND NOT meme_personne")} AS fp,
           {count_where("NOT accepted AND meme_personne")} AS fn,
           {count_where("NOT accepted AND NOT meme_personne")} AS tn,
           tp / nullif(tp + fp, 0) AS match_precision, tp / nullif(tp + fn, 0) AS match_recall
    FROM (SELECT meme_personne, ({predicate}) IS TRUE AS accepted FROM checked_pair)"""
        for rule, predicate in {
            "names_only": NAMES_MATCH,
            "standard": f"same_birth AND {NAMES_MATCH}",
            "exact": "same_birth AND surname = nom_norm AND given_names = prenom_norm",
        }.items()
    )
)

REVIEW_SAMPLE = query(
    f"""
    SELECT id_dnupro, band, date_deces, count(*) OVER (PARTITION BY band) AS band_size,
           band_size / least(band_size, 50) AS weight
    FROM (SELECT *, {DEATH_BAND} AS band FROM summary)
    QUALIFY row_number() OVER (PARTITION BY band ORDER BY sha256({AS_OF_DATE} || ':' || id_dnupro)) <= 50"""
)
