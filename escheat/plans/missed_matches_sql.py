"""DuckDB SQL equivalents of the fuzzy matching jobs, comparing all pairs with the same birth date."""

from escheat.plans.leads_sql import NAMES_MATCH, query


def _fold_name(column: str) -> str:
    transliterated = f"replace(replace(strip_accents({column}), 'Œ', 'OE'), 'Æ', 'AE')"
    return f"trim(regexp_replace({transliterated}, '[^A-Z]+', ' ', 'g'))"


def _surname_words(column: str) -> str:
    return f"""[CASE word WHEN 'ST' THEN 'SAINT' WHEN 'STE' THEN 'SAINTE' ELSE word END
        FOR word IN regexp_extract_all({_fold_name(column)}, '[A-Z]+')
        IF word NOT IN ('DE', 'DU', 'DES', 'D', 'LA', 'LE', 'LES', 'L')]"""


_SELECT_MATCHES = "SELECT DISTINCT id_dnupro, nom, prenom, date_deces"

ACCENT_FOLDED_PAIRS = f"""
    FROM (SELECT *, {_fold_name("surname")} AS family, {_fold_name("given_names")} AS given FROM sole) o
    JOIN (SELECT *, {_fold_name("nom_norm")} AS family, {_fold_name("prenom_norm")} AS given FROM death) d USING (birth_date)
    WHERE o.family != '' AND o.given != '' AND contains(d.family, o.family) AND contains(d.given, o.given)
      AND NOT {NAMES_MATCH}"""

ACCENT_FOLDED_MATCHES = query(
    f"{_SELECT_MATCHES}, dnomlp, dprnlp FROM ({ACCENT_FOLDED_PAIRS})"
)

PARTICLE_AND_INITIAL_PAIRS = f"""
    FROM (SELECT *, {_surname_words("surname")} AS words,
                 regexp_extract_all({_fold_name("given_names")}, '[A-Z]+') AS shortened FROM sole)
    JOIN (SELECT *, {_surname_words("nom_norm")} AS words,
                 regexp_extract_all({_fold_name("prenom_norm")}, '[A-Z]+') AS in_full FROM death) USING (birth_date, words)
    WHERE len(words) > 0 AND NOT {NAMES_MATCH}
      AND list_bool_and([starts_with(in_full[i], word) IS TRUE FOR word, i IN shortened])"""

PARTICLE_AND_INITIAL_MATCHES = query(
    f"{_SELECT_MATCHES} FROM ({PARTICLE_AND_INITIAL_PAIRS})"
)

# DuckDB computes edit distance in bytes, so each character is first mapped to a single ASCII byte.
MISSPELT_SURNAME_PAIRS = f"""
    SELECT *, levenshtein(translate(surname, letters, bytes), translate(nom_norm, letters, bytes))::INT AS distance
    FROM (SELECT *, array_to_string(list_distinct(string_split(surname || nom_norm, '')), '') AS letters,
                 array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
          FROM same_day
          WHERE given_names != '' AND contains(prenom_norm, given_names) AND NOT {NAMES_MATCH}
            AND length(surname) >= 5 AND length(nom_norm) >= 5)
    WHERE distance IN (1, 2)"""

MISSPELT_SURNAME_MATCHES = query(
    f"{_SELECT_MATCHES}, dnomlp, distance FROM ({MISSPELT_SURNAME_PAIRS})"
)

NEAR_BIRTH_DATE_MATCHES = query("""
    SELECT DISTINCT id_dnupro, nom, prenom, date_naissance, date_deces,
           CASE WHEN strftime(o.birth_date, '%Y %m') = strftime(d.birth_date, '%Y %m') THEN 'day'
                WHEN strftime(o.birth_date, '%Y %d') = strftime(d.birth_date, '%Y %d') THEN 'month'
                WHEN strftime(o.birth_date, '%m %d') = strftime(d.birth_date, '%m %d')
                     AND abs(year(o.birth_date) - year(d.birth_date)) = 1 THEN 'year'
                WHEN strftime(o.birth_date, '%Y %m %d') = strftime(d.birth_date, '%Y %d %m') THEN 'swapped' END AS slip
    FROM sole o ANTI JOIN summary USING (id_dnupro)
    JOIN death d ON nom_norm = nullif(surname, '')
     AND regexp_extract(prenom_norm, '^[^ ,]*') = nullif(regexp_extract(given_names, '^[^ ,]*'), '')
    WHERE o.birth_date != d.birth_date AND slip IS NOT NULL""")

PARTIAL_BIRTH_DATE_MATCHES = query(
    """
    SELECT DISTINCT id_dnupro, nom, prenom, date_naissance, date_deces,
           'year' || if(dmy[2] * ymd[2] > 0, ' month', '') || if(dmy[1] * ymd[3] > 0, ' day', '') AS agree_on
    FROM (SELECT *, try_cast(string_split(jdatnss, '/') AS INT[]) AS dmy FROM sole) o
    ANTI JOIN summary USING (id_dnupro)
    JOIN (SELECT *, try_cast(string_split(date_naissance, '-') AS INT[]) AS ymd FROM death) d
      ON nom_norm = nullif(surname, '')
     AND regexp_extract(prenom_norm, '^[^ ,]*') = nullif(regexp_extract(given_names, '^[^ ,]*'), '')
    WHERE o.birth_date != d.birth_date AND dmy[3] = ymd[1]
      AND (dmy[2] = ymd[2] OR dmy[2] * ymd[2] = 0) AND (dmy[1] = ymd[3] OR dmy[1] * ymd[3] = 0)"""
)

UNKNOWN_BIRTH_CANDIDATES = query("""
    SELECT id_dnupro, o.birth_date IS NOT NULL AS owner_birth_known, count(*) AS n_candidates,
           min(death_date) AS first_death, max(death_date) AS last_death
    FROM sole o ANTI JOIN summary USING (id_dnupro)
    JOIN death d ON nom_norm = nullif(surname, '') AND prenom_norm = nullif(given_names, '')
    WHERE o.birth_date IS NULL OR d.birth_date IS NULL GROUP BY ALL""")
