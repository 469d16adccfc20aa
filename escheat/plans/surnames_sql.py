"""DuckDB SQL equivalents of the surname analyses."""

from escheat.plans.leads_sql import count_where, query, total


def _trigrams(column: str) -> str:
    return f"list_distinct([substr(' ' || {column} || ' ', i, 3) FOR i IN generate_series(1, length({column}))])"


APPROX_FREQUENT_SURNAMES = query(
    """
    SELECT nom_norm, count(*) AS n_estimate, (sum(count(*)) OVER ())::BIGINT AS n_total
    FROM death WHERE nom_norm != '' GROUP BY nom_norm QUALIFY 1000 * n_estimate >= n_total"""
)

SURNAME_CONTAINMENT_EXPOSURE = query(f"""
    SELECT surname, n_owners, {total("if(nom_norm = surname, n, 0)")} AS n_equal,
           {total("if(nom_norm != surname, n, 0)")} AS n_longer, {count_where("nom_norm != surname")} AS n_longer_names
    FROM (SELECT surname, count(*) AS n_owners FROM sole WHERE surname != '' GROUP BY ALL)
    LEFT JOIN (SELECT nom_norm, count(*) AS n FROM death GROUP BY ALL) ON contains(nom_norm, surname)
    GROUP BY ALL""")

APPROX_SURNAME_VARIANTS = query(f"""
    WITH known AS (SELECT DISTINCT nom_norm FROM death WHERE nom_norm != ''),
         lacking AS (SELECT surname FROM holder WHERE surname != '' EXCEPT FROM known)
    SELECT surname, nom_norm, count(*) / (a.n + b.n - count(*)) AS similarity
    FROM (SELECT surname, len({_trigrams("surname")}) AS n, unnest({_trigrams("surname")}) AS gram FROM lacking) a
    JOIN (SELECT nom_norm, len({_trigrams("nom_norm")}) AS n, unnest({_trigrams("nom_norm")}) AS gram FROM known) b
    USING (gram) GROUP BY surname, nom_norm, a.n, b.n HAVING similarity >= 0.6""")
