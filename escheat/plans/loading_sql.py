"""DuckDB SQL reference implementations of the ingestion jobs."""

from escheat.plans.leads_sql import query

BIND_OWNER_MODEL = """
    SELECT compte AS id_dnupro, patronyme AS dnomlp, prenoms AS dprnlp, strftime(naissance, '%d/%m/%Y') AS jdatnss,
           NULL::VARCHAR AS ccodem
    FROM proprietaire_prec"""

PREPARE_DEATH_REGISTER = query("""
    SELECT nom_norm, prenom_norm, birth_date, death_date, date_deces
    FROM death WHERE (date_naissance = '0--') IS NOT TRUE""")

_LINE_PATTERN = "^" + ";".join(['("(?:[^"]|"")*"|[^;"]*)'] * 4) + "$"


def _extract_field(group: int) -> str:
    raw = f"regexp_extract(line, '{_LINE_PATTERN}', {group})"
    return (
        f"""if({raw} LIKE '"%', replace({raw}[2:-2], '""', '"'), nullif({raw}, ''))"""
    )


LOAD_DEATH_FILES = rf"""
    SELECT fichier, num_ligne, if(regexp_matches(line, '{_LINE_PATTERN}'), 'loaded', 'quarantined') AS status,
           {_extract_field(1)} AS nom, {_extract_field(2)} AS prenom, {_extract_field(3)} AS date_naissance, {_extract_field(4)} AS date_deces
    FROM (SELECT *, regexp_replace(ligne, '\r$', '') AS line FROM deces_fichiers)
    WHERE line NOT IN ('', 'nom;prenom;date_naissance;date_deces')"""
