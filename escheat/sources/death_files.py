"""Parse the raw lines of monthly death files.

Spark's CSV reader silently repairs stray quotes, so lines are validated here against a strict
format: four fields, each either unquoted or fully quoted with inner quotes doubled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escheat.functions import with_pushdown_barrier
from escheat.schemas import DEATHS

_HEADER = ";".join(DEATHS.schema.names)
# Possessive quantifiers avoid backtracking and stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^;"]*+)'
_VALID_LINE_PATTERN = rf"\A{';'.join([_FIELD_PATTERN] * len(DEATHS.schema))}\z"


def _parse_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).when(field != "", field)


def parse_death_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``ligne`` into a ``status`` and the death register columns, dropping empty and header lines.

    Fields of ``loaded`` lines are not trimmed: an unquoted empty field is null, a quoted one is an empty string.
    All fields of ``quarantined`` lines are null. A single trailing carriage return is ignored.
    """
    line, text = F.col("ligne"), F.col("text")
    trimmed = F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(
        line
    )
    quoted_fields = F.regexp_extract_all(
        F.concat(text, F.lit(";")), F.lit(f"({_FIELD_PATTERN});")
    )
    fields = F.when(~text.contains('"'), F.split(text, ";")).when(
        text.rlike(_VALID_LINE_PATTERN), quoted_fields
    )
    is_valid = F.array_size("fields") == len(DEATHS.schema)
    return (
        lines_df.withColumn("text", trimmed)
        .filter(~text.isin("", _HEADER))
        .withColumn("fields", with_pushdown_barrier(fields))
        .select(
            *lines_df.columns,
            F.when(is_valid, "loaded").otherwise("quarantined").alias("status"),
            *(
                F.when(is_valid, _parse_field(F.get("fields", i))).alias(name)
                for i, name in enumerate(DEATHS.schema.names)
            ),
        )
    )
