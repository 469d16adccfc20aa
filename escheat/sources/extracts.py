"""Load CSV extracts with strict validation, rejecting records that don't match the declared schema."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from escheat.operators.joins import union_all
from escheat.schemas import Table
from escheat.sources.binding import bind_source, quoted
from escheat.sources.csv_files import (
    FILE_COLUMN,
    MALFORMED_COLUMN,
    csv_reader,
    open_csv,
)
from escheat.sources.store import StoredTable


def _is_unparseable(field: StructField) -> Column:
    """Return whether the column holds a non-null string that can't be parsed as the field's type."""
    raw_value = quoted(field.name)
    if field.dataType == BinaryType():
        is_parseable = (F.length(raw_value) % 2 == 0) & F.try_to_binary(
            raw_value, F.lit("hex")
        ).isNotNull()
    else:
        is_parseable = raw_value.try_cast(field.dataType).isNotNull()
    return raw_value.isNotNull() & ~is_parseable


def open_extract(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read an extract as strings, with columns in any order. Fails fast if a required column is missing."""
    header_df = csv_reader(spark).load(path)
    bind_source(header_df, table)
    return open_csv(spark, path, keep_malformed=True, header=header_df.schema)


def load_extract(raw_df: DataFrame, table: Table, target: StoredTable) -> DataFrame:
    """Overwrite ``target`` with the valid records of an opened extract, cast to the schema of ``table``, in one pass.

    Returns the rejected records, with columns ``file``, ``reason`` and ``record``.
    """
    columns = [
        name for name in raw_df.columns if name not in (MALFORMED_COLUMN, FILE_COLUMN)
    ]
    reason = F.when(F.isnotnull(MALFORMED_COLUMN), "wrong number of fields")
    for field in table.schema:
        if field.dataType != StringType() and field.name in map(str.lower, columns):
            reason = reason.when(_is_unparseable(field), f"unreadable {field.name}")
    # Referencing every column prevents column pruning; Spark only checks the field count when it reads all columns.
    record = F.coalesce(MALFORMED_COLUMN, F.to_json(F.struct(*map(quoted, columns))))
    is_valid = F.isnull("_reason")
    validated_df = raw_df.withColumn("_reason", reason).select(
        *(F.when(is_valid, quoted(name)).alias(name) for name in columns),
        F.when(~is_valid, F.concat_ws("/", FILE_COLUMN, "_reason", record)).alias(
            "_rejection"
        ),
    )
    typed_df = bind_source(
        validated_df,
        replace(
            table, schema=StructType([*table.schema, validated_df.schema["_rejection"]])
        ),
    )

    # Store rejection details in an existing string column to avoid adding a column to the table's data files.
    # A slash is a safe delimiter because file names and reasons never contain one.
    string_column = next(
        field.name for field in table.schema if field.dataType == StringType()
    )
    flagged_df = typed_df.withColumns(
        {
            string_column: F.coalesce("_rejection", string_column),
            "rejected": F.isnotnull("_rejection"),
        }
    )
    rejected_df = target.replace_except(flagged_df.drop("_rejection"), "rejected")
    parts = F.split(string_column, "/", 3)
    return rejected_df.select(parts[0], parts[1], parts[2]).toDF(
        "file", "reason", "record"
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and distinct counts per column, plus ``total``: the sum of its values or byte lengths."""

    def build_stack_args(field: StructField) -> str:
        name = field.name
        if field.dataType == LongType():
            return f"'{name}', binary(string({name})), {name}"
        return f"'{name}', binary({name}), bigint(octet_length({name}))"

    def unpivot_table(name: str, df: DataFrame) -> DataFrame:
        stack_expr = f"stack({len(df.columns)}, {', '.join(map(build_stack_args, df.schema))}) AS (column_name, value, amount)"
        return df.selectExpr(f"'{name}' AS table_name", stack_expr)

    group_keys = ["table_name", "column_name"]
    value_counts_df = (
        union_all(unpivot_table(name, df) for name, df in tables.items())
        .groupBy(*group_keys, "value", "amount")
        .count()
    )
    # Add a zero-count row for every column so that empty tables also get totals.
    values_sql = ", ".join(
        f"('{name}', '{column}', 0L)"
        for name, df in tables.items()
        for column in df.columns
    )
    zero_counts_df = value_counts_df.sparkSession.sql(f"VALUES {values_sql}").toDF(
        *group_keys, "count"
    )
    return (
        union_all([value_counts_df, zero_counts_df])
        .groupBy(group_keys)
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(value IS NULL, count, 0)) AS n_null"),
            F.expr("count(value) AS n_distinct"),
            F.expr("coalesce(sum(count * amount), 0) AS total"),
        )
    )
