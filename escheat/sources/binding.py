"""Map a table from a user's data model to a declared schema."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from escheat.functions.labels import as_text
from escheat.schemas import DATE_FORMATS, Table


class MissingColumnError(ValueError):
    """Raised when a source is missing a column required by the reports."""

    def __init__(self, table: Table, columns: Iterable[str]):
        super().__init__(f"{table.name} has no source for column {', '.join(columns)}")


def quoted(name: str) -> Column:
    """Return a backtick-quoted column reference, so that dots in ``name`` are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def _cast_column(
    column: Column, source_type: DataType, target_field: StructField
) -> Column:
    if target_field.name in DATE_FORMATS and isinstance(
        source_type, (DateType, TimestampType, TimestampNTZType)
    ):
        return F.date_format(column, DATE_FORMATS[target_field.name])
    if target_field.dataType == BinaryType() and source_type == StringType():
        return F.to_binary(column, F.lit("hex"))
    return (
        as_text(column)
        if target_field.dataType == StringType()
        else column.cast(target_field.dataType)
    )


def bind_source(
    df: DataFrame, table: Table, mapping: Mapping[str, str] | None = None
) -> DataFrame:
    """Select and cast the columns of ``df`` to match the schema of ``table``.

    ``mapping`` maps target column names to source column names; unmapped columns are looked up by their
    own name. Lookups are case-insensitive. Dates and timestamps are formatted with the table's date format,
    hex strings are decoded to binary geometries, and missing optional columns are filled with nulls.

    Raises:
        MissingColumnError: a required or mapped column is not in ``df``.
    """
    mapping = mapping or {}
    if unknown_columns := set(mapping) - set(table.schema.names):
        raise ValueError(
            f"{table.name} has no column {', '.join(sorted(unknown_columns))}"
        )
    available_fields = {field.name.lower(): field for field in df.schema}
    source_fields = {
        name: available_fields.get(mapping.get(name, name).lower())
        for name in table.schema.names
    }
    required_columns = {*table.required, *mapping}
    if missing_columns := [
        name
        for name, field in source_fields.items()
        if field is None and name in required_columns
    ]:
        raise MissingColumnError(table, missing_columns)

    def bind_column(target_field: StructField) -> Column | str:
        source_field = source_fields[target_field.name]
        if source_field is None:
            return F.lit(None).cast(target_field.dataType).alias(target_field.name)
        if (source_field.name, source_field.dataType) == (
            target_field.name,
            target_field.dataType,
        ):
            return target_field.name
        return _cast_column(
            quoted(source_field.name), source_field.dataType, target_field
        ).alias(target_field.name)

    if not mapping and df.schema.simpleString() == table.schema.simpleString():
        return df
    return df.select(*map(bind_column, table.schema))
