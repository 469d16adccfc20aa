"""The CSV dialect for extracts and layers, which round-trips every value losslessly.

Files are UTF-8 and semicolon-delimited, with a header. Quotes inside a quoted field are doubled, and a field may
span lines. An unquoted empty field is null, a quoted one is an empty string. Binary values are hex-encoded.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from escheat.sources.binding import quoted
from escheat.sources.csv_records import split_records

FILE_COLUMN = "_file"
MALFORMED_COLUMN = "_malformed"
_CSV_OPTIONS = {
    "header": True,
    "sep": ";",
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Spark reads a quoted empty field as null unless nullValue is set to another string, which must not occur in the data.
_SENTINEL = uuid.uuid4().hex
_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^";]*+)'


def _binary_columns(schema: StructType) -> list[str]:
    return [field.name for field in schema if field.dataType == BinaryType()]


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for ``df`` configured for this dialect."""
    encoded_df = df.withColumns(
        {name: F.hex(name) for name in _binary_columns(df.schema)}
    )
    return encoded_df.write.format("csv").options(**_CSV_OPTIONS)


def csv_reader(spark: SparkSession) -> DataFrameReader:
    """Return a reader for this dialect that infers no types and fails if a header doesn't match the schema."""
    return spark.read.format("csv").options(
        **_CSV_OPTIONS, multiLine=True, nullValue=_SENTINEL, enforceSchema=False
    )


def _has_multiline_records(lines_df: DataFrame) -> bool:
    return not lines_df.filter(
        ~F.col("value").rlike(f"^{_FIELD_PATTERN}(?:;{_FIELD_PATTERN})*+$")
    ).isEmpty()


def _parse_records(
    lines_df: DataFrame, schema: StructType, mode_options: Mapping[str, str]
) -> DataFrame:
    """Parse CSV files with multiline fields. Columns of ``lines_df`` after the first are partition columns."""
    partition_columns = lines_df.columns[1:]
    file_info = F.struct(
        "_metadata.file_path",
        F.col("_metadata.file_name").alias(FILE_COLUMN),
        *map(quoted, partition_columns),
    )
    data_schema = StructType(
        [field for field in schema if field.name not in partition_columns]
    )
    options = {
        name: str(value)
        for name, value in {
            **_CSV_OPTIONS,
            **mode_options,
            "nullValue": _SENTINEL,
        }.items()
    }
    parsed = F.from_csv("record", data_schema.toDDL(), options)
    # The explode blocks predicate pushdown, which would otherwise re-parse the record for each downstream filter.
    parsed_df = split_records(lines_df, file_info).select(
        "file", "is_first", F.explode(F.array(parsed)).alias("fields")
    )

    names = [name for name in data_schema.names if name != MALFORMED_COLUMN]
    is_header = F.array(*(F.lower(F.col("fields")[name]) for name in names)) == F.lit(
        [*map(str.lower, names)]
    )
    header_error = F.raise_error(
        F.concat(F.lit(f"the header is not {';'.join(names)} in "), "file.file_path")
    )
    data_df = parsed_df.filter(
        F.when(~F.col("is_first"), True).when(is_header, False).otherwise(header_error)
    )
    return data_df.select(
        "fields.*",
        *(
            F.col("file")[name].alias(name)
            for name in [*partition_columns, FILE_COLUMN]
        ),
    )


def open_csv(
    spark: SparkSession,
    path: str,
    keep_malformed: bool = False,
    header: StructType | None = None,
) -> DataFrame:
    """Read a CSV file, or a folder of files with the same header, as strings. Large files are split across tasks.

    Files with one record per line are read directly. If a field may span lines, they go through
    ``split_records`` first. A record with the wrong number of fields fails the read unless ``keep_malformed``
    is set, which returns its raw text in ``MALFORMED_COLUMN`` and adds ``FILE_COLUMN`` to every record. Pass
    ``header`` to reuse a header schema that has already been read.
    """
    schema = header or csv_reader(spark).load(path).schema
    mode_options = {"mode": "FAILFAST"}
    if keep_malformed:
        schema = StructType([*schema, StructField(MALFORMED_COLUMN, StringType())])
        mode_options = {"columnNameOfCorruptRecord": MALFORMED_COLUMN}
    if _has_multiline_records(spark.read.text(path)):
        df = _parse_records(spark.read.text(path, lineSep="\n"), schema, mode_options)
    else:
        reader = (
            csv_reader(spark).schema(schema).options(**mode_options, multiLine=False)
        )
        df = reader.load(path).withColumn(FILE_COLUMN, F.col("_metadata.file_name"))
    return df if keep_malformed else df.drop(FILE_COLUMN)


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV files with exactly the columns of ``schema``, failing on any malformed record."""
    binary_columns = _binary_columns(schema)
    csv_schema = StructType(
        [
            (
                StructField(field.name, StringType())
                if field.name in binary_columns
                else field
            )
            for field in schema
        ]
    )
    df = csv_reader(spark).schema(csv_schema).option("mode", "FAILFAST").load(paths)
    return df.withColumns({name: F.unhex(name) for name in binary_columns})
