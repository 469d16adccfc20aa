"""Ingestion jobs that load data into the schemas and tables that the other jobs read."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from escheat.operators.joins import union_all
from escheat.operators.register import (
    PREPARED_COLUMNS,
    drop_unknown_births,
    prepare_records,
)
from escheat.schemas import (
    DEATH_FILE_LINES,
    DEATHS,
    EARLIER_OWNERS,
    LAND_TABLES,
    OWNERS,
    Table,
)
from escheat.scratch import materialize, output_folder
from escheat.session import side_by_side, temporary_settings
from escheat.sources.binding import bind_source
from escheat.sources.catalog import Data, scan, scan_deaths
from escheat.sources.death_files import parse_death_lines
from escheat.sources.extracts import compute_control_totals, open_extract, load_extract
from escheat.sources.store import StoredTable

# Maps owner schema columns to their names in the earlier release's data model.
EARLIER_OWNER_MAPPING = {
    "id_dnupro": "compte",
    "dnomlp": "patronyme",
    "dprnlp": "prenoms",
    "jdatnss": "naissance",
}


def bind_owner_model(
    spark: SparkSession, data: Data, mapping: Mapping[str, str] = EARLIER_OWNER_MAPPING
) -> DataFrame:
    """Map the earlier release of owners from its own data model to the owner schema."""
    return bind_source(scan(spark, data, EARLIER_OWNERS), OWNERS, mapping)


def prepare_death_register(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Write the register with normalised names and parsed dates, sorted by birth date, overwriting any previous version.

    Set ``Sources.prepared_register`` to ``out_dir`` so that later jobs match against it without cleaning it again.
    The table also keeps the raw fields and the folded names, so it supports the fuzzy rules too.
    """
    prepared_table = StoredTable(spark, output_folder(spark, out_dir))
    prepared_table.replace(
        prepare_records(drop_unknown_births(scan_deaths(spark, data)))
    )
    return prepared_table.read().select(*PREPARED_COLUMNS)


def load_death_files(
    spark: SparkSession, data: Data, out_dir: str | None = None
) -> DataFrame:
    """Load valid death file lines into ``<out_dir>/register`` and malformed ones into ``<out_dir>/quarantine``.

    The load is idempotent: only lines with a new (file, line number) key are inserted into each table, so files
    can be resubmitted and an interrupted load can be rerun. Returns the lines of both tables.
    """
    out_dir = output_folder(spark, out_dir)
    key_cols = ["fichier", "num_ligne"]
    parsed = materialize(parse_death_lines(scan(spark, data, DEATH_FILE_LINES)))
    register = StoredTable(spark, f"{out_dir}/register")
    quarantine = StoredTable(spark, f"{out_dir}/quarantine")
    register.insert_missing(
        parsed.filter("status = 'loaded'").select(*key_cols, *DEATHS.schema.names),
        key_cols,
    )
    quarantine.insert_missing(
        parsed.filter("status = 'quarantined'").select(*key_cols, "ligne"), key_cols
    )

    loaded = register.read().selectExpr(
        *key_cols, "'loaded' AS status", *DEATHS.schema.names
    )
    return loaded.unionByName(
        quarantine.read().selectExpr(*key_cols, "'quarantined' AS status"),
        allowMissingColumns=True,
    )


def load_extracts(
    spark: SparkSession, extract_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the six land tables from ``<extract_dir>/<table>.csv`` into ``<out_dir>/<table>`` and return control totals.

    All headers are validated before anything is written. Records that don't conform to their schema go to
    ``<out_dir>/quarantine``.
    """
    out_dir = output_folder(spark, out_dir)
    extracts = {
        table.name: open_extract(spark, f"{extract_dir}/{table.name}.csv", table)
        for table in LAND_TABLES
    }
    targets = {name: StoredTable(spark, f"{out_dir}/{name}") for name in extracts}

    def load_table(table: Table) -> DataFrame:
        invalid_records = load_extract(extracts[table.name], table, targets[table.name])
        return invalid_records.selectExpr(f"'{table.name}' AS table_name", "*")

    # Each task opens up to two writers, for valid and invalid records. Staying below this limit avoids a sort.
    with temporary_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": "3"}):
        rejected = side_by_side(spark, load_table, LAND_TABLES)
    StoredTable(spark, f"{out_dir}/quarantine").replace(union_all(rejected))
    return compute_control_totals(
        {name: table.read() for name, table in targets.items()}
    )
