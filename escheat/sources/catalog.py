"""Locate the source tables and read them with their declared schemas."""

import hashlib
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from os import PathLike

from pyspark.sql import DataFrame, SparkSession

from escheat import schemas
from escheat.files import Folder, get_file_version
from escheat.functions.outlines import require_srid
from escheat.schemas import LAMBERT_93, Table
from escheat.sources.binding import bind_source
from escheat.sources.csv_files import open_csv
from escheat.sources.store import StoredTable

CATALOG = "catalog:"


@dataclass(frozen=True)
class Sources:
    """Input configuration for a job. Jobs also accept a plain ``root`` instead.

    Attributes:
        root: a folder of ``<table>.parquet``, ``<table>.csv`` or ``<table>`` entries, or ``catalog:<database>``.
        tables: location overrides by table name: a DataFrame (e.g. from ``spark.read.jdbc``),
            ``catalog:<table>``, a path ending in ``.csv``, or the path of Parquet files or of a stored table.
        mappings: target-to-source column mappings for tables that use a different data model.
        srid: the declared coordinate reference system of the geometries.
        prepared_register: the output folder of ``prepare_death_register``, or the ``register`` of a monthly run,
            used for matching instead of the raw register.
    """

    root: str | PathLike | None = None
    tables: Mapping[str, str | PathLike | DataFrame] = field(default_factory=dict)
    mappings: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    srid: int = LAMBERT_93
    prepared_register: str | None = None

    def __post_init__(self) -> None:
        if unknown_tables := {*self.tables, *self.mappings} - {
            table.name for table in schemas.ALL_TABLES
        }:
            raise ValueError(
                f"unknown source table {', '.join(sorted(unknown_tables))}"
            )

    @staticmethod
    def of(data: "Data") -> "Sources":
        return data if isinstance(data, Sources) else Sources(str(data))

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Sources":
        """Return a copy with the given tables replaced by DataFrames that need no column mapping."""
        mappings = {
            name: mapping
            for name, mapping in self.mappings.items()
            if name not in overrides
        }
        return replace(self, tables={**self.tables, **overrides}, mappings=mappings)

    def opened(self, spark: SparkSession, tables: Iterable[Table]) -> "Sources":
        """Return a copy with ``tables`` opened eagerly, validating their columns and listing their files once."""
        return self.with_tables(
            {table.name: scan(spark, self, table) for table in tables}
        )

    def locate(self, spark: SparkSession, table: Table) -> str | DataFrame:
        """Resolve a table's location, in one of the forms accepted by ``tables``."""
        if table.name in self.tables:
            location = self.tables[table.name]
            return location if isinstance(location, DataFrame) else str(location)
        if self.root is None:
            raise ValueError(f"no source is given for {table.name}")
        root = str(self.root).rstrip("/")
        if root.startswith(CATALOG):
            return f"{root}.{table.name}"
        for name in (f"{table.name}.parquet", f"{table.name}.csv", table.name):
            if Folder(spark, root).holds(name):
                return f"{root}/{name}"
        raise FileNotFoundError(f"{root} holds no table {table.name}")


Data = Sources | str | PathLike


def require_lambert_93(data: Data) -> Sources:
    """Return the sources for a job that reads coordinates, raising unless their declared SRID is Lambert-93."""
    require_srid(Sources.of(data).srid)
    return Sources.of(data)


def _is_csv(location: str | DataFrame) -> bool:
    return (
        isinstance(location, str)
        and not location.startswith(CATALOG)
        and location.rstrip("/").endswith(".csv")
    )


def fingerprint_sources(
    spark: SparkSession, sources: Sources, opened: Sources, tables: Iterable[Table]
) -> str:
    """Return a hash that changes with any table's location, column mapping or files, or with a DataFrame's plan."""
    hash_inputs, input_files = [sources.mappings], []
    for table in tables:
        location = sources.locate(spark, table)
        hash_inputs.append(
            location.semanticHash() if isinstance(location, DataFrame) else location
        )
        # An opened CSV source may read from a temporary table, whose files differ on every run.
        input_files += (
            spark.read.text(location)
            if _is_csv(location)
            else opened.tables[table.name]
        ).inputFiles()
    if sources.prepared_register:
        hash_inputs.append(
            StoredTable(spark, sources.prepared_register).manifest().folders
        )
    hash_inputs += sorted(get_file_version(spark, uri) for uri in input_files)
    return hashlib.sha256(repr(hash_inputs).encode()).hexdigest()


def _read_location(spark: SparkSession, location: str | DataFrame) -> DataFrame:
    if isinstance(location, DataFrame):
        return location
    if location.startswith(CATALOG):
        return spark.table(location.removeprefix(CATALOG))
    if _is_csv(location):
        return open_csv(spark, location)
    stored_table = StoredTable(spark, location)
    return (
        stored_table.read() if stored_table.exists() else spark.read.parquet(location)
    )


def scan(spark: SparkSession, data: Data, table: Table) -> DataFrame:
    """Read a source table with its declared schema, failing fast if a required column is missing."""
    sources = Sources.of(data)
    return bind_source(
        _read_location(spark, sources.locate(spark, table)),
        table,
        sources.mappings.get(table.name),
    )


def scan_communes(spark: SparkSession, data: Data) -> DataFrame:
    """Read municipality codes and names."""
    return scan(spark, data, schemas.COMMUNES)


def scan_parcels(spark: SparkSession, data: Data) -> DataFrame:
    """Read cadastral parcels with their geometries."""
    return scan(spark, data, schemas.PARCELS)


def scan_owners(spark: SparkSession, data: Data) -> DataFrame:
    """Read tax account holders. A joint account has multiple rows."""
    return scan(spark, data, schemas.OWNERS)


def scan_deaths(spark: SparkSession, data: Data) -> DataFrame:
    """Read the death register, which has no primary key."""
    return scan(spark, data, schemas.DEATHS)


def scan_parcel_links(spark: SparkSession, data: Data) -> DataFrame:
    """Read parcel-to-account links, with address and taxed area."""
    return scan(spark, data, schemas.PARCEL_LINKS)


def scan_lots(spark: SparkSession, data: Data) -> DataFrame:
    """Read links from condominium lots to premises, with each lot's share."""
    return scan(spark, data, schemas.LOTS)


def scan_premises(spark: SparkSession, data: Data) -> DataFrame:
    """Read houses, flats and other premises, with their account and parcel."""
    return scan(spark, data, schemas.PREMISES)
