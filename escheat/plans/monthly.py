"""End-to-end monthly pipeline, from all death sources to the parcel and premises reports used by municipalities."""

from dataclasses import replace
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from escheat import schemas
from escheat.operators.joins import union_all
from escheat.operators.linkage import death_flags
from escheat.operators.owners import sole_owners_at_date, keep_plausible_ages
from escheat.operators.register import prepare_records
from escheat.operators.sieves import KeyBloomFilter, drop_sparse_duplicates
from escheat.plans import leads
from escheat.plans.current import sources_with_transfers
from escheat.plans.decisions import accepted_pairs, majority_verdicts, reviewed_accounts
from escheat.plans.reports import build_parcel_report, build_premises_report
from escheat.plans.runs import ReportRun, refresh_if_stale
from escheat.rules import TODAY, Rules, dated
from escheat.scratch import materialize, output_folder, working_tables
from escheat.sources.catalog import (
    Data,
    Sources,
    require_lambert_93,
    scan,
    scan_deaths,
    scan_owners,
    fingerprint_sources,
)
from escheat.sources.death_files import parse_death_lines
from escheat.sources.store import StoredTable

_DEATH_SOURCES = (schemas.DEATHS, schemas.DEATH_FILE_LINES, schemas.NOTICES)
_SOURCES = (
    *_DEATH_SOURCES,
    *schemas.LAND_TABLES,
    schemas.VERIFICATIONS,
    schemas.TRANSFERS,
)
_SHOWN = (
    "report",
    "id_bien",
    "id_com",
    "id_dnupro",
    "basis",
    "date_deces",
    "deces_recent",
    "deces_ancien",
    "geom",
)


def _with_lineage_fields(schema: StructType) -> StructType:
    """Extend a report schema with each row's account ID and the basis for considering its owner deceased."""
    return StructType(
        [
            *schema,
            StructField("id_dnupro", StringType()),
            StructField("basis", StringType()),
        ]
    )


def _build_combined_register(
    spark: SparkSession, sources: Sources, out_dir: str, version: str
) -> DataFrame:
    """Union and deduplicate all death sources into a prepared register, quarantining malformed file lines first."""
    lines = parse_death_lines(scan(spark, sources, schemas.DEATH_FILE_LINES))
    malformed = lines.filter("status = 'quarantined'").select(
        *schemas.DEATH_FILE_LINES.schema.names
    )
    refresh_if_stale(
        StoredTable(spark, f"{out_dir}/quarantine"), version, lambda: malformed
    )

    source_dfs = (
        scan_deaths(spark, sources),
        scan(spark, sources, schemas.NOTICES),
        lines.filter("status = 'loaded'"),
    )
    deaths = union_all(df.select(*schemas.DEATHS.schema.names) for df in source_dfs)
    register = StoredTable(spark, f"{out_dir}/register")
    return refresh_if_stale(
        register, version, lambda: prepare_records(drop_sparse_duplicates(deaths))
    )


@dated
def run_monthly_cycle(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Load all deaths, run all match rules, apply the clerks' verdicts and the transfers, and write both reports.

    A pair of sole owner and record is kept if most of its reviews confirm it or, without a majority either way, if the
    rule cascade accepts it; a rejection doesn't fall through to later rules. Each report row also includes its account
    and its ``basis``: either ``clerk`` or the rule that matched the death. These tables are written to ``out_dir``:

    - ``register`` and ``quarantine``: the cleaned records, and the malformed lines of the death files. They are reused
      while the death source files are unchanged, and other jobs can use ``register`` as their prepared register;
    - ``evidence``: the pairs accepted by the cascade, reused while the owners are also unchanged;
    - ``accounts``: the status of each matched account after the verdicts are applied;
    - ``parcels/current`` and ``premises/current``: plain Parquet with exactly the rows of the latest run.

    All sources are validated before anything is written, and an interrupted run keeps the tables it completed.
    Fails if a reported geometry is neither null nor a 2-D Polygon or MultiPolygon. Returns the rows of both reports.
    """
    inputs, out_dir = replace(
        require_lambert_93(data), prepared_register=None
    ), output_folder(spark, out_dir)
    sources = inputs.opened(spark, _SOURCES)
    run = ReportRun(
        spark,
        out_dir,
        f"{rules} on {fingerprint_sources(spark, inputs, sources, _SOURCES)}",
    )

    def get_version(*tables: schemas.Table) -> str:
        # Changes to a non-file source, such as a database, can't be detected, so derived tables are valid for one run.
        has_files = all(sources.tables[table.name].inputFiles() for table in tables)
        return (
            fingerprint_sources(spark, inputs, sources, tables)
            if has_files
            else run.name
        )

    @cache
    def get_owners() -> DataFrame:
        return materialize(
            sole_owners_at_date(scan_owners(spark, sources), rules.as_of)
        )

    def build_accounts() -> DataFrame:
        evidence = StoredTable(spark, f"{out_dir}/evidence")
        version = get_version(*_DEATH_SOURCES, schemas.OWNERS)
        pairs = refresh_if_stale(
            evidence, version, lambda: accepted_pairs(get_owners(), records)
        )
        verdicts = majority_verdicts(
            scan(spark, sources, schemas.VERIFICATIONS), get_owners(), records
        )
        reviewed = reviewed_accounts(pairs, verdicts).join(
            get_owners().select("id_dnupro", "age"), "id_dnupro"
        )
        return reviewed.withColumns(death_flags(rules))

    records = _build_combined_register(
        spark, sources, out_dir, get_version(*_DEATH_SOURCES)
    )
    with working_tables(spark):
        accounts = refresh_if_stale(
            StoredTable(spark, f"{out_dir}/accounts"), run.name, build_accounts
        )
    deceased = keep_plausible_ages(accounts.filter("status != 'withdrawn'"), rules)
    bloom = KeyBloomFilter(deceased, ["id_dnupro"])
    estate_sources = leads.filter_sources_by_owners(
        spark, sources_with_transfers(spark, sources, deceased, bloom), deceased, bloom
    )
    parcels = build_parcel_report(
        spark, estate_sources, deceased, _with_lineage_fields(schemas.PARCEL_REPORT)
    )
    premises = build_premises_report(
        spark,
        estate_sources,
        deceased,
        rules,
        _with_lineage_fields(schemas.PREMISES_REPORT),
    )
    return run.publish(parcels, premises).select(*_SHOWN)
