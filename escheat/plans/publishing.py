"""Jobs that persist the reports and publish them as map layers."""

import uuid
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from escheat.functions.dates import age_years
from escheat.operators.joins import skew_join, union_all
from escheat.operators.linkage import (
    DEATH_FLAG_COLUMNS,
    DEATH_SPAN_COLUMNS,
    death_flags,
    aggregate_death_matches,
    merged_death_span_aggs,
)
from escheat.operators.owners import PERSON_COLUMNS, is_plausible_age, sole_owners
from escheat.operators.ranking import with_rank
from escheat.operators.register import to_death_records
from escheat.plans import leads, reports
from escheat.plans.runs import ReportRun, refresh_if_stale
from escheat.rules import TODAY, Rules, dated
from escheat.schemas import NOTICES, PARCEL_LINKS, PARCELS, REPORT_SOURCES
from escheat.scratch import materialize, output_folder
from escheat.session import side_by_side
from escheat.sources.catalog import (
    Data,
    require_lambert_93,
    scan,
    scan_owners,
    fingerprint_sources,
)
from escheat.sources.geoparquet import GeoParquetLayer
from escheat.sources.layers import LayerLayout, MapLayer, publish_map_layer
from escheat.sources.store import StoredTable

PARCEL_LAYOUT = LayerLayout(by="id_com", area="municipality", order=("id_par",))
PREMISES_LAYOUT = LayerLayout(
    by="dep", area="department", order=("priorite", "id_local", "klot"), format="csv"
)
# The only deceased-owner columns that the reports need.
_REPORTED = ("id_dnupro", "age", "date_deces", *DEATH_FLAG_COLUMNS)


@dated
def run_both_reports(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Write both reports and return their row counts per municipality.

    ``<out_dir>/parcels/current`` and ``<out_dir>/premises/current`` hold exactly the report rows, as plain Parquet.
    All sources are validated before anything is written, and owners are matched once for both reports.
    Every run rebuilds both reports, unless the previous run was interrupted: its completed tables are
    then reused, provided that the rules and the source files are unchanged.
    """
    inputs = require_lambert_93(data)
    out_dir = output_folder(spark, out_dir)
    sources = inputs.opened(spark, REPORT_SOURCES)
    run = ReportRun(
        spark,
        out_dir,
        f"{rules} on {fingerprint_sources(spark, inputs, sources, REPORT_SOURCES)}",
    )
    deceased_table = StoredTable(spark, f"{out_dir}/deceased_owners")
    deceased = refresh_if_stale(
        deceased_table,
        run.name,
        lambda: leads.deceased_owners(spark, sources, rules).select(*_REPORTED),
    )
    parcel_report = reports.build_parcel_report(spark, sources, deceased)
    report_rows = run.publish(
        parcel_report, reports.build_premises_report(spark, sources, deceased, rules)
    )
    return report_rows.groupBy("report", "id_com").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id_bien").alias("n_properties"),
        F.count_if("deces_recent").alias("n_recent"),
        F.count_if("deces_ancien").alias("n_ancien"),
        F.count_if(F.isnull("date_deces")).alias("n_undated"),
    )


def _death_spans(spark: SparkSession, data: Data, records: DataFrame) -> DataFrame:
    owners = sole_owners(scan_owners(spark, data)).select("id_dnupro", *PERSON_COLUMNS)
    return aggregate_death_matches(owners, records).select(
        "id_dnupro", "birth_date", *DEATH_SPAN_COLUMNS
    )


def _with_report_values(spans: DataFrame, rules: Rules) -> DataFrame:
    """Add ``shown``, a struct of each account's parcel report values, or null if the owner's age is implausible."""
    age = age_years("birth_date", rules.as_of)
    flags = death_flags(rules)
    values = F.struct(
        age.alias("age"),
        "date_deces",
        *(flags[name].alias(name) for name in DEATH_FLAG_COLUMNS[:2]),
    )
    return spans.withColumn("shown", F.when(is_plausible_age(age, rules), values))


def _build_layer_rows(
    spark: SparkSession, data: Data, deceased: DataFrame
) -> DataFrame:
    return reports.build_parcel_report(
        spark, data, deceased.filter("shown IS NOT NULL").select("id_dnupro", "shown.*")
    )


def _layer_accounts_table(layer: MapLayer) -> StoredTable:
    """Return the table of matched accounts that a parcel layer was built from. Both record the same batch ID."""
    return StoredTable(layer.spark, f"{layer.path}/_deceased_owners", key="id_dnupro")


def _publish_parcels(layer: MapLayer, data: Data, rules: Rules) -> None:
    spark = layer.spark
    accounts_table = _layer_accounts_table(layer)
    batch_id = uuid.uuid4().hex
    accounts_table.replace(
        _with_report_values(
            _death_spans(spark, data, leads.register(spark, data)), rules
        ),
        batch_id,
    )
    layer.publish(_build_layer_rows(spark, data, accounts_table.read()), batch_id)


@dated
def publish_parcel_layer(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Publish the parcel report as Parquet partitioned by municipality, overwriting any existing layer.

    ``<out_dir>/current`` holds exactly the current rows and can be read with any Parquet reader.
    """
    layer = MapLayer(spark, output_folder(spark, out_dir), PARCEL_LAYOUT)
    _publish_parcels(layer, require_lambert_93(data), rules)
    return layer.read()


@dated
def publish_premises_layer(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Publish the premises report as CSV partitioned by department, with each file sorted by ascending death date.

    Partitioning loses the global sort order, so each row's national rank is stored as ``priorite``.
    """
    report = reports.premises_rows(
        spark, data, leads.deceased_owners(spark, data, rules), rules
    )
    ranked = with_rank(materialize(report), "date_deces", "priorite")
    return publish_map_layer(ranked, output_folder(spark, out_dir), PREMISES_LAYOUT)


@dated
def refresh_parcel_layer(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Incrementally update the parcel layer from the death notices, rewriting only changed municipality partitions.

    If no layer exists, it is first published from the register alone. After that the register is not read:
    only the notices are matched, and only municipalities with an account whose death date, flags or age
    changed are rebuilt and compared. Republish the layer when the land records or the register change.

    Returns each municipality in the updated layer with its before and after row counts and whether it was rewritten.
    """
    sources = require_lambert_93(data)
    layer = MapLayer(spark, output_folder(spark, out_dir), PARCEL_LAYOUT)
    accounts_table = _layer_accounts_table(layer)
    if (
        not layer.exists()
        or layer.manifest().batches != accounts_table.manifest().batches
    ):
        _publish_parcels(layer, sources, rules)

    existing_spans = accounts_table.read().withColumn(
        "before", F.struct(*DEATH_SPAN_COLUMNS, "shown")
    )
    notice_spans = _death_spans(
        spark, sources, to_death_records(scan(spark, sources, NOTICES))
    )
    merged = union_all([existing_spans, notice_spans]).groupBy("id_dnupro")
    merged = merged.agg(
        F.max("birth_date").alias("birth_date"),
        *merged_death_span_aggs(),
        F.max("before").alias("before"),
    )
    deceased = materialize(_with_report_values(merged, rules))

    parcels = scan(spark, sources, PARCELS)
    links = scan(spark, sources, PARCEL_LINKS)
    changed_links = skew_join(
        links,
        deceased.filter("NOT shown <=> before.shown").select("id_dnupro"),
        ["id_dnupro"],
        "semi",
    )
    municipalities = materialize(
        parcels.join(changed_links.select("id_par").distinct(), "id_par", "semi")
        .select("id_com")
        .distinct()
    )
    filtered_sources = sources.with_tables(
        {PARCELS.name: skew_join(parcels, municipalities, ["id_com"], "semi")}
    )
    changes = layer.update(
        _build_layer_rows(spark, filtered_sources, deceased),
        layer.areas_of(municipalities),
    )
    # Upsert last, so that a retry after an earlier failure reprocesses the same municipalities.
    accounts_table.upsert(
        deceased.filter(
            ~F.col("before").eqNullSafe(F.struct(*DEATH_SPAN_COLUMNS, "shown"))
        ).drop("before")
    )

    return (
        layer.read()
        .groupBy("id_com")
        .count()
        .join(changes, "id_com", "left")
        .selectExpr(
            "id_com",
            "coalesce(rows_before, count) AS rows_before",
            "count AS rows_after",
            "coalesce(rows_changed, 0) AS rows_changed",
            "rewritten IS true AS rewritten",
        )
    )


@dated
def export_geoparquet_layers(
    spark: SparkSession, data: Data, out_dir: str | None = None, rules: Rules = TODAY
) -> DataFrame:
    """Export both reports as GeoParquet, which GIS tools can open directly, overwriting any previous export.

    The layers are written to ``<out_dir>/parcels/current`` and ``<out_dir>/premises/current``. Returns each row's
    property ID, geometry and bounding box, with the geometry type and SRID declared in the file metadata.
    """
    sources, out_dir = require_lambert_93(data).opened(
        spark, REPORT_SOURCES
    ), output_folder(spark, out_dir)
    deceased = materialize(
        leads.deceased_owners(spark, sources, rules).select(*_REPORTED)
    )

    def export_layer(name: str, id_column: str, report: DataFrame) -> DataFrame:
        layer = GeoParquetLayer(spark, f"{out_dir}/{name}")
        layer.publish(report)
        geometry_type, srid = layer.declared_geometry()
        return layer.read().select(
            F.lit(name).alias("layer"),
            F.col(id_column).alias("id_bien"),
            "id_com",
            "date_deces",
            "geom",
            *(
                F.col(f"bbox.{axis}{bound}").alias(f"{axis}_{bound}")
                for bound in ("min", "max")
                for axis in "xy"
            ),
            F.lit(geometry_type).alias("geometry_type"),
            F.lit(srid).alias("srid"),
        )

    export_tasks = [
        lambda: export_layer(
            "parcels", "id_par", reports.build_parcel_report(spark, sources, deceased)
        ),
        lambda: export_layer(
            "premises",
            "id_local",
            reports.premises_rows(spark, sources, deceased, rules),
        ),
    ]
    return union_all(side_by_side(spark, call, export_tasks))
