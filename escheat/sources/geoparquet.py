"""Publish reports as GeoParquet 1.1 datasets.

Spark's writer can't add the geometry metadata to the Parquet footer, so tasks write the files with PyArrow. Each task
attempt uses a unique file name, and only files from successful attempts are published.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from escheat.files import Folder, open_task_filesystem
from escheat.geometry.columns import BOX, outline_measures
from escheat.schemas import LAMBERT_93
from escheat.sources.published import PublishedFolder

_BBOX_FIELDS = [bound.replace("_", "") for bound in BOX]
# Lambert-93 projection parameters, with their EPSG codes.
_PROJECTION_PARAMETERS = (
    ("Latitude of false origin", 46.5, "degree", 8821),
    ("Longitude of false origin", 3, "degree", 8822),
    ("Latitude of 1st standard parallel", 49, "degree", 8823),
    ("Latitude of 2nd standard parallel", 44, "degree", 8824),
    ("Easting at false origin", 700_000, "metre", 8826),
    ("Northing at false origin", 6_600_000, "metre", 8827),
)


def _epsg_id(code: int) -> dict:
    return {"id": {"authority": "EPSG", "code": code}}


def _build_coordinate_system(
    subtype: str, unit: str, *axes: tuple[str, str, str]
) -> dict:
    axis_specs = [
        {"name": name, "abbreviation": abbr, "direction": direction, "unit": unit}
        for name, abbr, direction in axes
    ]
    return {"coordinate_system": {"subtype": subtype, "axis": axis_specs}}


# EPSG:2154 as PROJJSON, the CRS format used by GeoParquet.
_CRS = {
    "type": "ProjectedCRS",
    "name": "RGF93 v1 / Lambert-93",
    "base_crs": {
        "name": "RGF93 v1",
        "datum": {
            "type": "GeodeticReferenceFrame",
            "name": "Reseau Geodesique Francais 1993 v1",
            "ellipsoid": {
                "name": "GRS 1980",
                "semi_major_axis": 6_378_137,
                "inverse_flattening": 298.257222101,
            },
        },
        **_build_coordinate_system(
            "ellipsoidal",
            "degree",
            ("Geodetic latitude", "Lat", "north"),
            ("Geodetic longitude", "Lon", "east"),
        ),
        **_epsg_id(4171),
    },
    "conversion": {
        "name": "Lambert-93",
        "method": {"name": "Lambert Conic Conformal (2SP)", **_epsg_id(9802)},
        "parameters": [
            {"name": name, "value": value, "unit": unit, **_epsg_id(code)}
            for name, value, unit, code in _PROJECTION_PARAMETERS
        ],
    },
    **_build_coordinate_system(
        "Cartesian", "metre", ("Easting", "X", "east"), ("Northing", "Y", "north")
    ),
    **_epsg_id(LAMBERT_93),
}
_GEOMETRY_METADATA = {
    "encoding": "WKB",
    "geometry_types": ["MultiPolygon"],
    "crs": _CRS,
    "covering": {"bbox": {field: ["bbox", field] for field in _BBOX_FIELDS}},
}
_FOOTER_METADATA = {
    "geo": json.dumps(
        {
            "version": "1.1.0",
            "primary_column": "geom",
            "columns": {"geom": _GEOMETRY_METADATA},
        }
    )
}


def _write_file(uri: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]) -> str:
    file_name = f"part-{uuid.uuid4().hex}.parquet"
    with pq.ParquetWriter(
        file_name, schema, open_task_filesystem(uri), compression="zstd"
    ) as writer:
        for batch in batches:
            writer.write_batch(batch.cast(schema))
    return file_name


class GeoParquetLayer(PublishedFolder):
    """A report stored as GeoParquet files in ``current``, with ``geom`` declared as Lambert-93 MultiPolygons."""

    def publish(self, report_df: DataFrame) -> None:
        """Overwrite the layer with ``report_df``, adding a ``bbox`` for each usable geometry.

        Rows are clustered by municipality so that readers can skip row groups by bounding box. An empty report
        still produces one file.
        """
        bbox = F.struct(
            *(
                F.col(f"box.{bound}").alias(field)
                for bound, field in zip(BOX, _BBOX_FIELDS)
            )
        )
        df = report_df.withColumn("box", outline_measures("geom"))
        df = df.select(
            *report_df.columns, F.when(F.isnotnull("box.area"), bbox).alias("bbox")
        )
        schema = to_arrow_schema(df.schema.toNullable()).with_metadata(_FOOTER_METADATA)
        batch_folder = self._new_folder(self.manifest().version + 1)
        staging = Folder(self.spark, f"{self.path}/{batch_folder}")
        staging.create()
        uri = staging.uri()

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for first_batch in batches:
                yield pa.record_batch(
                    {"file": [_write_file(uri, schema, chain([first_batch], batches))]}
                )

        files_df = (
            df.hint("rebalance", "id_com")
            .sortWithinPartitions("id_com")
            .mapInArrow(write_partition, "file string")
        )
        written_files = [row.file for row in files_df.collect()] or [
            _write_file(uri, schema, [])
        ]
        self._publish(batch_folder, written_files, [], df.schema.jsonValue())

    def read(self) -> DataFrame:
        """Read the layer as stored. Call again after the layer changes."""
        manifest = self._committed()
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            *self.locations(manifest).values()
        )

    def declared_geometry(self) -> tuple[str, int]:
        """Return the geometry type and SRID from the footer of a stored file."""
        folder, _, file_name = min(
            self.locations(self._committed()).values()
        ).rpartition("/")
        footer = pq.read_metadata(
            file_name, filesystem=open_task_filesystem(Folder(self.spark, folder).uri())
        )
        geo_metadata = json.loads(footer.metadata[b"geo"])
        column_metadata = geo_metadata["columns"][geo_metadata["primary_column"]]
        return (
            column_metadata["geometry_types"][0],
            column_metadata["crs"]["id"]["code"],
        )
