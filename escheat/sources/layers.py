"""Publish reports as map layers for GIS tools, partitioned by area."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escheat.files import Folder
from escheat.functions.outlines import GEOMETRY_METADATA
from escheat.operators.joins import skew_join
from escheat.scratch import materialize
from escheat.session import shuffle_partitions, temporary_settings
from escheat.sources.csv_files import csv_writer, read_csv
from escheat.sources.published import PublishedFolder
from escheat.sources.store import Manifest

METADATA_FILE = "_layer.json"


@dataclass(frozen=True)
class LayerLayout:
    """Partitioning, sort order and file format of a layer.

    Attributes:
        by: the column to partition by. It is kept in the data files so that each can be opened on its own.
        area: the partition key in folder names, as in ``<area>=<value>``. Null or empty values map to ``unknown``.
        order: the sort columns within each file.
        format: ``parquet`` or ``csv``.
    """

    by: str
    area: str
    order: Sequence[str]
    format: str = "parquet"


class MapLayer(PublishedFolder):
    """A layer partitioned by area under ``current``, with a ``_layer.json`` that describes its geometry column."""

    def __init__(self, spark: SparkSession, path: str, layout: LayerLayout):
        super().__init__(spark, path)
        self.layout = layout

    def read(self, areas: Collection[str] | None = None) -> DataFrame:
        """Read the layer, or only the given areas, with its declared schema. Call again after the layer changes."""
        manifest = self._committed()
        schema = StructType.fromJson(manifest.schema)
        paths = [
            path
            for name, path in self.locations(manifest).items()
            if areas is None or _parse_partition_value(name) in areas
        ]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Cap file listing parallelism, or Spark would start one task per folder.
        listing_settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                shuffle_partitions(self.spark)
            )
        }
        with temporary_settings(self.spark, listing_settings):
            if self.layout.format == "csv":
                return read_csv(self.spark, paths, schema)
            return self.spark.read.schema(schema).parquet(*paths)

    def areas_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct areas in ``df``. Like the manifest, the result has at most one entry per partition."""
        return {row[0] for row in df.select(self._area()).distinct().collect()}

    def publish(self, report_df: DataFrame, *batch_names: str) -> None:
        """Overwrite the layer with ``report_df``. The manifest retains ``batch_names`` until the next publish."""
        self._write_areas(report_df, [], batch_names)

    def update(
        self, report_df: DataFrame, areas: Collection[str] | None = None
    ) -> DataFrame:
        """Replace the given areas (default: all) with ``report_df``, rewriting only changed partitions in one commit.

        Returns:
            One row per compared area, with ``rows_before``, ``rows_after``, ``rows_changed`` (new rows with no
            identical old row, counting duplicates) and a ``rewritten`` flag.
        """
        manifest, report_df = self._finish_moves(), materialize(report_df)

        def hash_rows(df: DataFrame, is_new: bool) -> DataFrame:
            digest = F.sha2(F.to_json(F.struct(*report_df.columns)), 256)
            return df.select(
                self.layout.by, digest.alias("digest"), F.lit(is_new).alias("is_new")
            )

        hashes_df = hash_rows(self.read(areas), False).union(hash_rows(report_df, True))
        hash_counts_df = hashes_df.groupBy(self.layout.by, "digest").agg(
            F.expr("count_if(NOT is_new) AS old"), F.expr("count_if(is_new) AS new")
        )
        changes_df = materialize(
            hash_counts_df.groupBy(self.layout.by).agg(
                F.expr("sum(old) AS rows_before"),
                F.expr("sum(new) AS rows_after"),
                F.expr("sum(greatest(new - old, 0)) AS rows_changed"),
                F.expr("bool_or(new != old) AS rewritten"),
            )
        )
        if stale_areas := self.areas_of(changes_df.filter("rewritten")):
            stale_areas_df = (
                changes_df.filter("rewritten").select(self._area()).distinct()
            )
            rewrite_df = skew_join(
                report_df.select("*", self._area()),
                stale_areas_df,
                stale_areas_df.columns,
                "semi",
            ).select(*report_df.columns)
            self._write_areas(
                rewrite_df,
                [
                    name
                    for name in manifest.folders
                    if _parse_partition_value(name) not in stale_areas
                ],
                manifest.batches,
            )
        return changes_df

    def _area(self) -> Column:
        return F.coalesce(F.nullif(self.layout.by, F.lit("")), F.lit("unknown")).alias(
            self.layout.area
        )

    def _write_areas(
        self,
        df: DataFrame,
        retained_partitions: Sequence[str],
        batch_names: Sequence[str],
    ) -> None:
        partition_column = self.layout.area
        batch_folder = self._new_folder(self.manifest().version + 1)
        # Rebalancing writes one file per small area and splits large areas across tasks.
        sorted_df = (
            df.select("*", self._area())
            .hint("rebalance", partition_column)
            .sortWithinPartitions(partition_column, *self.layout.order)
        )
        writer = (
            csv_writer(sorted_df)
            if self.layout.format == "csv"
            else sorted_df.write.format("parquet")
        )
        # File creation dominates the write cost, so even small outputs benefit from multiple tasks.
        with temporary_settings(
            self.spark,
            {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k"},
        ):
            writer.partitionBy(partition_column).save(f"{self.path}/{batch_folder}")

        written_partitions = Folder(self.spark, f"{self.path}/{batch_folder}").names(
            f"{partition_column}=*"
        )
        self._publish(
            batch_folder,
            written_partitions,
            retained_partitions,
            df.schema.jsonValue(),
            batch_names,
        )

    def _move_into_place(self, manifest: Manifest) -> None:
        super()._move_into_place(manifest)
        if not (current_folder := Folder(self.spark, self.current)).holds(
            METADATA_FILE
        ):
            metadata = {
                "format": self.layout.format,
                "geometry": {"column": "geom", **GEOMETRY_METADATA},
            }
            current_folder.create_text(METADATA_FILE, json.dumps(metadata, indent=1))


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("=")[2])


def publish_map_layer(
    report_df: DataFrame, path: str, layout: LayerLayout
) -> DataFrame:
    """Publish a report as a map layer at ``path`` and read it back."""
    layer = MapLayer(report_df.sparkSession, path, layout)
    layer.publish(report_df)
    return layer.read()
