"""Output tables with atomic commits.

Spark writes each batch to a new subfolder, and a versioned JSON manifest then lists the subfolders
that make up the table. Readers use the latest manifest, so they never see a partially written batch, and
a restarted job can tell which batches it has already applied. Nothing is overwritten or deleted.
Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from escheat.files import Folder
from escheat.operators.joins import absent_from, skew_join, union_all

# Compaction tier of the data written by a full replace. It may be large, so it is never compacted with appended batches.
_BASE_TIER = -1


@dataclass(frozen=True)
class Manifest:
    """A snapshot of a table: its subfolders, the IDs of the batches applied so far, its schema and properties."""

    version: int = 0
    folders: list[str] = field(default_factory=list)
    batches: list[str] = field(default_factory=list)
    schema: dict = field(default_factory=dict)
    properties: dict = field(default_factory=dict)


class VersionedFolder:
    """A folder whose contents are defined by its latest manifest."""

    _BATCH = "batch"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._manifests = Folder(spark, f"{self.path}/_manifests")

    def manifest(self) -> Manifest:
        """Return the latest manifest, or an empty one with version 0 if nothing has been committed."""
        version = self._manifests.count("*.json")
        return (
            Manifest(**json.loads(self._manifests.read_text(f"{version:08d}.json")))
            if version
            else Manifest()
        )

    def exists(self) -> bool:
        return self._manifests.count("*.json") > 0

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted subfolders. Only clean them up while no job is running."""
        batch_dirs = Folder(self.spark, self.path).names(f"{self._BATCH}-*")
        referenced = set(self.manifest().folders)
        return [f"{self.path}/{name}" for name in batch_dirs if name not in referenced]

    def _committed(self) -> Manifest:
        manifest = self.manifest()
        if not manifest.version:
            raise FileNotFoundError(f"{self.path} holds no finished table")
        return manifest

    def _commit(self, manifest: Manifest) -> None:
        self._manifests.create_text(
            f"{manifest.version:08d}.json", json.dumps(asdict(manifest), indent=1)
        )

    def _new_folder(self, version: int) -> str:
        return f"{self._BATCH}-{version:08d}-{uuid.uuid4().hex[:12]}"


class StoredFiles(VersionedFolder):
    """A set of files in any format, such as an export or a model, that is replaced atomically."""

    def location(self) -> str:
        """Return the folder that contains the current version."""
        return f"{self.path}/{self._committed().folders[0]}"

    def replace(self, write_fn: Callable[[str], None]) -> None:
        """Call ``write_fn`` with a new folder path, then commit that folder as the current version."""
        version = self.manifest().version + 1
        folder = self._new_folder(version)
        write_fn(f"{self.path}/{folder}")
        self._commit(Manifest(version, [folder]))


class StoredTable(VersionedFolder):
    """A versioned Parquet table. Writes that have a batch ID are idempotent.

    Upserts require a non-null ``key`` column and are merge-on-read: only changed rows are written, and reads
    filter out the rows they supersede. Once ``max_folders`` batches accumulate, they are compacted into one.
    Appends use tiered compaction, so each row is rewritten only a logarithmic number of times.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str | None = None,
        max_folders: int = 24,
    ):
        super().__init__(spark, path)
        self.key = key
        self.max_folders = max_folders

    def read(self) -> DataFrame:
        """Read the current snapshot. Later commits don't affect the returned DataFrame."""
        manifest = self._committed()
        schema = StructType.fromJson(manifest.schema)
        key = manifest.properties.get("upserted_by")
        df = self._load(manifest.folders, schema)
        if key is None:
            return df
        if delta_folders := manifest.folders[1:]:
            latest_versions = (
                self._load(delta_folders, schema)
                .groupBy(key)
                .agg(F.max("_version").alias("_latest"))
            )
            df = skew_join(df, latest_versions, [key], "left").filter(
                "_latest IS NULL OR _version = _latest"
            )
        return (
            df.filter("_deleted IS NOT true")
            .select(*schema.names)
            .drop("_version", "_deleted")
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether this batch has been applied since the table was last replaced."""
        return batch_id in self.manifest().batches

    def replace(self, df: DataFrame, *batch_ids: str) -> None:
        """Replace the table contents with ``df`` and record ``batch_ids`` as applied."""
        self.stage(df, *batch_ids)()

    def stage(self, df: DataFrame, *batch_ids: str) -> Callable[[], None]:
        """Write ``df`` to a staging folder and return a callback that commits it, replacing the table contents."""
        version = self.manifest().version + 1
        staged_manifest = Manifest(
            version, [self._write(df, version)], list(batch_ids), df.schema.jsonValue()
        )
        return lambda: self._commit(staged_manifest)

    def replace_except(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Replace the table with the rows where ``flag_col`` is false and return the rest, dropping the flag from both.

        Both sets are written in a single pass, and the excluded rows stay in a folder that the table doesn't reference.
        Spark sorts by the flag first, unless ``spark.sql.maxConcurrentOutputFileWriters`` is greater than two.
        """
        version = self.manifest().version + 1
        data_df = df.drop(flag_col)
        root = Folder(self.spark, self.path)
        staging_dir = self._new_folder(version)
        folder = self._new_folder(version)
        df.write.partitionBy(flag_col).parquet(f"{self.path}/{staging_dir}")
        if root.holds(f"{staging_dir}/{flag_col}=false"):
            root.move(f"{staging_dir}/{flag_col}=false", folder)
        else:
            folder = self._write(data_df.limit(0), version)
        self._commit(Manifest(version, [folder], [], data_df.schema.jsonValue()))
        return self._load([staging_dir], data_df.schema).drop(flag_col)

    def append(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Append ``df``, creating the table if it doesn't exist."""
        manifest = self.manifest()
        self._add(
            df,
            batch_id,
            manifest,
            {
                "tiers": [
                    *manifest.properties.get(
                        "tiers", [_BASE_TIER] * len(manifest.folders)
                    ),
                    0,
                ]
            },
        )
        self._fold_newest()

    def insert_missing(self, df: DataFrame, key_cols: list[str]) -> None:
        """Append the rows whose ``key_cols`` values are not already in the table."""
        self.append(absent_from(df, self.read(), key_cols) if self.exists() else df)

    def upsert(
        self,
        df: DataFrame,
        batch_id: str | None = None,
        delete: DataFrame | None = None,
    ) -> None:
        """Replace all rows for the keys in ``df`` and remove the keys in ``delete``, in a single commit."""
        if self.key is None:
            raise ValueError(f"{self.path} was opened without a key")
        changes = df.withColumn("_deleted", F.lit(False))
        manifest = self.manifest()
        if delete is not None:
            changes = union_all(
                [changes, delete.select(self.key, F.lit(True).alias("_deleted"))]
            )
        self._add(
            changes.withColumn("_version", F.lit(manifest.version + 1)),
            batch_id,
            manifest,
            {"upserted_by": self.key},
        )
        if len(manifest.folders) >= self.max_folders:
            self.replace(self.read(), *self.manifest().batches)

    def _add(
        self, df: DataFrame, batch_id: str | None, manifest: Manifest, properties: dict
    ) -> None:
        if batch_id in manifest.batches:
            return
        version = manifest.version + 1
        folder = self._write(df, version)
        if (
            batch_id is None
            and manifest.version
            and self._load([folder], df.schema).isEmpty()
        ):
            return
        batch_ids = [*manifest.batches, batch_id] if batch_id else manifest.batches
        self._commit(
            Manifest(
                version,
                [*manifest.folders, folder],
                batch_ids,
                df.schema.jsonValue(),
                properties,
            )
        )

    def _fold_newest(self) -> None:
        """While the newest ``max_folders`` folders share a tier, compact them into one folder of the next tier."""
        manifest, n = self.manifest(), self.max_folders
        tiers = manifest.properties.get("tiers", [])
        if len(tiers) >= n > 1 and tiers[-n] == tiers[-1]:
            merged_df = self._load(
                manifest.folders[-n:], StructType.fromJson(manifest.schema)
            )
            folders = [
                *manifest.folders[:-n],
                self._write(merged_df.hint("rebalance"), manifest.version + 1),
            ]
            properties = {"tiers": [*tiers[:-n], tiers[-1] + 1]}
            self._commit(
                Manifest(
                    manifest.version + 1,
                    folders,
                    manifest.batches,
                    manifest.schema,
                    properties,
                )
            )
            self._fold_newest()

    def _write(self, df: DataFrame, version: int) -> str:
        folder = self._new_folder(version)
        df.write.parquet(f"{self.path}/{folder}")
        return folder

    def _load(self, folders: list[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )
