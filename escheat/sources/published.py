"""Outputs published at a stable path, so that external tools can read them without using manifests."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from escheat.files import Folder
from escheat.sources.store import Manifest, VersionedFolder

_CURRENT_DIR = "current"
_MARKER_TEMPLATE = "{:08d}.in-place"


class PublishedFolder(VersionedFolder):
    """A set of entries (files or folders) published under ``<path>/current``.

    New entries are staged in a hidden batch folder and committed in a manifest. Only then are they moved into place,
    one at a time, and the entries they supersede are moved into that batch folder. If a job is interrupted, the next
    writer completes the pending moves; until then, ``locations`` resolves the actual path of each entry. Only entries
    listed in a manifest are ever moved, and nothing is deleted.
    """

    _BATCH = "_batch"

    @property
    def current(self) -> str:
        """The stable path for external tools to read."""
        return f"{self.path}/{_CURRENT_DIR}"

    def locations(self, manifest: Manifest) -> dict[str, str]:
        """Return the path of each entry in a committed manifest."""
        staged = set()
        if batch_dir := self._unfinished_batch(manifest):
            staged.update(Folder(self.spark, batch_dir).names("*"))
        return {
            name: f"{batch_dir if name in staged else self.current}/{name}"
            for name in manifest.folders
        }

    def unused_folders(self) -> list[str]:
        pending_dir = self._unfinished_batch(self.manifest())
        return [folder for folder in super().unused_folders() if folder != pending_dir]

    def _unfinished_batch(self, manifest: Manifest) -> str | None:
        is_finished = not manifest.version or self._manifests.holds(
            _MARKER_TEMPLATE.format(manifest.version)
        )
        return None if is_finished else f"{self.path}/{manifest.properties['batch']}"

    def _finish_moves(self) -> Manifest:
        """Complete any pending moves and return the latest committed manifest."""
        if self._unfinished_batch(manifest := self.manifest()):
            self._move_into_place(manifest)
            self._manifests.create_text(_MARKER_TEMPLATE.format(manifest.version), "")
        return manifest

    def _publish(
        self,
        batch_dir: str,
        written: Sequence[str],
        retained: Sequence[str],
        schema: dict,
        batch_ids: Sequence[str] = (),
    ) -> None:
        """Publish a version made of the entries ``written`` to ``batch_dir`` and the ``retained`` existing entries."""
        previous = self._finish_moves()
        moves = {
            "batch": batch_dir,
            "written": list(written),
            "superseded": sorted(set(previous.folders) - set(retained)),
        }
        self._commit(
            Manifest(
                previous.version + 1,
                sorted([*retained, *written]),
                list(batch_ids),
                schema,
                moves,
            )
        )
        self._finish_moves()

    def _move_into_place(self, manifest: Manifest) -> None:
        root = Folder(self.spark, self.path)
        batch_dir = manifest.properties["batch"]
        written = set(manifest.properties["written"])
        superseded = set(manifest.properties["superseded"])
        if not root.holds(_CURRENT_DIR) and root.count(f"{batch_dir}/[^_]*") == len(
            written
        ):
            root.move(batch_dir, _CURRENT_DIR)
            return
        for name in sorted(written | superseded):
            if name in written and not root.holds(f"{batch_dir}/{name}"):
                continue
            if name in superseded and root.holds(f"{_CURRENT_DIR}/{name}"):
                root.move(f"{_CURRENT_DIR}/{name}", f"{batch_dir}/_superseded/{name}")
            if name in written:
                root.move(f"{batch_dir}/{name}", f"{_CURRENT_DIR}/{name}")


class PublishedTable(PublishedFolder):
    """A plain Parquet table that is replaced as a whole. Its only entry is the ``current`` folder.

    The old and new folders are swapped by renaming, so readers never list a mix of files from both.
    """

    def read(self) -> DataFrame:
        """Read the current table. Call this again after the table has been replaced."""
        manifest = self._committed()
        path = (
            f"{self._unfinished_batch(manifest)}/{_CURRENT_DIR}"
            if self._is_staged(manifest)
            else self.current
        )
        return self.spark.read.schema(StructType.fromJson(manifest.schema)).parquet(
            path
        )

    def has_batch(self, batch_id: str) -> bool:
        """Return whether the current data comes from this batch, after completing any interrupted publish."""
        return batch_id in self._finish_moves().batches

    def replace(self, df: DataFrame, *batch_ids: str) -> None:
        """Replace the table contents with ``df`` and record ``batch_ids`` as applied."""
        self.stage(df, *batch_ids)()

    def stage(self, df: DataFrame, *batch_ids: str) -> Callable[[], None]:
        """Write ``df`` to a staging folder and return a callback that publishes it, replacing the table contents."""
        batch_dir = self._new_folder(self.manifest().version + 1)
        df.write.parquet(f"{self.path}/{batch_dir}/{_CURRENT_DIR}")
        return lambda: self._publish(
            batch_dir, [_CURRENT_DIR], [], df.schema.jsonValue(), batch_ids
        )

    def _is_staged(self, manifest: Manifest) -> bool:
        return Folder(self.spark, self.path).holds(
            f"{manifest.properties['batch']}/{_CURRENT_DIR}"
        )

    def _move_into_place(self, manifest: Manifest) -> None:
        root = Folder(self.spark, self.path)
        batch_dir = manifest.properties["batch"]
        if self._is_staged(manifest):
            if manifest.properties["superseded"] and root.holds(_CURRENT_DIR):
                root.move(_CURRENT_DIR, f"{batch_dir}/_superseded")
            root.move(f"{batch_dir}/{_CURRENT_DIR}", _CURRENT_DIR)
