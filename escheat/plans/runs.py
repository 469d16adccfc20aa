"""Resumable runs that publish the parcel and premises reports."""

from collections.abc import Callable
from operator import call

from pyspark.sql import DataFrame, SparkSession

from escheat.session import side_by_side
from escheat.sources.published import PublishedTable
from escheat.sources.store import StoredTable


def refresh_if_stale(
    table: StoredTable | PublishedTable, version: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Read a table, rebuilding it first unless it was last written for this ``version`` of its inputs."""
    if not table.has_batch(version):
        table.replace(build(), version)
    return table.read()


class ReportRun:
    """A run that publishes ``<out_dir>/parcels/current`` and then ``<out_dir>/premises/current``, which finishes it.

    Its ``name`` counts the finished runs and describes its ``inputs``. So only a run that was stopped, and whose inputs
    are still the same, finds tables under its own name.
    """

    def __init__(self, spark: SparkSession, out_dir: str, input_fingerprint: str):
        self._spark = spark
        self._parcels, self._premises = (
            PublishedTable(spark, f"{out_dir}/{name}")
            for name in ("parcels", "premises")
        )
        self.name = f"run {self._premises.manifest().version + 1}: {input_fingerprint}"

    def publish(self, parcels: DataFrame, premises: DataFrame) -> DataFrame:
        """Write both reports concurrently and return their union, with added ``report`` and ``id_bien`` columns."""
        write_tasks = [
            lambda: refresh_if_stale(self._parcels, self.name, lambda: parcels),
            lambda: self._premises.stage(premises, self.name),
        ]
        stored_parcels, commit_premises = side_by_side(self._spark, call, write_tasks)
        commit_premises()
        parcel_rows = stored_parcels.selectExpr(
            "'parcels' AS report", "id_par AS id_bien", "*"
        )
        premises_rows = self._premises.read().selectExpr(
            "'premises' AS report", "id_local AS id_bien", "*"
        )
        return parcel_rows.unionByName(premises_rows, allowMissingColumns=True)
