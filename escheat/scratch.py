"""Intermediate tables, stored in a folder shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from escheat.files import Folder
from escheat.session import is_single_machine

_run_folders: dict[str, str] = {}
_working_folder: ContextVar[str | None] = ContextVar("working_folder", default=None)


@cache
def _create_local_folder() -> str:
    return tempfile.mkdtemp(prefix="escheat-")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_machine(spark):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _create_local_folder()


def _run_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared folder, which is deleted on exit."""
    shared_dir = shared_folder(spark)
    if shared_dir not in _run_folders:
        _run_folders[shared_dir] = Folder(spark, shared_dir).create_temporary("scratch")
    return _run_folders[shared_dir]


def _new_scratch_path(spark: SparkSession) -> str:
    return f"{_working_folder.get() or _run_folder(spark)}/{uuid.uuid4().hex}"


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the temporary tables created in the ``with`` block on exit. They must not be read afterwards."""
    with Folder(spark, _run_folder(spark)).temporary("working") as folder:
        token = _working_folder.set(folder)
        try:
            yield
        finally:
            _working_folder.reset(token)


def _write_and_reload(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new temporary path."""
    return str(out_dir).rstrip("/") if out_dir else _new_scratch_path(spark)


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a temporary table and read it back, using the ``spark`` session if given.

    This computes a result once for multiple consumers and truncates its lineage in a way that survives
    executor loss. Unlike a checkpoint, the table gives the query planner accurate size statistics.
    """
    spark = spark or rows.sparkSession
    return _write_and_reload(spark, rows, _new_scratch_path(spark))


def materialize_step(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step``, then delete the intermediate tables it created."""
    path = _new_scratch_path(spark)
    with working_tables(spark):
        return _write_and_reload(spark, step(), path)
