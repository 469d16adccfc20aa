"""Spark session creation and utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
# None of these settings affects results. Adaptive query execution (AQE) handles joins on skewed keys.
SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid sorting the death register when every owners partition fits in this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("escheat").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, where all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use where AQE can't choose one. Local mode defaults to one per core."""
    if is_single_machine(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def side_by_side[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently, one thread per item, in the caller's job group and context."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply session settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
