"""SparkSession setup and tuning helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Telemetry text compresses about 20x, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let all micro-batches and streams share generated code and Python workers.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Target about one million stored readings per task.
SMALL_SCAN_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "256k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. These settings only affect performance, never results."""
    builder = SparkSession.builder.appName("sitepulse").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and not spark.conf.get("spark.sql.shuffle.partitions", None):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps concurrently so that small jobs do not leave most cores idle.

    Waits for all steps to finish, then re-raises the first failure in submission order, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]:
            future.result()


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one per file."""
    n_tasks = spark.sparkContext.defaultParallelism
    return temporary_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )


def use_balanced_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Balance input partitions by size rather than file count, for highly compressed gzip files."""
    return temporary_settings(spark, {"spark.sql.files.openCostInBytes": "64k"})


def use_small_scans(spark: SparkSession) -> AbstractContextManager[None]:
    """Use small input partitions, for rows that need 20x their on-disk size to sort."""
    return temporary_settings(spark, SMALL_SCAN_SETTINGS)
