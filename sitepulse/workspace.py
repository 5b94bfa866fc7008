"""Checkpointing and join helpers. Intermediate results use shared storage to survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import is_local

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_BYTES = 64 * 1024 * 1024

_SIZE = "stored_bytes"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local sessions fall back to a temp directory."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sitepulse-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, preserving its partitioning and ordering."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@dataclass(frozen=True)
class SizedDataFrame:
    """A materialized DataFrame (checkpoint or table) and its estimated size in bytes."""

    rows: DataFrame
    n_bytes: int

    @property
    def empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def for_join(self) -> DataFrame:
        """The DataFrame with a hint for joining against potentially skewed data.

        Up to ``BROADCAST_BYTES``, use a broadcast join to avoid shuffling the large side.
        Otherwise use a sort-merge join, where adaptive query execution splits skewed partitions
        across tasks. That optimization would not apply if this side came directly from an aggregation.
        """
        can_broadcast = self.n_bytes <= BROADCAST_BYTES
        return F.broadcast(self.rows) if can_broadcast else self.rows.hint("merge")


def checkpoint_with_size(df: DataFrame) -> SizedDataFrame:
    """Checkpoint ``df`` and estimate its size without running an extra job."""
    observed_df = df.observe(_SIZE, _total_bytes(df))
    checkpointed_df = checkpoint(observed_df)
    # Read metrics from the plan: an Observation blocks on an event that Spark may drop under load.
    metrics = observed_df._jdf.queryExecution().observedMetrics()
    return SizedDataFrame(checkpointed_df, metrics.apply(_SIZE).getLong(0))


def lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the smaller side of a join and apply a join hint based on its estimated size."""
    return checkpoint_with_size(df).for_join


def apply_join_hint(stored: DataFrame) -> DataFrame:
    """Apply the same size-based join hint as ``lookup`` to an already materialized DataFrame."""
    return SizedDataFrame(stored, stored.agg(_total_bytes(stored)).first()[0]).for_join


def _total_bytes(df: DataFrame) -> Column:
    row_bytes = F.octet_length(F.struct("*").cast("string")) + 8 * len(df.columns)
    return F.coalesce(F.sum(row_bytes), F.lit(0)).alias(_SIZE)


def partition_count(df: DataFrame) -> int:
    """Return the partition count. Intended for scans and checkpoints, where it triggers no job."""
    return df.rdd.getNumPartitions()


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan that would leave most cores idle. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * partition_count(df) < cores else df
