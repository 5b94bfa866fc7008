"""Compute row offsets in pseudo-random order for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.workspace import lookup

FEWEST_SLICES = 4096
SLICES_PER_PARTITION = 16


def with_shuffled_offset(
    stored: DataFrame,
    keys: Sequence[str],
    id_cols: Sequence[str],
    size: Column,
    seed: int,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the exclusive running sum of ``size`` over each shuffled group.

    Rows are ordered by a hash of ``keys`` and ``id_cols``, so the order is independent of
    partitioning. The hash's leading bits split each group into evenly sized slices, and only the
    slice totals are summed across the group. More shuffle partitions give more slices, but the
    offsets stay the same. Keys must not be null.
    """
    n_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = (
        max(FEWEST_SLICES, SLICES_PER_PARTITION * n_partitions) - 1
    ).bit_length()
    sort_hash = F.xxhash64(F.lit(seed), *keys, *id_cols)
    sliced = stored.withColumn("_slice", F.shiftright(sort_hash, 64 - slice_bits))
    slice_key = [*keys, "_slice"]
    slice_offsets = (
        sliced.groupBy(*slice_key)
        .agg(F.sum(size).alias(name))
        .withColumn(name, _exclusive_running_sum(F.col(name), keys, ["_slice"]))
    )
    offset_in_slice = _exclusive_running_sum(size, slice_key, [sort_hash, *id_cols])
    joined = sliced.join(lookup(slice_offsets), slice_key)
    return joined.withColumn(name, F.col(name) + offset_in_slice).drop("_slice")


def _exclusive_running_sum(
    value: Column, keys: Sequence[str], order_by: Sequence[Column | str]
) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
