"""Running aggregates over ordered rows, for keys with too many rows for a single task.

A standard window sends all rows of a key to one task. Here each key is split into consecutive
slices, the window runs within each slice, and one summary row per slice carries the result forward.
Keys must not be null, and the ordering must be unique within a key.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.workspace import checkpoint, partition_count

SLICE = "_slice"
# Approximate number of readings a task can sort in 0.5 GB of memory without spilling.
SORT_ROWS = 1_000_000

Order = Sequence[Column | str]


def range_slices(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID as ``SLICE``.

    Partitions are evenly sized regardless of key skew. The checkpoint pins the sampled range
    boundaries, so every later pass sees the same slices.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return checkpoint(sorted_df.withColumn(SLICE, F.spark_partition_id()))


def with_running_sum(
    df: DataFrame, keys: Sequence[str], order: Order, value: Column, name: str
) -> DataFrame:
    """Add the running sum of ``value`` per key, including the current row."""
    preceding_df = _aggregate_preceding(
        df, keys, order, value, name, F.sum, _null_safe_add
    )
    return preceding_df.withColumn(name, _null_safe_add(F.col(name), value))


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, name: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each key."""
    return with_running_sum(df, keys, order, F.lit(1), name)


def number_small_groups(
    df: DataFrame, keys: Sequence[str], order: Order, name: str, n_rows: int
) -> DataFrame:
    """Like ``with_row_number``, but in one shuffle. The caller must ensure that no group is large.

    ``n_rows`` is the total row count across groups and only determines the number of partitions.
    """
    n_partitions = math.ceil(n_rows / SORT_ROWS)
    if n_partitions > df.sparkSession.sparkContext.defaultParallelism:
        df = df.repartition(n_partitions, *keys)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, row_number.cast("bigint"))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the maximum ``value`` over the key's preceding rows, or null if there is none.

    Passing ``slice_by`` avoids a shuffle. It must be non-decreasing in the sort order, and only a
    bounded number of a key's rows may share the same value.
    """
    return _aggregate_preceding(
        df, keys, order, value, name, F.max, F.greatest, slice_by
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    name: str,
    slice_by: Column | None = None,
) -> DataFrame:
    """Add the last non-null ``value`` among the key's preceding rows, in ascending order."""
    sortable_value = F.when(value.isNotNull(), F.struct(*order, value.alias("value")))
    preceding_df = with_preceding_max(df, keys, order, sortable_value, name, slice_by)
    return preceding_df.withColumn(name, F.col(name).value)


def id_slice(unique_id: str) -> Column:
    """Bucket an ascending integer ID into slices of at most 65,536 rows."""
    return F.shiftright(unique_id, 16)


def _null_safe_add(left: Column, right: Column) -> Column:
    return F.coalesce(left, F.lit(0)) + F.coalesce(right, F.lit(0))


def _preceding_window(keys: Sequence[str], order: Order) -> Window:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _aggregate_preceding(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    value: Column,
    name: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    slice_by: Column | None = None,
) -> DataFrame:
    slice_key = [*keys, SLICE]
    slice_agg = aggregate(value).over(_preceding_window(slice_key, order))
    if slice_by is None:
        sliced_df = range_slices(df, keys, order)
        if partition_count(sliced_df) <= 1:
            return sliced_df.withColumn(name, slice_agg).drop(SLICE)
    else:
        sliced_df = checkpoint(df.withColumn(SLICE, slice_by))

    prefix_df = (
        sliced_df.groupBy(*slice_key)
        .agg(aggregate(value).alias(name))
        .withColumn(name, aggregate(F.col(name)).over(_preceding_window(keys, [SLICE])))
        .filter(F.col(name).isNotNull())
    )
    if slice_by is None:
        # Safe to broadcast: only a slice's first key can continue from an earlier slice, so there
        # is at most one row per partition.
        prefix_df = F.broadcast(prefix_df)
    joined_df = sliced_df.join(prefix_df, slice_key, "left")
    return joined_df.select(*df.columns, combine(F.col(name), slice_agg).alias(name))
