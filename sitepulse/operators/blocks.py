"""Pack rows into bounded-size blocks for computations that are much faster in NumPy than as joins.

A block is a single array of structs. An Arrow UDF receives thousands of blocks per batch, which is
much cheaper than opening one stream per group as ``applyInArrow`` does.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sitepulse.workspace import SizedDataFrame, checkpoint_with_size


def pack_small_groups(
    df: DataFrame,
    keys: Sequence[Column | str],
    columns: Sequence[str],
    output_col: str = "block",
) -> DataFrame:
    """Return the keys and one block per group. The caller must ensure that all groups are small."""
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*columns)).alias(output_col))


def find_large_groups(
    df: DataFrame, keys: Sequence[str], threshold: int
) -> SizedDataFrame:
    """Return the checkpointed keys and ``count`` of groups with more than ``threshold`` rows."""
    return checkpoint_with_size(
        df.groupBy(*keys).count().where(F.col("count") > threshold)
    )


def pack_groups(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    block_size: int,
    output_col: str = "block",
    census: DataFrame | None = None,
) -> DataFrame:
    """Return the keys and one or more blocks per group, each of up to roughly ``block_size`` rows.

    Large groups are salted with a hash of all columns, so including an id column distributes even
    otherwise identical rows. Group sizes are first computed from ``census``, which defaults to
    ``df`` and may be a superset that is cheaper to read.
    """
    large_groups = find_large_groups(df if census is None else census, keys, block_size)
    if large_groups.empty:
        return pack_small_groups(df, keys, columns, output_col)
    salt = F.pmod(F.xxhash64(*df.columns), F.ceil(F.col("count") / block_size)).alias(
        "_salt"
    )
    with_counts_df = df.join(large_groups.for_join, list(keys), "left")
    return pack_small_groups(with_counts_df, [*keys, salt], columns, output_col).drop(
        "_salt"
    )


def block_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Create a UDF that calls ``func`` once per row, passing blocks as Arrow record batches.

    Other arguments and the return value are plain Python values.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*map(_unpack, row)) for row in zip(*columns)], arrow_type)

    return F.arrow_udf(apply, spark_type)


def _unpack(value: pa.Scalar) -> object:
    if isinstance(value, pa.ListScalar) and pa.types.is_struct(value.type.value_type):
        return pa.RecordBatch.from_struct_array(value.values)
    return value.as_py()
