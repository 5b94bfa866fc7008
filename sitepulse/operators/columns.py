"""Projection helpers for expensive column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_materialized_columns(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Catalyst pushes a filter through a projection by inlining the projected expressions, which
    would parse the same text several times. It does not inline generator output, and filters on
    all other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    values = F.struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = [name for name in df.columns if name not in columns]
    output_cols = dict.fromkeys([*df.columns, *columns])
    return df.select(*passthrough_cols, F.inline(F.array(values))).select(*output_cols)
