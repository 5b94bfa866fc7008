"""Helpers for comparing query results."""

import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from sitepulse.schema import TABLE_SCHEMAS


def get_sample_data_dir(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def to_sorted_tuples(data: DataFrame | pa.Table) -> list[tuple]:
    """Return rows as tuples, sorted by a key that ignores floating-point noise."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order; compare floats to nine digits."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, field.type) for field in table.schema]
        for table in (actual, expected)
    ]
    assert schemas[0] == schemas[1], schemas
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for left, right in zip(to_sorted_tuples(actual), to_sorted_tuples(expected)):
        assert left == right or all(map(_values_equal, left, right)), (left, right)


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan, including AQE changes."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_max_broadcast_rows(df: DataFrame) -> int:
    """Run the query and count the rows in its largest broadcast, which every task must hold."""

    def find_max_rows(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return find_max_rows(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return find_max_rows(node.plan())
        counts = [
            find_max_rows(node.children().apply(n))
            for n in range(node.children().size())
        ]
        if node.nodeName() == "BroadcastExchange":
            counts.append(node.metrics().apply("numOutputRows").value())
        return max(counts, default=0)

    df.collect()
    return find_max_rows(df._jdf.queryExecution().executedPlan())


def _sort_key(row: tuple) -> tuple:
    exact = [(1, 0) if v is None or isinstance(v, float) else (0, v) for v in row]
    rounded = [f"{v + 0.0:.6e}" if isinstance(v, float) else "" for v in row]
    return exact, rounded


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right
