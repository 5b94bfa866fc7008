"""Check that window operations computed over slices match standard Spark window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sitepulse.operators import ordered
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark, many_partitions):
    """Return skewed data: one hot key has half the rows and only nulls across several slices."""
    return spark.range(-500, 1500).selectExpr(
        "id",
        "if(id % 2 = 0, 7, pmod(hash(id), 40)) AS key",
        "if(id BETWEEN 100 AND 1100 OR id % 7 = 0, NULL, hash(id) % 100) AS value",
    )


def test_running_sum(rows):
    actual = ordered.with_running_sum(rows, ["key"], ["id"], F.col("value"), "total")
    expected = F.coalesce(F.sum("value").over(in_order()), F.lit(0))
    assert_same_rows(actual, rows.withColumn("total", expected))


def test_global_row_number_in_descending_order(rows):
    actual = ordered.with_row_number(rows, [], [F.desc("id")], "place")
    assert_same_rows(actual, rows.withColumn("place", 1500 - F.col("id")))


@pytest.mark.parametrize("slice_by", [None, "shiftright(id, 5)"])
def test_preceding_max_and_previous_value(rows, slice_by):
    args = rows, ["key"], ["id"], F.col("value"), "found", slice_by and F.expr(slice_by)
    window = in_order().rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("value").over(window)
    prev_value = F.last("value", ignorenulls=True).over(window)
    assert_same_rows(
        ordered.with_preceding_max(*args), rows.withColumn("found", prev_max)
    )
    assert_same_rows(
        ordered.with_previous_value(*args), rows.withColumn("found", prev_value)
    )


def test_hot_key_is_split_across_slices(rows):
    sizes = ordered.range_slices(rows, ["key"], ["id"]).groupBy(ordered.SLICE).count()
    assert sizes.agg(F.max("count")).first()[0] < rows.count() / 5


def in_order():
    return Window.partitionBy("key").orderBy("id")
