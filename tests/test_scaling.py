"""Checks on small datasets for the optimizations that keep jobs fast on large, skewed input."""

import pytest
from pyspark.sql import functions as F

from sitepulse.cli import get_builtin_queries
from sitepulse.operators.blocks import pack_groups
from sitepulse.operators.prepare import points
from sitepulse.plans.common import read_sensor_readings
from tests.support import get_executed_plan


def test_skewed_key_with_duplicates_is_packed_into_bounded_blocks_without_row_loss(
    spark,
):
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id % 500) AS key", "7 AS value"
    )
    block_sizes_df = pack_groups(skewed_df, ["key"], ["value"], 1000).select(
        "key", F.size("block").alias("n")
    )
    assert block_sizes_df.agg(F.sum("n"), F.count_if(F.col("key") == -1)).first() == (
        30_000,
        10,
    )
    assert block_sizes_df.agg(F.max("n")).first()[0] < 1200


def test_filtering_points_casts_each_measure_once_and_prunes_unused_columns(
    spark, odd_tables
):
    plan = get_executed_plan(
        points(read_sensor_readings(spark, odd_tables))
        .filter("site_id = 1")
        .select("temp")
    )
    assert plan.count("try_cast(") == 5
    assert "EqualTo(site_id,1)" in plan and "device" not in plan


@pytest.mark.parametrize("name", ["preview_results", "farthest_readings"])
def test_top_n_limit_is_applied_before_shuffle(spark, odd_tables, name):
    assert "row_number(), 20, Partial" in get_executed_plan(
        get_builtin_queries()[name](spark, odd_tables)
    )


@pytest.mark.parametrize(
    "name",
    [
        "type_readings",
        "prepare_readings",
        "fill_missing_measures",
        "assign_clusters",
        "range_filter_specs",
    ],
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, odd_tables, name):
    plan = get_executed_plan(get_builtin_queries()[name](spark, odd_tables))
    assert "Exchange" not in plan and "Python" not in plan
