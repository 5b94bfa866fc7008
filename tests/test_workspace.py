"""Test the shared workspace folder, checkpoints and join strategies for inputs of unknown size."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sitepulse import workspace
from sitepulse.session import temporary_settings
from tests.support import get_executed_plan


def test_temp_paths_and_checkpoints_use_configured_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert workspace.new_temp_path(spark, "job").startswith(f"{checkpoint_dir}/job-")
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_lookup_uses_broadcast_join_when_small_and_skew_join_when_large(
    spark, monkeypatch
):
    skewed_df = spark.range(60_000).withColumn(
        "key", F.expr("if(id % 2 = 0, 0, id % 1000)")
    )
    counts_df = skewed_df.groupBy("key").count()
    assert "BroadcastHashJoin" in get_executed_plan(
        skewed_df.join(workspace.lookup(counts_df), "key")
    )

    monkeypatch.setattr(workspace, "BROADCAST_BYTES", 1000)
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with temporary_settings(spark, skew_join_conf):
        plan = get_executed_plan(skewed_df.join(workspace.lookup(counts_df), "key"))
    assert "SortMergeJoin(skew=true)" in plan and "Broadcast" not in plan


def test_checkpoint_size_is_computed_without_extra_job(spark):
    df = spark.range(10, 100).withColumn("name", F.lit("é"))
    sc = spark.sparkContext
    sc.setJobGroup("measuring", "")
    try:
        checkpoint = workspace.checkpoint_with_size(df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("measuring")) == 1
    assert checkpoint.n_bytes == 90 * (len("{10, é}".encode()) + 2 * 8)
    assert checkpoint.rows.collect() == df.collect()


def test_checkpoint_is_empty_only_when_it_has_no_rows(spark):
    duplicates_df = spark.range(9).groupBy("id").count().filter("count > 1")
    for df in (
        spark.range(0),
        spark.range(9).limit(0),
        duplicates_df.join(spark.range(5), "id"),
    ):
        assert workspace.checkpoint_with_size(df).empty
    assert not workspace.checkpoint_with_size(spark.sql("SELECT NULL AS key")).empty


def test_temporary_settings_are_restored(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.files.maxRecordsPerFile": 5,
    }
    original_conf = spark.conf.getAll
    with temporary_settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.getAll == original_conf
