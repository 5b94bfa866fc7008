"""Stores: atomic deliveries, upserts by key, and snapshot isolation for readers."""

from dataclasses import replace
from pathlib import Path

import pytest

from sitepulse.operators.models import get_latest_models
from sitepulse.schema import SET_KEY
from sitepulse.sources import deliveries
from sitepulse.sources.deliveries import Table
from sitepulse.sources.model_store import MODELS, upsert_models
from sitepulse.sources.result_store import RESULTS, read_results, replace_results
from sitepulse.sources.tables import read_table
from sitepulse.streaming.merging import upsert_totals
from tests.support import assert_same_rows, get_executed_plan, to_sorted_tuples

APPEND_TABLE = Table("log", "key int, value int")
UPSERT_TABLE = Table("current", "key int, value int", keys=("key",))


def deliver(store, rows, number=None):
    with store.delivery(number) as delivery:
        for table in (APPEND_TABLE, UPSERT_TABLE):
            delivery.write(
                table, store.spark.createDataFrame(rows, table.schema).coalesce(1)
            )


def test_upsert_replaces_all_rows_with_same_key(store):
    assert (
        store.read(UPSERT_TABLE).columns == ["key", "value"]
        and store.read(UPSERT_TABLE).isEmpty()
    )
    deliver(store, [(1, 10), (1, 11), (2, 20)])
    deliver(store, [(1, 12), (3, 30)])
    deliver(store, [])
    assert to_sorted_tuples(store.read(UPSERT_TABLE)) == [(1, 12), (2, 20), (3, 30)]
    assert to_sorted_tuples(store.read(UPSERT_TABLE, as_of=0)) == [
        (1, 10),
        (1, 11),
        (2, 20),
    ]
    assert (
        store.read(APPEND_TABLE).count()
        == store.read_history(UPSERT_TABLE).count()
        == 5
    )


def test_failed_delivery_is_not_visible_to_readers(spark, store):
    deliver(store, [(1, 10)])
    with pytest.raises(ZeroDivisionError), store.delivery() as delivery:
        delivery.write(
            UPSERT_TABLE, spark.createDataFrame([(1, 99)], UPSERT_TABLE.schema)
        )
        assert to_sorted_tuples(store.read(UPSERT_TABLE)) == [(1, 10)]
        raise ZeroDivisionError
    deliver(store, [(2, 20)])
    assert store.last_number() == 1
    assert to_sorted_tuples(store.read(UPSERT_TABLE)) == [(1, 10), (2, 20)]


def test_committed_delivery_cannot_be_overwritten(store):
    deliver(store, [(1, 10)])
    with pytest.raises(FileExistsError):
        deliver(store, [(1, 99)], number=0)
    assert to_sorted_tuples(store.read(APPEND_TABLE)) == [(1, 10)]


def test_compaction_limits_deliveries_scanned_and_preserves_snapshots(store):
    store = replace(store, compact_after=3)
    expected = {}
    snapshots = []
    for step in range(8):
        deliver(store, [(step % 5, step)])
        expected[step % 5] = step
        snapshots.append((store.read(UPSERT_TABLE), sorted(expected.items())))
    for snapshot_df, expected_rows in snapshots:
        assert to_sorted_tuples(snapshot_df) == expected_rows
        assert len({path.split("/table=")[0] for path in snapshot_df.inputFiles()}) <= 3


def test_delivery_reads_and_rewrites_only_affected_site_bucket(spark, store):
    table = Table(
        "sums", "site_id bigint, slot bigint, n bigint", keys=("site_id", "slot")
    )
    store, root = replace(store, compact_after=3), Path(store.root)
    with store.delivery() as delivery:
        delivery.write(
            table, spark.range(20).selectExpr("id AS site_id", "0 AS slot", "1 AS n")
        )
    for step in range(1, 40):
        site_df = spark.range(1, numPartitions=1).selectExpr(
            "7 site_id", f"{step} slot", "1 n"
        )
        with store.delivery() as delivery:
            delivery.write(table, site_df)
    with store.delivery() as delivery:
        upsert_totals(delivery, table, site_df, "slot")

    scanned_dirs = {
        Path(path).parent for path in store.near(site_df).read(table).inputFiles()
    }
    written_dirs = list(root.glob("delivery=[1-9]*/*/bucket=*"))
    assert len({folder.name for folder in [*scanned_dirs, *written_dirs]}) == 1
    assert len(scanned_dirs) <= 6
    assert spark.read.parquet(*map(str, written_dirs)).count() <= 4 * (20 + 40)
    assert store.read(table).groupBy().sum("n").first()[0] == 20 + 40


def test_results_round_trip_through_json_lines(spark, store, odd_tables):
    results = read_table(spark, odd_tables, "scored_readings").drop("result_id")
    for _ in range(2):
        with store.delivery() as delivery:
            replace_results(delivery, results)
        assert_same_rows(store.read(RESULTS).select(results.columns), results)
    assert "PartitionFilters: [isnotnull(folder" in get_executed_plan(
        read_results(store, ["model_2"])
    )


def test_json_upsert_key_lookup_reads_only_parquet(spark, store, monkeypatch):
    table = replace(UPSERT_TABLE, file_format="json")
    expected = {}
    scanned_files = []
    monkeypatch.setattr(
        deliveries, "lookup", lambda df: scanned_files.extend(df.inputFiles()) or df
    )
    for step in range(8):
        with replace(
            store, compact_after=3, compressed=step % 2 == 0
        ).delivery() as delivery:
            delivery.write(
                table, spark.sql(f"SELECT {step % 5} AS key, {step} AS value")
            )
        expected[step % 5] = step
        assert to_sorted_tuples(store.read(table)) == sorted(expected.items())
    assert {Path(path).suffix for path in scanned_files} == {".parquet"}


def test_json_upsert_works_without_key_index(spark, store, monkeypatch):
    table = replace(UPSERT_TABLE, file_format="json")
    with monkeypatch.context() as patch:
        patch.setattr(Table, "lists_keys", False)
        for value in range(2):
            with store.delivery() as delivery:
                delivery.write(table, spark.sql(f"SELECT 1 AS key, {value} AS value"))
    assert to_sorted_tuples(store.read(table)) == [(1, 1)]


def test_model_upserts_are_idempotent_and_order_independent(spark, store, odd_tables):
    versions = read_table(spark, odd_tables, "saved_models")
    for predicate in ("model_id % 2 = 1", "model_id % 2 = 0", "model_id < 3"):
        upsert_models(store, versions.filter(predicate))
    assert_same_rows(
        store.read(MODELS),
        get_latest_models(versions, SET_KEY).select(versions.columns),
    )
