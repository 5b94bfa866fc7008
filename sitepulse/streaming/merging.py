"""Helpers for merging a micro-batch with stored rows by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.sources.deliveries import Delivery, DeliveryStore, Table
from sitepulse.workspace import checkpoint, lookup


def union_stored_matches(
    store: DeliveryStore, table: Table, df: DataFrame, range_key: str | None = None
) -> DataFrame:
    """Union ``df`` with the rows of ``table`` that have a matching key."""
    if store.last_number() < 0:
        return df
    df = checkpoint(df)
    return df.unionByName(read_stored_matches(store, table, df, table.keys, range_key))


def exclude_existing_keys(
    store: DeliveryStore,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    range_key: str,
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not yet in ``table``."""
    if store.last_number() < 0:
        return df
    df = checkpoint(df)
    existing_keys = read_stored_matches(store, table, df, keys, range_key).select(*keys)
    return df.join(lookup(existing_keys), list(keys), "left_anti")


def read_stored_matches(
    store: DeliveryStore,
    table: Table,
    df: DataFrame,
    keys: Sequence[str],
    range_key: str | None = None,
) -> DataFrame:
    """Read the rows of ``table`` that match ``df`` on ``keys``.

    ``df`` should already be materialized. Only the buckets for its sites are read. ``range_key``
    names a key column that increases over time; its min/max range is pushed down to the scan to
    skip older files.
    """
    if store.last_number() < 0:
        return store.read(table)
    range_filter = None
    if range_key:
        range_filter = F.col(range_key).between(
            *df.agg(F.min(range_key), F.max(range_key)).first()
        )
    input_keys = lookup(df.select(*keys).distinct())
    return (
        store.near(df)
        .read(table, where=range_filter)
        .join(input_keys, list(keys), "left_semi")
    )


def upsert_totals(
    delivery: Delivery, table: Table, increments: DataFrame, range_key: str
) -> None:
    """Upsert ``increments`` into ``table``, adding each non-key column to its stored total."""
    totals = (
        F.sum(name).alias(name) for name in increments.columns if name not in table.keys
    )
    combined = union_stored_matches(delivery.store, table, increments, range_key)
    delivery.write(table, combined.groupBy(*table.keys).agg(*totals))
