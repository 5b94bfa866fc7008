"""Versioned storage for a job's output as a sequence of atomic commits, called deliveries.

Each job step writes both its results and its state to a hidden staging folder, which is then
renamed to ``delivery=<n>``::

    delivery=7/table=batches/part-...parquet
    delivery=7/table=results/bucket=3/folder=model_1/part-...json

Readers therefore never see partial writes, tables stay consistent with each other, and a retried
step can detect that it has already been committed. Nothing is overwritten or deleted, so readers
get snapshot isolation. Like Spark's streaming checkpoints, this requires a single writer per folder
and a file system with atomic renames.

Tables that jobs read back are bucketed by site, and each delivery has a manifest that lists the
folders of every bucket. A step reads only the buckets of its own sites, and compacts a bucket's
latest folders once enough have accumulated at the same level. Both write amplification and the
number of folders per bucket are thus logarithmic.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.numbers import all_of
from sitepulse.session import limit_listing_parallelism
from sitepulse.sources import filesystem
from sitepulse.sources.tables import compression_options, create_empty_df
from sitepulse.workspace import lookup

# Bucket count for a new store. Use several hundred for a large fleet.
BUCKETS_SETTING = "spark.sitepulse.siteBuckets"
DEFAULT_BUCKETS = 4
COMPACT_AFTER = 8

_CONTENTS = "_contents.json"
_KEYS = "-keys"
# A bucket's (folder, level) pairs, oldest first. The level counts the compactions of its rows.
Chain = list[tuple[str, int]]


@dataclass(frozen=True)
class Table:
    """A table definition. Writes append, or replace older rows by key if ``keys`` is set.

    A table is bucketed if it has keys or ``read_back`` is set. Its files are then sorted by the
    keys and by ``row_order``.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    file_format: str = "parquet"
    read_back: bool = False
    row_order: tuple[str, ...] = ()

    @property
    def in_buckets(self) -> bool:
        return self.read_back or bool(self.keys)

    @property
    def lists_keys(self) -> bool:
        """Whether a separate key index is stored, to avoid parsing every row to read the keys."""
        return bool(self.keys) and self.file_format == "json"


@dataclass(frozen=True)
class DeliveryStore:
    """A versioned table store. ``compressed`` gzips JSON output; reads accept either form."""

    spark: SparkSession
    root: str
    compact_after: int = COMPACT_AFTER
    only_buckets: frozenset[str] | None = None
    compressed: bool = False

    def holds(self, number: int) -> bool:
        return filesystem.exists(self.spark, f"{self.root}/delivery={number}")

    def last_number(self) -> int:
        """Return the latest delivery number, or -1 if there are no deliveries."""
        names = (
            name.partition("=")
            for name in filesystem.list_folder(self.spark, self.root)
        )
        return max(
            (int(number) for prefix, _, number in names if prefix == "delivery"),
            default=-1,
        )

    def number_for(self, batch_id: int) -> int:
        """Return a micro-batch's delivery number. That delivery exists once it is committed."""
        return batch_id + self._contents().get("extra", 0)

    def folders(self, name: str) -> str:
        """Return a glob pattern for a table's folders in all current and future deliveries."""
        return f"{self.root}/delivery=*/table={name}"

    def near(self, df: DataFrame) -> "DeliveryStore":
        """Return a view of the store that reads only the buckets of the sites in ``df``."""
        manifest = self._contents()
        if not manifest["tables"]:
            return self
        buckets = df.select(_bucket_id(manifest["buckets"])).distinct().collect()
        return replace(
            self, only_buckets=frozenset(f"bucket={bucket}" for (bucket,) in buckets)
        )

    def read(
        self, table: Table, as_of: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Read the table's latest snapshot, or its snapshot at delivery ``as_of``.

        ``where`` is applied before superseded rows are dropped, so it must only filter on keys.
        """
        return self.read_with_origin(table, as_of, where).drop("delivery", "stored_in")

    def read_with_origin(
        self, table: Table, as_of: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Like ``read``, but include each row's ``delivery`` and file name (``stored_in``)."""
        where = F.lit(True) if where is None else where
        if not table.in_buckets:
            df = self._scan(
                table, filesystem.glob(self.spark, self.folders(table.name))
            )
            return df.filter(
                where if as_of is None else where & (F.col("delivery") <= as_of)
            )
        chains = self._contents(as_of)["tables"].get(table.name, {})
        buckets = (
            chains.keys()
            if self.only_buckets is None
            else chains.keys() & self.only_buckets
        )
        return self._current(
            table, [chains[bucket] for bucket in sorted(buckets)], where
        )

    def read_history(self, table: Table) -> DataFrame:
        """Read every committed row, including superseded ones."""
        df = self._scan(table, filesystem.glob(self.spark, self.folders(table.name)))
        return df.drop("delivery", "stored_in")

    @contextmanager
    def delivery(self, number: int | None = None) -> Iterator["Delivery"]:
        """Stage writes and commit them atomically, by default under the next delivery number."""
        latest = self.last_number()
        number = latest + 1 if number is None else number
        folder = f"{self.root}/_draft-{uuid.uuid4().hex}"
        staged = Delivery(self, number, folder, self._contents(latest))
        filesystem.make_folder(self.spark, folder)
        yield staged
        filesystem.write_small_file(
            self.spark, f"{folder}/{_CONTENTS}", json.dumps(staged.contents)
        )
        filesystem.publish(self.spark, folder, f"{self.root}/delivery={number}")

    @contextmanager
    def extra_delivery(self) -> Iterator["Delivery"]:
        """Commit while the job is stopped, shifting later micro-batch delivery numbers by one."""
        with self.delivery() as staged:
            staged.contents["extra"] = staged.contents.get("extra", 0) + 1
            yield staged

    def _contents(self, as_of: int | None = None) -> dict:
        number = self.last_number() if as_of is None else as_of
        if number < 0:
            n_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
            return {"buckets": n_buckets, "tables": {}}
        path = f"{self.root}/delivery={number}/{_CONTENTS}"
        return json.loads(filesystem.read_small_file(self.spark, path))

    def _current(
        self, table: Table, chains: Sequence[Chain], where: Column
    ) -> DataFrame:
        def get_paths(start: int) -> list[str]:
            return [
                f"{self.root}/{folder}"
                for chain in chains
                for folder, _ in chain[start:]
            ]

        df = self._scan(table, get_paths(0)).filter(where)
        if table.keys and (newer_paths := get_paths(1)):
            return _drop_superseded_rows(
                df, self._scan_keys(table, newer_paths).filter(where), table.keys
            )
        return df

    def _scan_keys(self, table: Table, paths: list[str]) -> DataFrame:
        """Scan the key indexes of these folders, falling back to the data if any is missing."""
        index_paths = [f"{_KEYS}/".join(path.rsplit("/", 1)) for path in paths]
        if table.lists_keys and all(
            filesystem.exists(self.spark, path) for path in index_paths
        ):
            return self._scan(replace(table, file_format="parquet"), index_paths)
        return self._scan(table, paths)

    def _scan(self, table: Table, paths: list[str]) -> DataFrame:
        """Scan paths, taking ``delivery`` from ``came_with`` if compacted, else from the path."""
        if not paths:
            return create_empty_df(
                self.spark, f"{table.schema}, delivery bigint, stored_in string"
            )
        empty_df = create_empty_df(
            self.spark, f"{table.schema}, delivery bigint, came_with bigint"
        )
        with limit_listing_parallelism(self.spark):
            df = self.spark.read.load(
                paths, table.file_format, empty_df.schema, basePath=self.root
            )
        return df.select(
            *empty_df.columns[:-2],
            F.coalesce("came_with", "delivery").alias("delivery"),
            F.col("_metadata.file_name").alias("stored_in"),
        )


@dataclass(frozen=True)
class Delivery:
    """The staged writes of one job step. ``contents`` is the store's manifest after the commit."""

    store: DeliveryStore
    number: int
    root: str
    contents: dict

    def folder(self, name: str) -> str:
        return f"{self.root}/table={name}"

    def write(self, table: Table, df: DataFrame) -> None:
        """Write ``df`` using the table's schema. Call at most once per table and delivery."""
        schema = create_empty_df(self.store.spark, table.schema).schema
        df = df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
        if not table.in_buckets:
            self._save(table, table.name, df, list(table.partition_by))
            return
        chains = self.contents["tables"].setdefault(table.name, {})
        new_folders = self._write_buckets(table, table.name, df)
        self._merge(
            table, {bucket: chains.setdefault(bucket, []) for bucket in new_folders}
        )
        for bucket, folder in new_folders.items():
            chains[bucket].append((folder, 0))

    def written(self, table: Table) -> DataFrame:
        """Read a table's staged rows. The result is valid only until the delivery is committed."""
        df = self.store.spark.read.load(
            self.folder(table.name), table.file_format, table.schema
        )
        return df.drop("bucket")

    def _save(
        self, table: Table, name: str, df: DataFrame, partition_cols: list[str]
    ) -> None:
        options = compression_options(table.file_format, self.store.compressed)
        df.write.save(
            self.folder(name), table.file_format, partitionBy=partition_cols, **options
        )

    def _write_buckets(self, table: Table, name: str, df: DataFrame) -> dict[str, str]:
        """Write ``df`` by bucket and return the post-commit folder of each non-empty bucket."""
        by_site = table.read_back or "site_id" in table.keys
        df = df.withColumn(
            "bucket", _bucket_id(self.contents["buckets"]) if by_site else F.lit(0)
        )
        partition_cols = ["bucket", *table.partition_by]
        sort_cols = dict.fromkeys([*partition_cols, *table.keys, *table.row_order])
        self._save(table, name, df.sortWithinPartitions(*sort_cols), partition_cols)
        # A table's first write supersedes no rows, so it needs no key index.
        if table.lists_keys and self.contents["tables"][table.name]:
            index_cols = {*partition_cols, *table.keys, "came_with"}
            keys_df = df.select(
                [column for column in df.columns if column in index_cols]
            ).distinct()
            keys_df.write.parquet(self.folder(name + _KEYS), partitionBy=partition_cols)
        return {
            bucket: f"delivery={self.number}/table={name}/{bucket}"
            for bucket in filesystem.list_folder(self.store.spark, self.folder(name))
            if bucket.startswith("bucket=")
        }

    def _merge(self, table: Table, chains: dict[str, Chain]) -> None:
        to_compact = {
            bucket: _select_folders_to_compact(chain, self.store.compact_after)
            for bucket, chain in chains.items()
        }
        if any(to_compact.values()):
            df = self.store._current(table, list(to_compact.values()), F.lit(True))
            df = df.drop("stored_in").withColumnRenamed("delivery", "came_with")
            for bucket, folder in self._write_buckets(
                table, f"{table.name}-merged", df
            ).items():
                source_folders = to_compact[bucket]
                chains[bucket][-len(source_folders) :] = [
                    (folder, source_folders[0][1] + 1)
                ]


def _bucket_id(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(F.col("site_id").cast("bigint")), F.lit(n_buckets))


def _select_folders_to_compact(chain: Chain, size: int) -> Chain:
    """Select level 0 once it has ``size`` folders, plus higher levels that would fill in turn."""
    levels, target_level = [level for _, level in chain], 0
    while levels.count(target_level) + (target_level > 0) >= max(size, 2):
        target_level += 1
    return [(folder, level) for folder, level in chain if level < target_level]


def _drop_superseded_rows(
    df: DataFrame, updates_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    latest_df = updates_df.groupBy(
        *(F.col(key).alias(f"newest_{key}") for key in keys)
    ).agg(F.max("delivery").alias("newest_delivery"))
    keys_match = all_of(F.col(key) == F.col(f"newest_{key}") for key in keys)
    is_superseded = keys_match & (F.col("delivery") < F.col("newest_delivery"))
    return df.join(lookup(latest_df), is_superseded, "left_anti")
