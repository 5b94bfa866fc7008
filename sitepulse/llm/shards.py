"""A batched shuffle for jobs that emit too many small entries to use one row per entry.

Each task pre-aggregates the entries of a block of documents and sends one packed binary payload
to each shard. With very many shards the payloads would shrink to single entries, so they are then
shuffled in several hops and combined again after each. Even a hot key that occurs in a third of
all documents therefore reaches any shard only a bounded number of times. The per-shard results
are then grouped by document using the same mechanism.
"""

import math
import random
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType

from sitepulse.llm.arrays import change_mask, mix64, pack, release_unused_memory, unpack

_PAYLOAD_SCHEMA = "shard long, is_finding boolean, content binary"
# There are fewer results than entries, so one reducer collects the results of this many shards.
_SHARDS_PER_REDUCER = 4
_RESULTS_PER_BLOCK = 1 << 18

ResultColumns = Sequence[np.ndarray]


class Entries(Protocol):
    def routes(self) -> np.ndarray:
        """Return an unsigned routing hash per entry. Equal hashes go to the same shard."""

    def parcels(
        self, order: np.ndarray, bounds: np.ndarray, is_last_hop: bool
    ) -> Iterable[bytes]:
        """Serialise the entries ``order[bounds[i]:bounds[i + 1]]`` into one payload for each ``i``.

        Routing hashes are not needed after the last hop.
        """


class ShardedJob(Protocol):
    """A job whose steps may each resolve some entries into result columns, ``doc_id`` first."""

    def start(
        self, documents: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Entries, ResultColumns]]:
        """Yield blocks of entries from documents sorted by ascending id."""

    def combine(self, payloads: list[bytes]) -> tuple[Entries, ResultColumns]:
        """Merge the payloads received by an intermediate shard."""

    def finish(self, payloads: list[bytes]) -> ResultColumns:
        """Reduce a final shard, whose payloads contain all remaining entries for its keys."""

    def condense(self, results: ResultColumns) -> ResultColumns:
        """Aggregate per-document results into fewer, equivalent rows."""


@dataclass(frozen=True)
class ShardingConfig:
    """Text bytes per shard and maximum payloads per block. Neither affects the results."""

    shard_bytes: int = 4 << 20
    fan_out: int = 4096

    def run(
        self, job: ShardedJob, texts: DataFrame, text_bytes: int, schema: str
    ) -> DataFrame:
        """Run ``job`` on ``texts`` and return its aggregated results. Document ids must be unique."""
        n_shards = text_bytes / self.shard_bytes
        column_names = DataType.fromDDL(schema).names
        key_shuffle = self._network(job, n_shards)
        doc_shuffle = self._network(
            _GroupByDocumentJob(job.condense), n_shards / _SHARDS_PER_REDUCER
        )

        def emit_results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return doc_shuffle.start(key_shuffle.finish(batches))

        def to_output_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                pa.record_batch(list(results), column_names)
                for results in doc_shuffle.finish(batches)
            )

        # Sort the input so that a retried task produces the same blocks as the original attempt.
        entry_payloads = texts.sortWithinPartitions("doc_id").mapInArrow(
            key_shuffle.start, _PAYLOAD_SCHEMA
        )
        result_payloads = key_shuffle.carry(entry_payloads).mapInArrow(
            emit_results, _PAYLOAD_SCHEMA
        )
        return doc_shuffle.carry(result_payloads).mapInArrow(to_output_batches, schema)

    def _network(self, job: ShardedJob, n_shards: float) -> "_Network":
        n_shards = max(1, math.ceil(n_shards))
        n_hops = max(1, math.ceil(math.log(n_shards, self.fan_out)))
        return _Network(job, math.ceil(n_shards ** (1 / n_hops)), n_hops)


@dataclass(frozen=True)
class _ResultEntries:
    """Result columns wrapped as shuffle entries keyed by ``doc_id``."""

    columns: ResultColumns

    def routes(self) -> np.ndarray:
        return mix64(self.columns[0].view(np.uint64))

    def parcels(
        self, order: np.ndarray, bounds: np.ndarray, is_last_hop: bool
    ) -> Iterator[bytes]:
        return pack_columns(self.columns, order, bounds)


@dataclass(frozen=True)
class _GroupByDocumentJob:
    """A sharded job that groups results by document."""

    condense: Callable[[ResultColumns], ResultColumns]

    def start(
        self, result_blocks: Iterator[ResultColumns]
    ) -> Iterator[tuple[_ResultEntries, ResultColumns]]:
        buffer = []
        for results in result_blocks:
            buffer.append(results)
            if sum(len(columns[0]) for columns in buffer) >= _RESULTS_PER_BLOCK:
                yield _ResultEntries(self._merged(buffer)), ()
                buffer = []
        if buffer:
            yield _ResultEntries(self._merged(buffer)), ()

    def combine(self, payloads: list[bytes]) -> tuple[_ResultEntries, ResultColumns]:
        return _ResultEntries(self.finish(payloads)), ()

    def finish(self, payloads: list[bytes]) -> ResultColumns:
        return self._merged(map(unpack, payloads))

    def _merged(self, parts: Iterable[ResultColumns]) -> ResultColumns:
        return self.condense([np.concatenate(columns) for columns in zip(*parts)])


@dataclass(frozen=True)
class _Network:
    """A multi-hop shuffle. Shard ids have one digit per hop, which that hop sets from the entry's hash."""

    job: ShardedJob
    base: int
    hops: int

    def start(self, inputs: Iterator) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        rng = random.Random(TaskContext.get().partitionId())
        for entries, results in self.job.start(inputs):
            yield self._send(entries, results, rng.randrange(self.base**self.hops), 0)

    def carry(self, payloads: DataFrame) -> DataFrame:
        for hop in range(1, self.hops):
            payloads = _partition_by_shard(payloads).mapInArrow(
                partial(self._forward, hop), _PAYLOAD_SCHEMA
            )
        return _partition_by_shard(payloads)

    def finish(self, batches: Iterator[pa.RecordBatch]) -> Iterator[ResultColumns]:
        for (_, is_result), payloads in _group_payloads_by_shard(batches):
            yield from (
                map(unpack, payloads) if is_result else [self.job.finish(payloads)]
            )

    def _forward(
        self, hop: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for (shard, is_result), payloads in _group_payloads_by_shard(batches):
            if is_result:
                yield _to_payload_batch(
                    [(shard, True, payload) for payload in payloads]
                )
            else:
                yield self._send(*self.job.combine(payloads), shard, hop)

    def _send(
        self, entries: Entries, results: ResultColumns, source_shard: int, hop: int
    ) -> pa.RecordBatch:
        stride = self.base**hop
        digits = (entries.routes() // stride % self.base).astype(
            np.min_scalar_type(self.base)
        )
        order = np.argsort(digits, kind="stable")
        group_starts = np.flatnonzero(change_mask(digits[order]))
        digit_deltas = (
            digits[order[group_starts]].astype(np.int64)
            - source_shard // stride % self.base
        )
        payloads = entries.parcels(
            order, np.append(group_starts, len(order)), hop == self.hops - 1
        )
        rows = [
            (source_shard + delta * stride, False, p)
            for delta, p in zip(digit_deltas.tolist(), payloads)
        ]
        return _to_payload_batch(
            [*rows, (source_shard, True, pack(*results))] if results else rows
        )


def pack_columns(
    columns: ResultColumns, order: np.ndarray, bounds: np.ndarray
) -> Iterator[bytes]:
    """Reorder columnar entries and serialise them into one payload per range in ``bounds``."""
    sorted_columns = [values[order] for values in columns]
    return (
        pack(*(values[start:end] for values in sorted_columns))
        for start, end in pairwise(bounds)
    )


def _partition_by_shard(payloads: DataFrame) -> DataFrame:
    return payloads.repartition("shard").sortWithinPartitions("shard", "is_finding")


def _to_payload_batch(rows: list[tuple[int, bool, bytes]]) -> pa.RecordBatch:
    row_type = pa.struct(
        {"shard": pa.int64(), "is_finding": pa.bool_(), "content": pa.binary()}
    )
    return pa.RecordBatch.from_struct_array(pa.array(rows, row_type))


def _group_payloads_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, list[bytes]]]:
    """Group payloads by ``(shard, is_finding)``, sorted so that arrival order does not matter."""
    rows = (
        row
        for batch in batches
        for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
    )
    for group_key, group in groupby(rows, itemgetter(0, 1)):
        yield group_key, sorted(payload.as_py() for _, _, payload in group)
