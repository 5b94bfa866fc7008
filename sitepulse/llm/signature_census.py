"""Count how many signatures each document shares with other documents.

Most documents share too few to have a match and can be pruned before the similarity join. Hash
collisions can only inflate the count, so signatures can be truncated to four bytes within a shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.arrays import (
    segment_offsets,
    change_mask,
    mix64,
    segment_sums,
    unpack,
)
from sitepulse.llm.corpus import total_text_bytes
from sitepulse.llm.partenum import PartEnum
from sitepulse.llm.shards import ResultColumns, ShardingConfig, pack_columns
from sitepulse.llm.shingles import shingle_sets

_COUNTS_SCHEMA = (
    "doc_id long, home boolean, surplus long, n_shingles long, sum long, mixed_sum long"
)
_BYTES_PER_SIGNATURE = 6


def profile_sets(
    texts: DataFrame, width: int, scheme: PartEnum, sharding: ShardingConfig
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, a 128-bit ``digest`` and a ``may_link`` flag per shingle set."""
    job = _SignatureCountJob(
        width, scheme, sharding.shard_bytes // _BYTES_PER_SIGNATURE
    )
    counts = sharding.run(job, texts, total_text_bytes(texts), _COUNTS_SCHEMA)
    home_surplus, non_home_surplus = (
        F.sum(F.when(F.col("home") == h, F.col("surplus"))) for h in (True, False)
    )
    return counts.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"),
        F.struct(F.bit_xor("sum"), F.bit_xor("mixed_sum")).alias("digest"),
        (F.greatest(home_surplus, non_home_surplus) >= 0).alias("may_link"),
    )


@dataclass(frozen=True)
class _Sightings:
    """Signature occurrences and their document ids. ``counted`` marks those already counted as shared."""

    route: np.ndarray
    key: np.ndarray
    doc_id: np.ndarray
    home: np.ndarray
    counted: np.ndarray

    def routes(self) -> np.ndarray:
        return self.route

    def parcels(
        self, order: np.ndarray, bounds: np.ndarray, is_last_hop: bool
    ) -> Iterator[bytes]:
        route = np.zeros(len(self.route), np.uint8) if is_last_hop else self.route
        return pack_columns(
            [route, self.key, self.doc_id, self.home, self.counted], order, bounds
        )

    def settled(self) -> tuple["_Sightings", ResultColumns]:
        """Deduplicate by signature and count each document's newly shared signatures."""
        signatures = self.route.astype(np.uint64) << 32 | self.key
        order = np.argsort(signatures)
        is_first = change_mask(signatures[order])
        is_shared, keep_mask = np.zeros((2, len(order)), bool)
        is_shared[order[~(is_first & np.roll(is_first, -1))]] = True
        keep_mask[order[is_first]] = True

        newly_shared = np.flatnonzero(is_shared & ~self.counted)
        newly_shared = newly_shared[
            np.lexsort([self.home[newly_shared], self.doc_id[newly_shared]])
        ]
        group_starts = np.flatnonzero(
            change_mask(self.doc_id[newly_shared], self.home[newly_shared])
        )
        first_rows = newly_shared[group_starts]
        counts = np.diff(group_starts, append=len(newly_shared))
        deduplicated_columns = (
            c[keep_mask] for c in (self.route, self.key, self.doc_id, self.home)
        )
        return (
            _Sightings(*deduplicated_columns, (self.counted | is_shared)[keep_mask]),
            _surplus_results(self.doc_id[first_rows], self.home[first_rows], counts),
        )


@dataclass(frozen=True)
class _SignatureCountJob:
    """A sharded job whose ``surplus`` values sum to the shared signature count minus the required count."""

    width: int
    scheme: PartEnum
    block_signatures: int

    def start(
        self, documents: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[_Sightings, ResultColumns]]:
        occurrences, results = [], []
        for batch in documents:
            for rows, shingles, sizes in shingle_sets(batch["text"], self.width):
                doc_ids = batch["doc_id"][rows].to_numpy()
                signatures = self.scheme.sign(shingles, sizes)
                route_and_key = (signatures.value >> 32).astype(
                    np.uint32
                ), signatures.value.astype(np.uint32)
                doc_columns = (
                    doc_ids[signatures.set_no][signatures.entry],
                    signatures.home[signatures.entry],
                )
                occurrences.append(
                    (
                        *route_and_key,
                        *doc_columns,
                        np.zeros(len(signatures.entry), bool),
                    )
                )
                results.append(
                    _surplus_results(
                        doc_ids[signatures.set_no], signatures.home, -signatures.overlap
                    )
                )
                results.append(_size_and_digest_results(doc_ids, shingles, sizes))
                if (
                    sum(len(columns[0]) for columns in occurrences + results)
                    >= self.block_signatures
                ):
                    yield _resolve_occurrences(occurrences, results)
                    occurrences, results = [], []
        if results:
            yield _resolve_occurrences(occurrences, results)

    def combine(self, payloads: list[bytes]) -> tuple[_Sightings, ResultColumns]:
        return _resolve_occurrences([unpack(payload) for payload in payloads], [])

    def finish(self, payloads: list[bytes]) -> ResultColumns:
        return self.combine(payloads)[1]

    def condense(self, results: ResultColumns) -> ResultColumns:
        order = np.lexsort([results[1], results[0]])
        doc_ids, home, *metrics = (column[order] for column in results)
        starts = np.flatnonzero(change_mask(doc_ids, home))
        return (
            doc_ids[starts],
            home[starts],
            *(np.add.reduceat(values, starts) for values in metrics),
        )


def _resolve_occurrences(
    occurrences: list, results: list[ResultColumns]
) -> tuple[_Sightings, ResultColumns]:
    deduplicated, shared_counts = _Sightings(
        *map(np.concatenate, zip(*occurrences))
    ).settled()
    return deduplicated, [
        np.concatenate(parts) for parts in zip(*results, shared_counts)
    ]


def _surplus_results(
    doc_ids: np.ndarray, home: np.ndarray, surplus: np.ndarray
) -> ResultColumns:
    return doc_ids, home, surplus, *np.zeros((3, len(doc_ids)), np.int64)


def _size_and_digest_results(
    doc_ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray
) -> ResultColumns:
    """Return each set's size and digest. Empty sets get a negative surplus so that they never link."""
    sums = (
        segment_sums(v, segment_offsets(sizes)).view(np.int64)
        for v in (shingles, mix64(shingles))
    )
    return (
        doc_ids,
        np.ones(len(doc_ids), bool),
        np.where(sizes > 0, 0, -1),
        sizes,
        *sums,
    )
