"""Find LSH bucket collisions between vectors without materializing a row per probe.

Each vector generates dozens of probes, and very few collide. Probes are shuffled as packed payloads
and only colliding ones become rows. Vectors with no collisions never leave their partition.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sitepulse.llm.arrays import change_mask, unpack
from sitepulse.llm.cross_polytope import CrossPolytope, unit_vectors
from sitepulse.llm.shards import ResultColumns, ShardingConfig, pack_columns

_BYTES_PER_PROBE = 10
_HASHED_VALUES = 1 << 16


def find_candidate_probes(
    vectors: DataFrame, num_vectors: int, lsh: CrossPolytope, sharding: ShardingConfig
) -> DataFrame:
    """Return the ``id``, bucket ``key`` and ``home`` flag of each probe that may yield a candidate.

    ``vectors`` has about ``num_vectors`` rows, each with a unique ``id`` and a finite, non-zero
    ``value``. ``home`` marks a probe of the vector's primary bucket.
    """
    job = _BucketCountJob(lsh, sharding.shard_bytes // _BYTES_PER_PROBE)
    estimated_bytes = num_vectors * lsh.tables * lsh.probes * _BYTES_PER_PROBE
    doc_vectors = vectors.withColumnRenamed("id", "doc_id")
    return sharding.run(
        job, doc_vectors, estimated_bytes, "id long, key long, home boolean"
    )


@dataclass(frozen=True)
class _Probes:
    """A columnar batch of probes. A ``reported`` probe represents its bucket's emitted probes."""

    id: np.ndarray
    key: np.ndarray
    home: np.ndarray
    reported: np.ndarray

    @classmethod
    def joined(cls, parts: Iterable[ResultColumns]) -> "_Probes":
        return cls(*map(np.concatenate, zip(*parts)))

    def routes(self) -> np.ndarray:
        return self.key.view(np.uint64)

    def parcels(
        self, order: np.ndarray, bounds: np.ndarray, is_last_shuffle: bool
    ) -> Iterator[bytes]:
        return pack_columns(
            [self.id, self.key, self.home, self.reported], order, bounds
        )

    def settled(self, complete: bool = False) -> tuple["_Probes", ResultColumns]:
        """Return one representative probe per bucket and the colliding probes not yet emitted.

        A bucket with no ``home`` probe yields no candidates, but can only be pruned once complete.
        """
        order = np.argsort(self.key, kind="stable")
        bucket_starts = np.flatnonzero(change_mask(self.key[order]))
        bucket_sizes = np.diff(bucket_starts, append=len(order))
        has_home_probe = np.logical_or.reduceat(self.home[order], bucket_starts)
        is_candidate = (bucket_sizes > 1) & (has_home_probe | (not complete))
        collision_idx = order[np.repeat(is_candidate, bucket_sizes)]
        emit_idx = collision_idx[~self.reported[collision_idx]]

        home = self.home.copy()
        reported = self.reported.copy()
        home[order[bucket_starts]], reported[collision_idx] = has_home_probe, True
        first_idx = np.sort(order[bucket_starts])
        return (
            _Probes(
                self.id[first_idx],
                self.key[first_idx],
                home[first_idx],
                reported[first_idx],
            ),
            (self.id[emit_idx], self.key[emit_idx], self.home[emit_idx]),
        )


@dataclass(frozen=True)
class _BucketCountJob:
    hashing: CrossPolytope
    block_probes: int

    def start(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[_Probes, ResultColumns]]:
        buffer, chunk_size = [], max(1, _HASHED_VALUES // self.hashing.dimensions)
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                buffer.append(self._probes(batch[start : start + chunk_size]))
                if sum(len(columns[0]) for columns in buffer) >= self.block_probes:
                    yield _Probes.joined(buffer).settled()
                    buffer = []
        if buffer:
            yield _Probes.joined(buffer).settled()

    def combine(self, payloads: list[bytes]) -> tuple[_Probes, ResultColumns]:
        return _Probes.joined(map(unpack, payloads)).settled()

    def finish(self, payloads: list[bytes]) -> ResultColumns:
        return _Probes.joined(map(unpack, payloads)).settled(complete=True)[1]

    def condense(self, results: ResultColumns) -> ResultColumns:
        return results

    def _probes(self, vectors: pa.RecordBatch) -> ResultColumns:
        keys = self.hashing.buckets(*unit_vectors(vectors["value"]))
        ids = np.repeat(vectors["doc_id"].to_numpy(), keys[0].size)
        home = np.arange(keys.size) % keys.shape[2] == 0
        return ids, keys.ravel().view(np.int64), home, np.zeros(keys.size, bool)
