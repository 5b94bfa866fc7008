"""Drop boilerplate lines by probing a sharded minimal perfect hash instead of joining lines.

A line's **key** is the line with ASCII whitespace trimmed and ASCII letters lowercased. Only
128-bit hashes of keys are shuffled. Each shard maps its distinct hashes to slots with a perfect
hash, and stores a fingerprint, a count and a document id per slot in flat arrays.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.arrays import change_mask, pack, unpack
from sitepulse.llm.corpus import (
    broadcast_object,
    deduplicate_by_id,
    set_default_arrow_batch_size,
    unique_column_name,
    expand_struct,
)
from sitepulse.llm.perfect_hash import PerfectHash
from sitepulse.llm.text_blocks import text_slices
from sitepulse.workspace import BROADCAST_BYTES, checkpoint, lookup

SHARD_LINES = 1 << 18

_KEY_SCHEMA = "doc_id long, line_nos array<int>, address long, fingerprint long"
_SHARD_SCHEMA = "shard long, arrays binary, n_bytes long, load long"
_CLEANED_SCHEMA = "text binary, n_lines long, n_dropped long"
_PROBE_BATCH_BYTES = 4 << 20
_PROBES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class LineIndex:
    """Checkpointed index rows: ``shard``, packed ``arrays``, their ``n_bytes`` and total ``load``."""

    shards: DataFrame
    n_shards: int
    min_chars: int


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    shard_lines: int = SHARD_LINES,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop lines whose key occurs in at least ``min_documents`` documents.

    Only keys with at least ``min_chars`` code points are considered. Of the documents containing a
    key, the one with the largest ``doc_id`` keeps those lines. Returns the documents with the
    remaining lines as ``text``, the original line count as ``n_lines``, and ``n_dropped``. Other
    columns pass through unless they have one of these names.

    An index of up to ``broadcast_bytes`` is broadcast, which avoids shuffling the documents. A
    larger index stays distributed, and line hashes are shuffled to its shards. Both strategies
    produce the same result.

    A null or empty text counts as one empty line, and texts are not truncated. Rows with a null id
    are dropped, and duplicate ids keep the greatest row. Empty input produces an empty result.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    documents = deduplicate_by_id(documents)
    texts = documents.select(_doc_id_column().alias("doc_id"), _text().alias("text"))
    index = build_line_index(texts, min_chars, min_documents, shard_lines)
    if (index.shards.agg(F.sum("n_bytes")).first()[0] or 0) <= broadcast_bytes:
        shards = {
            row.shard: _Shard.unpacked(bytes(row.arrays))
            for row in index.shards.collect()
        }
        broadcast_shards = broadcast_object(documents.sparkSession, shards)
        clean = partial(
            _probe_and_drop, broadcast_shards, index.n_shards, min_chars, min_documents
        )
        input_df = documents
        cleaned = F.arrow_udf(lambda ids, texts: clean(ids, texts), _CLEANED_SCHEMA)(
            _doc_id_column(), _text()
        )
    else:
        drop_lines_col = unique_column_name(documents, "doomed")
        lines_to_drop = _find_lines_to_drop(texts, index, min_documents).toDF(
            "doc_id", drop_lines_col
        )
        input_df = documents.join(lines_to_drop, "doc_id", "left")
        cleaned = F.arrow_udf(_drop_lines_in_slices, _CLEANED_SCHEMA)(
            _text(), drop_lines_col
        )
    result = expand_struct(input_df, documents.columns, cleaned)
    return result.withColumn("text", F.col("text").cast("string"))


def build_line_index(
    texts: DataFrame, min_chars: int, min_documents: int, shard_lines: int = SHARD_LINES
) -> LineIndex:
    """Index the line keys that occur in at least ``min_documents`` of the binary texts."""
    lines = checkpoint(
        texts.mapInArrow(partial(_emit_line_keys, min_chars), _KEY_SCHEMA)
        .groupBy("address", "fingerprint")
        .agg(F.count("*").alias("count"), F.max("doc_id").alias("keeper"))
        .filter(F.col("count") >= min_documents)
    )
    n_shards = max(1, math.ceil(lines.count() / shard_lines))
    by_shard = lines.withColumn("shard", F.pmod("address", F.lit(n_shards))).groupBy(
        "shard"
    )
    return LineIndex(
        checkpoint(by_shard.applyInArrow(_build_shard, _SHARD_SCHEMA)),
        n_shards,
        min_chars,
    )


@dataclass(frozen=True)
class _Shard:
    numbering: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    keepers: np.ndarray

    @classmethod
    def unpacked(cls, packed: bytes) -> "_Shard":
        words, level_bounds, *arrays = unpack(packed)
        return cls(PerfectHash.from_arrays(words, level_bounds), *arrays)

    def doomed(
        self, keys: np.ndarray, ids: np.ndarray, min_documents: int
    ) -> np.ndarray:
        """Return a mask of the (key, document id) pairs whose lines should be dropped."""
        slot = self.numbering.numbers(keys.view(np.uint64))
        is_indexed = (slot >= 0) & (self.fingerprints[slot] == keys[:, 1])
        return (
            is_indexed
            & (self.counts[slot] >= min_documents)
            & (self.keepers[slot] != ids)
        )


def _doc_id_column() -> Column:
    return F.col("doc_id").cast("long")


def _text() -> Column:
    return F.coalesce(F.col("text"), F.lit("")).cast("binary")


def _extract_keys(table: pa.Table) -> np.ndarray:
    return np.column_stack(
        [table["address"].to_numpy(), table["fingerprint"].to_numpy()]
    )


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _extract_keys(lines)
    perfect_hash = PerfectHash.build(keys.view(np.uint64))
    slot_order = np.argsort(perfect_hash.numbers(keys.view(np.uint64)))
    counts, canonical_ids = (
        lines[name].to_numpy()[slot_order] for name in ("count", "keeper")
    )
    downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
    arrays = (
        perfect_hash.words,
        perfect_hash.level_bounds,
        keys[slot_order, 1],
        downcast_counts,
        canonical_ids,
    )
    return pa.table(
        {
            "shard": lines["shard"][:1],
            "arrays": [pack(*arrays)],
            "n_bytes": [sum(values.nbytes for values in arrays)],
            "load": [counts.sum()],
        }
    )


def _hash_lines(
    texts: list[list[bytes]], min_chars: int
) -> tuple[np.ndarray, list, np.ndarray]:
    """Return the text index, line numbers and hash for each distinct key in each text.

    Keys with fewer than ``min_chars`` code points are skipped.
    """
    text_nos, line_nos, digests = [], [], []
    for text_no, lines in enumerate(texts):
        line_nos_by_digest = {}
        for line_no, line in enumerate(lines):
            key = line.strip()
            # A UTF-8 code point is at most four bytes, so long keys need no decoding.
            if (
                len(key) >= 4 * min_chars
                or len(key.decode(errors="replace")) >= min_chars
            ):
                line_nos_by_digest.setdefault(
                    xxhash.xxh3_128_digest(key.lower()), []
                ).append(line_no)
        text_nos += [text_no] * len(line_nos_by_digest)
        line_nos += line_nos_by_digest.values()
        digests += line_nos_by_digest
    keys = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    return np.array(text_nos, np.int64), line_nos, keys


def _split_lines(texts: pa.Array) -> list[list[bytes]]:
    return [text.split(b"\n") for text in texts.to_pylist()]


def _emit_line_keys(
    min_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], _PROBE_BATCH_BYTES):
            text_nos, line_nos, keys = _hash_lines(
                _split_lines(batch["text"][row_slice]), min_chars
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice].take(text_nos),
                    "line_nos": pa.array(line_nos, pa.list_(pa.int32())),
                    "address": keys[:, 0],
                    "fingerprint": keys[:, 1],
                }
            )


def _probe_and_drop(
    sent: Broadcast,
    n_shards: int,
    min_chars: int,
    min_documents: int,
    ids: pa.Array,
    texts: pa.Array,
) -> pa.Array:
    shards: Mapping[int, _Shard] = sent.value
    cleaned = []
    for row_slice in text_slices(texts, _PROBE_BATCH_BYTES):
        lines = _split_lines(texts[row_slice])
        text_nos, line_nos, keys = _hash_lines(lines, min_chars)
        doc_ids = ids[row_slice].to_numpy()[text_nos]
        shard_nos = keys[:, 0] % n_shards
        order = np.argsort(shard_nos)
        lines_to_drop = [[] for _ in lines]
        for start, end in pairwise(
            [*np.flatnonzero(change_mask(shard_nos[order])), len(order)]
        ):
            probes = order[start:end]
            if shard := shards.get(shard_nos[probes[0]]):
                for hit in probes[
                    shard.doomed(keys[probes], doc_ids[probes], min_documents)
                ]:
                    lines_to_drop[text_nos[hit]] += line_nos[hit]
        cleaned.append(_drop_lines(lines, lines_to_drop))
    return pa.concat_arrays(cleaned)


def _find_lines_to_drop(
    texts: DataFrame, index: LineIndex, min_documents: int
) -> DataFrame:
    """Return the line numbers to drop per document. Hot shards are replicated to mitigate skew."""
    probes = checkpoint(
        texts.mapInArrow(
            partial(_emit_line_keys, index.min_chars), _KEY_SCHEMA
        ).withColumn("shard", F.pmod("address", F.lit(index.n_shards)))
    )
    expected_probes = F.col("load") + probes.count() / index.n_shards
    shards = index.shards.withColumn(
        "copies", F.ceil(expected_probes / _PROBES_PER_TASK)
    )
    replica_nos = F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy")
    replicas = shards.select(F.col("shard").alias("number"), replica_nos, "arrays")

    def probe_shard(probe_table: pa.Table, shard_table: pa.Table) -> pa.Table:
        shard = _Shard.unpacked(shard_table["arrays"][0].as_py())
        ids = probe_table["doc_id"].to_numpy()
        drop_mask = shard.doomed(_extract_keys(probe_table), ids, min_documents)
        return probe_table.select(["doc_id", "line_nos"]).filter(drop_mask)

    return (
        probes.join(lookup(shards.select("shard", "copies")), "shard")
        .withColumn("copy", F.pmod(F.xxhash64("doc_id"), F.col("copies")))
        .groupBy("shard", "copy")
        .cogroup(replicas.groupBy("number", "copy"))
        .applyInArrow(probe_shard, "doc_id long, line_nos array<int>")
        .groupBy("doc_id")
        .agg(F.flatten(F.collect_list("line_nos")))
    )


def _drop_lines_in_slices(texts: pa.Array, doomed: pa.Array) -> pa.Array:
    slices = text_slices(texts, _PROBE_BATCH_BYTES)
    return pa.concat_arrays(
        [_drop_lines(_split_lines(texts[s]), doomed[s].to_pylist()) for s in slices]
    )


def _drop_lines(
    texts: list[list[bytes]], doomed: list[list[int] | None]
) -> pa.StructArray:
    lines_to_drop = [set(line_nos or ()) for line_nos in doomed]
    cleaned = [
        b"\n".join(
            line for line_no, line in enumerate(lines) if line_no not in line_nos
        )
        for lines, line_nos in zip(texts, lines_to_drop)
    ]
    columns = (
        cleaned,
        [len(lines) for lines in texts],
        [len(line_nos) for line_nos in lines_to_drop],
    )
    return pa.StructArray.from_arrays(columns, ["text", "n_lines", "n_dropped"])
