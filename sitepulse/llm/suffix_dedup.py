"""Remove passages that appear in an earlier document, using a distributed merge sort of suffixes.

Each task sorts the anchored suffixes of its documents and sends a front-coded run to each shard.
Each shard merges its runs with loser trees into a sparse suffix array with longest common prefix
(LCP) lengths, in which equal windows are adjacent. Matching always compares bytes; hashes are only
used to select anchors and shards.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from sitepulse.llm.arrays import change_mask, group_minimum
from sitepulse.llm.corpus import (
    checkpoint_and_release,
    get_texts_by_id,
    set_default_arrow_batch_size,
    total_text_bytes,
)
from sitepulse.llm.loser_tree import as_strings, common_prefix_lengths
from sitepulse.llm.shards import ResultColumns, ShardingConfig
from sitepulse.llm.suffix_runs import (
    MIN_ANCHOR_BYTES,
    SuffixLayout,
    Suffixes,
    anchored_suffixes,
    concatenate,
    merge_payloads,
)
from sitepulse.llm.text_blocks import text_blocks, text_slices
from sitepulse.workspace import apply_join_hint

MAX_WINDOW_BYTES = 4096

_REPEATS_SCHEMA = "doc_id long, start int, end int, recurs boolean"
_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: int, end: int>>, kept binary"
_BYTES_PER_SUFFIX = 20
_HOT_ANCHOR_SAMPLE_COUNT = 32
_MAX_HOT_ANCHORS = 1 << 22


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 50,
    sharding: ShardingConfig = ShardingConfig(),
) -> DataFrame:
    """Remove every substring of ``min_bytes`` that also occurs under a smaller ``doc_id``.

    Returns one row per document: ``doc_id``, ``n_bytes``, the sorted maximal byte ranges in
    ``removed``, and the remaining bytes in ``kept``, which may not be valid UTF-8. Matches are
    computed on the original input and never span documents. Passages that repeat only within a
    single document are retained.

    Null text is treated as empty, and texts are never truncated. Rows with a null id are dropped,
    duplicate ids are resolved by taking the maximum text, and other columns are ignored. Empty
    input produces an empty result.
    """
    if not MIN_ANCHOR_BYTES < min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"min_bytes must be from {MIN_ANCHOR_BYTES + 1} to {MAX_WINDOW_BYTES}"
        )
    set_default_arrow_batch_size(documents.sparkSession)
    texts_df = get_texts_by_id(documents).withColumn(
        "text", F.col("text").cast("binary")
    )
    total_bytes = total_text_bytes(texts_df)
    # Longer anchors produce more suffixes, but larger corpora need them to keep each anchor rare.
    anchor_bytes = max(MIN_ANCHOR_BYTES, int(math.log(total_bytes + 1, 4)))
    layout = SuffixLayout(min_bytes, min(anchor_bytes, min_bytes - 1))
    run_length = max(1, sharding.shard_bytes // _BYTES_PER_SUFFIX)
    hot_anchors = _find_hot_anchors(texts_df, layout, run_length / 2)
    job = _RepeatSearchJob(
        layout, documents.sparkSession.sparkContext.broadcast(hot_anchors), run_length
    )

    repeats_df = checkpoint_and_release(
        sharding.run(job, texts_df, total_bytes, _REPEATS_SCHEMA)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "recurs")).alias("repeats"))
    )
    remove_repeats = partial(
        _cut, min_bytes, to_arrow_schema(DataType.fromDDL(_RESULT_SCHEMA))
    )
    return texts_df.join(apply_join_hint(repeats_df), "doc_id", "left").mapInArrow(
        remove_repeats, _RESULT_SCHEMA
    )


def _find_hot_anchors(
    texts_df: DataFrame, layout: SuffixLayout, threshold: float
) -> np.ndarray:
    """Return the sorted hashes of anchors estimated to have over ``threshold`` distinct suffixes.

    Their windows are distributed across all shards to reduce skew. This never affects the result.
    """
    sample_fraction = min(1.0, _HOT_ANCHOR_SAMPLE_COUNT / threshold)
    hot_anchors_df = (
        texts_df.sample(sample_fraction, seed=1)
        .mapInArrow(partial(_anchor_hashes, layout), "anchor long, suffix long")
        .groupBy("anchor")
        .agg(F.count_distinct("suffix").alias("suffixes"))
        .where(F.col("suffixes") > threshold * sample_fraction)
        .orderBy(F.desc("suffixes"), "anchor")
        .limit(_MAX_HOT_ANCHORS)
    )
    return np.sort(hot_anchors_df.toArrow()["anchor"].to_numpy().view(np.uint64))


def _anchor_hashes(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for suffixes in _iter_suffixes(layout, batches, np.zeros(0, np.uint64)):
        hashes = [
            suffixes.prefix_hashes(n).view(np.int64)
            for n in (layout.anchor, layout.width)
        ]
        yield pa.record_batch(hashes, ["anchor", "suffix"])


def _iter_suffixes(
    layout: SuffixLayout, batches: Iterator[pa.RecordBatch], hot_anchors: np.ndarray
) -> Iterator[Suffixes]:
    for batch in batches:
        for row_slice, block in text_blocks(batch["text"]):
            yield from anchored_suffixes(
                layout, block, batch["doc_id"][row_slice].to_numpy(), hot_anchors
            )


@dataclass(frozen=True)
class _RepeatSearchJob:
    """Sharded job that finds byte ranges in which every window occurs in an earlier document."""

    layout: SuffixLayout
    crowded: Broadcast
    run_length: int

    def start(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[Suffixes, ResultColumns]]:
        buffer = []
        for suffixes in _iter_suffixes(self.layout, batches, self.crowded.value):
            buffer.append(suffixes)
            if sum(map(len, buffer)) >= self.run_length:
                yield _deduplicate_suffixes(_drain_sorted(buffer))
        if any(buffer):
            yield _deduplicate_suffixes(_drain_sorted(buffer))

    def combine(self, payloads: list[bytes]) -> tuple[Suffixes, ResultColumns]:
        return _deduplicate_suffixes(merge_payloads(self.layout, payloads)[0])

    def finish(self, payloads: list[bytes]) -> ResultColumns:
        return _find_repeated_windows(*merge_payloads(self.layout, payloads))

    def condense(self, results: ResultColumns) -> ResultColumns:
        return _merge_ranges(self.layout.window, *results)


def _drain_sorted(buffer: list[Suffixes]) -> Suffixes:
    suffixes = concatenate(buffer)
    buffer.clear()
    return suffixes.take(np.argsort(as_strings(suffixes.rows), kind="stable"))


def _deduplicate_suffixes(suffixes: Suffixes) -> tuple[Suffixes, ResultColumns]:
    """Deduplicate sorted suffixes with identical windows, keeping one from the earliest document."""
    metadata = suffixes.facts
    is_group_start = change_mask(
        as_strings(suffixes.rows),
        metadata["ahead"],
        metadata["behind"],
        metadata["alone"],
    )
    is_earliest = metadata["doc_id"] == group_minimum(
        metadata["doc_id"], is_group_start
    )
    is_first = change_mask(np.cumsum(is_group_start)[is_earliest])
    originals = suffixes.take(np.flatnonzero(is_earliest)[is_first])
    recurs_in_doc = metadata["recurs"][is_earliest] | ~is_first
    originals.facts["recurs"] = np.logical_or.reduceat(
        recurs_in_doc, np.flatnonzero(is_first)
    )
    duplicates = metadata[~is_earliest]
    starts = duplicates["position"] - duplicates["behind"]
    ends = duplicates["position"] + duplicates["ahead"]
    return originals, _merge_ranges(
        suffixes.layout.window, duplicates["doc_id"], starts, ends, duplicates["recurs"]
    )


def _find_repeated_windows(suffixes: Suffixes, lcp: np.ndarray) -> ResultColumns:
    """Return the byte ranges of repeated windows in a suffix array.

    Two windows with the same anchor offset are equal if the common prefix of their suffixes covers
    the rest of the window and the preceding bytes match back to the start of the window.
    """
    window = suffixes.layout.window
    max_lcp = np.maximum(lcp, np.append(lcp[1:], 0))
    candidates = np.flatnonzero(max_lcp + suffixes.facts["behind"] >= window)
    metadata = suffixes.facts[candidates]
    if not len(candidates):
        return _merge_ranges(
            window,
            metadata["doc_id"],
            metadata["position"],
            metadata["position"],
            metadata["recurs"],
        )
    forward_lcp = np.minimum.reduceat(
        lcp[: candidates[-1] + 1], np.append(0, candidates[:-1] + 1)
    )
    left_contexts = suffixes.rows[candidates, window:]
    context_order = np.argsort(as_strings(left_contexts), kind="stable")
    backward_lcp = common_prefix_lengths(
        left_contexts, np.roll(context_order, 1), context_order
    )

    doc_ids = metadata["doc_id"].copy()
    max_offset = metadata["behind"].copy()
    min_offset = window - metadata["ahead"]
    is_repeated = np.zeros((len(candidates), suffixes.layout.slack + 3), bool)
    context_groups = np.zeros(len(candidates), np.int64)
    for offset in range(suffixes.layout.slack + 1):
        context_groups[context_order] = np.cumsum(backward_lcp < offset)
        active = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
        window_keys = (
            np.cumsum(forward_lcp < window - offset)[active] << 32
            | context_groups[active]
        )
        order = np.argsort(window_keys, kind="stable")
        window_doc_ids = doc_ids[active[order]]
        is_duplicate = window_doc_ids > group_minimum(
            window_doc_ids, change_mask(window_keys[order])
        )
        is_repeated[active[order[is_duplicate]], offset + 1] = True

    suffix_indices, edges = np.nonzero(np.diff(is_repeated))
    matches = metadata[suffix_indices[0::2]]
    starts = matches["position"] - edges[1::2] + 1
    ends = matches["position"] - edges[0::2] + window
    return _merge_ranges(window, matches["doc_id"], starts, ends, matches["recurs"])


def _merge_ranges(
    window: int,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    recurs: np.ndarray,
) -> ResultColumns:
    """Merge ranges whose window start positions overlap or are consecutive."""
    order = np.lexsort([starts, recurs, doc_ids])
    doc_ids = doc_ids[order]
    starts = starts[order]
    ends = ends[order]
    recurs = recurs[order]
    group_offsets = np.cumsum(change_mask(doc_ids, recurs)) << 32
    running_max_end = np.maximum.accumulate(group_offsets + ends)
    is_start = change_mask(group_offsets) | (
        group_offsets + starts + window - 1 > np.roll(running_max_end, 1)
    )
    merged_ends = (running_max_end - group_offsets)[np.roll(is_start, -1)]
    return (
        doc_ids[is_start],
        starts[is_start].astype(np.int32),
        merged_ends.astype(np.int32),
        recurs[is_start],
    )


def _cut(
    window: int, schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            records = [
                _remove_ranges(window, **document)
                for document in batch[row_slice].to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(records, schema)


def _remove_ranges(
    window: int, doc_id: int, text: bytes, repeats: list[dict] | None
) -> dict:
    spans = [(repeat["start"], repeat["end"]) for repeat in repeats or ()]
    recurring_windows = {
        text[offset : offset + window]
        for repeat in repeats or ()
        if repeat["recurs"]
        for offset in range(repeat["start"], repeat["end"] - window + 1)
    }
    if recurring_windows:
        spans += [
            (i, i + window)
            for i in range(len(text))
            if text[i : i + window] in recurring_windows
        ]

    removed, kept_parts, cursor = [], [], 0
    for start, end in sorted(spans):
        if start > cursor or not removed:
            kept_parts.append(text[cursor:start])
            removed.append({"start": start})
        removed[-1]["end"] = cursor = max(cursor, end)
    kept_parts.append(text[cursor:])
    return {
        "doc_id": doc_id,
        "n_bytes": len(text),
        "removed": removed,
        "kept": b"".join(kept_parts),
    }
