"""Sparse suffix sampling that detects every repeated window, and front coding of sorted runs.

A **window** is a fixed-length byte string. Its **anchor** (minimizer) is the substring with the
smallest hash, so equal windows have the same anchor at the same offset, and adjacent windows
usually share an anchor. Only suffixes that start at an anchor are sorted. Each stores enough
context on both sides to reconstruct every window that selected its anchor.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from sitepulse.llm.arrays import (
    GOLDEN_GAMMA,
    change_mask,
    sliding_uint64_view,
    mix64,
    segment_ids,
    pack,
    ranges,
    unpack,
)
from sitepulse.llm.loser_tree import PADDING, common_prefix_lengths, merge_runs
from sitepulse.llm.text_blocks import TextBlock

MIN_ANCHOR_BYTES = 8

# Positions within a chunk, including its overlap with the next chunk, must fit in 16 bits.
_CHUNK_SIZE = 60_000
# ``ahead`` counts the bytes stored from ``position`` onward, and ``behind`` those before it.
# ``recurs`` marks a suffix that also represents duplicates within its document. ``alone`` marks a
# standalone window, which is stored from its own start rather than from its anchor.
_METADATA_DTYPE = np.dtype(
    [
        ("doc_id", np.int64),
        ("position", np.int32),
        ("ahead", np.int16),
        ("behind", np.int16),
        ("recurs", bool),
        ("alone", bool),
    ]
)


@dataclass(frozen=True)
class SuffixLayout:
    """Row layout of a suffix: its leading bytes, then its reversed left context, both zero-padded."""

    window: int
    anchor: int

    @property
    def slack(self) -> int:
        return self.window - self.anchor

    @property
    def width(self) -> int:
        return self.window + self.slack + PADDING

    def used_bytes(
        self, metadata: np.ndarray, skip_bytes: np.ndarray | None = None
    ) -> np.ndarray:
        """Return a mask of the text bytes in each row, excluding the first ``skip_bytes``."""
        prefix_masks = np.arange(self.width) < np.arange(self.width + 1)[:, None]
        context_masks = prefix_masks[self.window :] & ~prefix_masks[self.window]
        is_used = prefix_masks.take(metadata["ahead"], axis=0) | context_masks.take(
            metadata["behind"], axis=0
        )
        return (
            is_used
            if skip_bytes is None
            else is_used & (~prefix_masks).take(skip_bytes, axis=0)
        )


@dataclass(frozen=True)
class Suffixes:
    layout: SuffixLayout
    rows: np.ndarray
    facts: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def take(self, indices: np.ndarray) -> "Suffixes":
        return Suffixes(
            self.layout, self.rows.take(indices, axis=0), self.facts.take(indices)
        )

    def prefix_hashes(self, length: int) -> np.ndarray:
        starts = np.arange(len(self)) * self.layout.width
        return _hash_at(sliding_uint64_view(self.rows), starts, length)

    def routes(self) -> np.ndarray:
        shard_keys = self.prefix_hashes(self.layout.anchor)
        standalone = np.flatnonzero(self.facts["alone"])
        shard_keys[standalone] = self.take(standalone).prefix_hashes(self.layout.window)
        return shard_keys

    def parcels(
        self, order: np.ndarray, bounds: np.ndarray, is_last_hop: bool
    ) -> Iterator[bytes]:
        """Serialize front-coded sorted runs: each row omits the prefix shared with the previous row."""
        runs = self.take(order)
        lcp = common_prefix_lengths(self.rows, np.roll(order, 1), order).astype(
            np.int16
        )
        lcp[bounds[:-1]] = 0
        payload_mask = self.layout.used_bytes(runs.facts, lcp)
        for start, end in pairwise(bounds):
            metadata = (runs.facts[name][start:end] for name in _METADATA_DTYPE.names)
            yield pack(
                runs.rows[start:end][payload_mask[start:end]], lcp[start:end], *metadata
            )


def concatenate(parts: Sequence[Suffixes]) -> Suffixes:
    rows, metadata = (
        np.concatenate(arrays) for arrays in zip(*((p.rows, p.facts) for p in parts))
    )
    return Suffixes(parts[0].layout, rows, metadata)


def merge_payloads(
    layout: SuffixLayout, payloads: Sequence[bytes]
) -> tuple[Suffixes, np.ndarray]:
    """Merge front-coded runs into sorted suffixes and their longest common prefix (LCP) array."""
    tails, run_lcps, *columns = zip(*map(unpack, payloads))
    run_sizes = [len(run) for run in run_lcps]
    lcp = np.concatenate(run_lcps).astype(np.int64)
    metadata = np.zeros(len(lcp), _METADATA_DTYPE)
    for name, parts in zip(_METADATA_DTYPE.names, columns):
        metadata[name] = np.concatenate(parts)
    rows = np.zeros((len(lcp), layout.width), np.uint8)
    rows[layout.used_bytes(metadata, lcp)] = np.concatenate(tails)

    fill_indices = np.arange(len(lcp))
    for column in range(lcp.max()):
        fill_indices = fill_indices[lcp[fill_indices] > column]
        is_segment_start = change_mask(fill_indices - np.arange(len(fill_indices)))
        rows[fill_indices, column] = rows[
            np.maximum.accumulate((fill_indices - 1) * is_segment_start), column
        ]

    order, lcp = merge_runs(rows, lcp, segment_ids(np.array(run_sizes)))
    return Suffixes(layout, rows, metadata).take(order), lcp


def anchored_suffixes(
    layout: SuffixLayout, block: TextBlock, doc_ids: np.ndarray, hot_anchors: np.ndarray
) -> Iterator[Suffixes]:
    """Yield a block's anchored suffixes in chunks of bounded size, regardless of text length.

    Each window whose anchor hash is in ``hot_anchors``, which must be sorted, is emitted as a
    standalone suffix.
    """
    padding = np.zeros(layout.width, np.uint8)
    data = np.concatenate([padding, block.data, padding])
    bounds = block.bounds + len(padding)
    # A window must end before the line feed that terminates its text.
    invalid_counts = np.minimum(np.diff(bounds), layout.window)
    is_valid_start = np.ones(len(data), bool)
    is_valid_start[ranges(bounds[1:] - invalid_counts, invalid_counts)] = False

    for start in range(bounds[0], bounds[-1], _CHUNK_SIZE):
        end = min(start + _CHUNK_SIZE, bounds[-1])
        anchor_offsets = _select_anchors(layout, data[start : end + layout.window])[
            : end - start
        ]
        edges = np.flatnonzero(change_mask(anchor_offsets, is_valid_start[start:end]))
        is_valid = is_valid_start[start + edges]
        counts = np.diff(edges, append=end - start)[is_valid]
        first_starts, anchors = start + edges[is_valid], start + anchor_offsets[
            edges[is_valid]
        ].astype(np.int64)

        is_hot = _isin_sorted(
            _hash_at(sliding_uint64_view(data), anchors, layout.anchor), hot_anchors
        )
        standalone = ranges(first_starts[is_hot], counts[is_hot])
        last_starts, first_starts, anchors = (
            np.concatenate([pos[~is_hot], standalone])
            for pos in (first_starts + counts - 1, first_starts, anchors)
        )
        text_indices = np.searchsorted(bounds, anchors, side="right") - 1
        metadata = np.zeros(len(anchors), _METADATA_DTYPE)
        metadata["doc_id"], metadata["position"] = (
            doc_ids[text_indices],
            anchors - bounds[text_indices],
        )
        metadata["ahead"], metadata["behind"] = (
            last_starts + layout.window - anchors,
            anchors - first_starts,
        )
        metadata["alone"][len(anchors) - len(standalone) :] = True
        yield Suffixes(
            layout,
            _build_suffix_rows(layout, data, anchors) * layout.used_bytes(metadata),
            metadata,
        )


def _select_anchors(layout: SuffixLayout, data: np.ndarray) -> np.ndarray:
    """Return the leftmost minimum-hash position at which an anchor fits in each window."""
    hashes = (sliding_uint64_view(data) * GOLDEN_GAMMA).view("<u4")[1::2]
    min_keys = (hashes & np.uint32(0xFFFF0000)) | np.arange(
        len(hashes), dtype=np.uint32
    )
    span = 1
    while span <= layout.slack:
        step = min(span, layout.slack + 1 - span)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        span = span + step
    return min_keys.astype(np.uint16)


def _build_suffix_rows(
    layout: SuffixLayout, data: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    rows = sliding_window_view(data, layout.width)[positions]
    left_contexts = sliding_window_view(data, layout.slack)[positions - layout.slack]
    rows[:, layout.window : layout.window + layout.slack] = left_contexts[:, ::-1]
    return rows


def _hash_at(uint64_view: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = mix64(hashes ^ uint64_view[starts + offset])
    return hashes


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return np.searchsorted(sorted_values, values, side="right") > np.searchsorted(
        sorted_values, values
    )
