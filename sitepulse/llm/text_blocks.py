"""Pack texts into flat byte arrays for vectorized processing with NumPy."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sitepulse.llm.arrays import (
    segment_offsets,
    change_mask,
    sliding_uint64_view,
    mix64,
    ranges,
    segment_sums,
)

BLOCK_BYTES = 1 << 19

_ROW_BYTES = 256
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a block. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


@dataclass(frozen=True)
class TextBlock:
    """Concatenated UTF-8 texts, each terminated by a line feed. Text ``i`` starts at ``bounds[i]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self) -> Spans:
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        edges = np.flatnonzero(np.diff(in_word, prepend=False))
        return self._spans(edges[0::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == 0x0A)
        return self._spans(np.concatenate([[0], ends[:-1] + 1]), ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        return hash_bytes(self.data, spans.starts, spans.ends - spans.starts)

    def code_points(self, spans: Spans) -> np.ndarray:
        """Return each span's length in code points. The spans must cover all non-ASCII bytes."""
        continuation_offsets = np.flatnonzero((self.data & 0xC0) == 0x80)
        span_indices = np.searchsorted(spans.ends, continuation_offsets, side="right")
        return (
            spans.ends
            - spans.starts
            - np.bincount(span_indices, minlength=len(spans.ends))
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))


def text_blocks(texts: pa.Array) -> Iterator[tuple[slice, TextBlock]]:
    """Yield row slices and their CPU-cache-sized blocks of whole texts, treating nulls as empty."""
    empty, line_feed = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    for row_slice in text_slices(texts):
        chunk = texts[row_slice].cast(pa.large_binary()).fill_null(empty)
        terminated = pc.binary_join_element_wise(chunk, empty, line_feed)
        bounds = segment_offsets(pc.binary_length(terminated).to_numpy())
        yield row_slice, TextBlock(
            np.frombuffer(terminated.buffers()[2], np.uint8, bounds[-1]), bounds
        )


def text_slices(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Split rows into contiguous slices of about ``target_bytes``, including per-row overhead."""
    return slice_by_size(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> list[slice]:
    """Split rows into contiguous slices of at most ``target_size``, not counting each last row."""
    starts = np.flatnonzero(change_mask(segment_offsets(sizes)[:-1] // target_size))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)])]


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes in each range of ``data``, eight bytes at a time."""
    uint64_view = sliding_uint64_view(np.concatenate([data, np.zeros(8, np.uint8)]))
    hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

    long_indices = np.flatnonzero(lengths > 8)
    n_extra = (lengths[long_indices] - 1) // 8
    offsets = 8 * ranges(1, n_extra)
    chunk_lengths = np.minimum(np.repeat(lengths[long_indices], n_extra) - offsets, 8)
    chunks = (
        uint64_view[np.repeat(starts[long_indices], n_extra) + offsets]
        & _LOW_BYTE_MASKS[chunk_lengths]
    )
    hashes[long_indices] += segment_sums(
        mix64(mix64(chunks) + offsets.view(np.uint64)), segment_offsets(n_extra)
    )
    return mix64(hashes + lengths.astype(np.uint64))
