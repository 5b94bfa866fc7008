"""NumPy helpers shared by the operators."""

import struct

import numpy as np
import pyarrow as pa
import zstandard

# An odd 64-bit multiplier: 2**64 divided by the golden ratio.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_HEADER_FORMAT = "<3sI"


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def segment_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    offsets = segment_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag rows that differ from the previous row in any column. The first is always flagged."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return changed


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive bounds. Empty segments give 0; hashes wrap on overflow."""
    non_empty = bounds[1:] > bounds[:-1]
    sums = np.zeros(
        len(non_empty), np.uint64 if values.dtype == np.uint64 else np.int64
    )
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=sums.dtype
    )
    return sums


def group_minimum(values: np.ndarray, is_start: np.ndarray) -> np.ndarray:
    """Return the group minimum for each row, where ``is_start`` marks each group's first row."""
    return np.minimum.reduceat(values, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return a view whose item ``i`` is the little-endian integer in bytes ``i`` to ``i + 7``."""
    return np.ndarray(max(data.size - 7, 0), "<u8", data, strides=(1,))


def release_unused_memory() -> None:
    """Release memory that the Arrow and NumPy allocators kept from the worker's earlier tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def pack(*arrays: np.ndarray) -> bytes:
    """Byte-shuffle and compress flat arrays, as bytes of equal significance tend to be similar."""
    compressor = zstandard.ZstdCompressor(level=1)
    parts = []
    for values in arrays:
        byte_planes = (
            np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
        )
        frame = compressor.compress(byte_planes.tobytes())
        parts += [
            struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), len(frame)),
            frame,
        ]
    return b"".join(parts)


def unpack(packed: bytes) -> list[np.ndarray]:
    """Deserialize the arrays written by ``pack``."""
    decompressor = zstandard.ZstdDecompressor()
    arrays, offset = [], 0
    while offset < len(packed):
        dtype_code, size = struct.unpack_from(_HEADER_FORMAT, packed, offset)
        offset += struct.calcsize(_HEADER_FORMAT) + size
        dtype = np.dtype(dtype_code.decode())
        byte_planes = np.frombuffer(
            decompressor.decompress(packed[offset - size : offset]), np.uint8
        )
        arrays.append(byte_planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype))
    return arrays
