"""Batch tokenization using a tokenizer definition from the ``tokenizers`` library."""

import string
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from sitepulse.llm.arrays import segment_offsets

MAX_CACHE_BYTES = 16 << 20

_CHUNKS_PER_CALL = 64
_OTHER, _LETTER, _MAY_BE_SPACE, _BEYOND_ASCII = range(4)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[128:] = _BEYOND_ASCII
_BYTE_CLASSES[list(string.ascii_letters.encode())] = _LETTER
# Leading bytes of all UTF-8 whitespace characters.
_BYTE_CLASSES[[*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAY_BE_SPACE


class TextEncoder:
    """Caching encoder that matches ``Tokenizer.encode`` without adding special tokens.

    Special token strings in the input are encoded as plain text.

    A byte-level tokenizer starts a new token at certain positions regardless of context. Texts are
    split into chunks at those positions so that each distinct chunk is tokenized only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        tokens = map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size()))
        self.token_bytes = np.array([len(token or "") for token in tokens])
        self.known = self.known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not _is_plain_byte_level(self.tokenizer):
            ids = [self._ids(text.as_py()) for text in texts]
            return np.fromiter(chain(*ids), "<u4"), segment_offsets(
                np.array(list(map(len, ids)))
            )
        bounds, data = _offsets_and_data(texts.cast(pa.large_binary()))
        split_points = _find_split_points(data, bounds)
        chunks = binary_array(split_points, data).dictionary_encode()
        id_bounds, ids = _offsets_and_data(
            self._chunk_ids(chunks.dictionary).take(chunks.indices)
        )
        return ids.view("<u4"), id_bounds[np.searchsorted(split_points, bounds)] // 4

    def _chunk_ids(self, distinct_chunks: pa.Array) -> pa.Array:
        """Return the token ids for each chunk, encoding only cache misses.

        Frequent chunks tend to appear early, so a full cache stops growing instead of evicting.
        """
        matches = pc.index_in(self.known, distinct_chunks)
        cache_indices = np.full(len(distinct_chunks), -1)
        cache_indices[matches.drop_null()] = np.flatnonzero(matches.is_valid())
        uncached = distinct_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(len(uncached))
        ids = pa.concat_arrays([self.known_ids, self._encode_chunks(uncached)])
        if ids.nbytes + self.known.nbytes + uncached.nbytes <= MAX_CACHE_BYTES:
            self.known, self.known_ids = pa.concat_arrays([self.known, uncached]), ids
        return ids.take(cache_indices)

    def _encode_chunks(self, chunks: pa.Array) -> pa.Array:
        """Tokenize chunks, concatenating those with a leading space to reduce tokenizer calls.

        The resulting tokens are mapped back to their chunks by byte offset.
        """
        bounds, data = _offsets_and_data(chunks)
        starts, raw_bytes = bounds[:-1], data.tobytes()
        can_merge = (data[starts] == 0x20) & (np.diff(bounds) > 1)
        can_merge &= _BYTE_CLASSES[data.take(starts + 1, mode="clip")] != _MAY_BE_SPACE
        can_merge[::_CHUNKS_PER_CALL] = False
        call_ranges = pairwise([*starts[~can_merge].tolist(), len(raw_bytes)])
        encoded = (
            self._ids(raw_bytes[start:end].decode()) for start, end in call_ranges
        )
        ids = np.fromiter(chain.from_iterable(encoded), "<u4")
        return binary_array(
            4 * np.searchsorted(segment_offsets(self.token_bytes[ids]), bounds), ids
        )

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def binary_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``data`` and the 64-bit offsets in ``bounds``."""
    buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _offsets_and_data(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        bounds - bounds[0],
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
    )


def _find_split_points(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Find split offsets: before a word's leading space, and after a letter run or lone line feed."""
    byte_classes = _BYTE_CLASSES.take(data)
    is_non_space = byte_classes != _MAY_BE_SPACE
    is_ascii = data < 0x80
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (data[:-1] == 0x20) & is_non_space[1:]
    is_split[1:-1] |= (
        (byte_classes[:-1] == _LETTER) & (byte_classes[1:] != _LETTER) & is_ascii[1:]
    )
    is_split[2:-1] |= (
        is_non_space[:-2] & is_ascii[:-2] & (data[1:-1] == 0x0A) & is_non_space[2:]
    )
    is_split[text_bounds] = True
    return np.flatnonzero(is_split)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    return (
        isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and tokenizer.normalizer is None
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
    )
