"""Term frequency vectors built by feature hashing of words and word shapes.

A word's shape encodes its first and last byte classes, its length, and whether it completes a
bigram already seen in the text. Shapes are language-independent features that capture all-caps
text, symbol noise, lists and repetition.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sitepulse.llm.arrays import GOLDEN_GAMMA, mix64, segment_ids
from sitepulse.llm.text_blocks import text_blocks

WORD_SLOTS = 1024
SHAPE_SLOTS = 1024
SLOTS = WORD_SLOTS + SHAPE_SLOTS

_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[[*string.ascii_lowercase.encode(), *range(128, 256)]] = ord("a")
_BYTE_CLASSES[list(string.ascii_uppercase.encode())] = ord("A")
_BYTE_CLASSES[list(string.digits.encode())] = ord("0")
_LENGTH_BINS = (2, 4, 8, 16, 32)


def term_counts(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a count matrix for each text block, with one row per text and ``SLOTS`` columns."""
    for _, block in text_blocks(texts):
        words = block.words()
        hashes = block.hashes(words)
        text_indices = segment_ids(words.counts)
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.bounds[:-1][words.counts > 0]] = 0
        bigram_hashes = (
            prev_hashes * GOLDEN_GAMMA + hashes + text_indices.view(np.uint64)
        )
        is_repeat = np.ones(len(bigram_hashes), np.uint64)
        is_repeat[np.unique(bigram_hashes, return_index=True)[1]] = 0

        length_bin = np.digitize(words.ends - words.starts, _LENGTH_BINS).view(
            np.uint64
        )
        first_class = _BYTE_CLASSES[block.data[words.starts]]
        last_class = _BYTE_CLASSES[block.data[words.ends - 1]]
        shape_hashes = mix64(
            first_class << 24 | last_class << 16 | length_bin << 8 | is_repeat
        )
        slots = np.stack(
            [hashes % WORD_SLOTS, WORD_SLOTS + shape_hashes % SHAPE_SLOTS]
        ).view(np.int64)
        counts = np.bincount(
            (text_indices * SLOTS + slots).ravel(), minlength=len(block) * SLOTS
        )
        yield counts.reshape(len(block), SLOTS)
