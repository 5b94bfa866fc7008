"""Padding-free training sequences that never cross document boundaries (Pouransari et al., 2024).

Each document is split into as many maximum-length chunks as fit, and the remainder by the binary
decomposition of its length. Each chunk is one sequence, and batches are bucketed by length.
"""

import os
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.arrays import segment_offsets, release_unused_memory
from sitepulse.llm.corpus import set_default_arrow_batch_size
from sitepulse.llm.permutations import with_shuffled_offset
from sitepulse.llm.text_blocks import text_slices
from sitepulse.llm.tokenizing import TextEncoder, binary_array
from sitepulse.workspace import checkpoint

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_CHUNK_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary"
_ENCODE_BATCH_BYTES = 2 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
    batch_tokens: int = 1 << 19,
    seed: int = 1,
) -> DataFrame:
    """Return one row per sequence, with columns of ``tokenize_and_chunk`` and ``bucket_chunks``."""
    chunks = tokenize_and_chunk(documents, tokenizer_file, max_length, end_id)
    return bucket_chunks(chunks, batch_tokens, seed)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    max_length: int = 2048,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split the token ids into chunks, longest first.

    Each chunk has a ``doc_id``, a ``start`` offset within the document's ``doc_tokens``, a
    power-of-two ``length``, and ``ids`` encoded as little-endian uint32. The tokenizer defaults to
    ``DEFAULT_TOKENIZER`` in the directory set by the ``TOKENIZER_DIR`` environment variable.

    Rows are chunked independently, even with null or duplicate ids, since a mixture may repeat
    documents. A null or empty text yields only ``end_id``, and texts are never truncated. Other
    columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    set_default_arrow_batch_size(documents.sparkSession)
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = documents.sparkSession.sparkContext.broadcast(
        path.read_text(encoding="utf-8")
    )
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit(""))).alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text)
    return texts.mapInArrow(
        partial(_chunk_batches, definition, max_length, end_id), _CHUNK_SCHEMA
    )


def bucket_chunks(
    chunks: DataFrame, batch_tokens: int = 1 << 19, seed: int = 1
) -> DataFrame:
    """Shuffle chunks within each length bucket and assign zero-based sequence and batch ids.

    Adds ``sequence_id``, the chunk's ``offset`` in the sequence (always 0) and ``batch_id``. Every
    batch except the last in its bucket holds ``batch_tokens`` tokens (a power of two), or a single
    longer sequence. Other columns are passed through.
    """
    chunks = checkpoint(chunks)
    counts = dict(sorted(chunks.groupBy("length").count().collect(), reverse=True)) or {
        1: 0
    }
    n_batches = [
        -(-count // max(1, batch_tokens // length)) for length, count in counts.items()
    ]
    first_sequence_id, first_batch_id = (
        F.map_from_arrays(F.lit(list(counts)), F.lit([0, *accumulate(sizes)][:-1]))[
            chunks.length
        ]
        for sizes in (counts.values(), n_batches)
    )
    ranked = with_shuffled_offset(
        chunks, ["length"], ["doc_id", "start"], F.lit(1), seed, "_place"
    )
    batch_idx = F.expr(f"_place div greatest(1, {batch_tokens} div length)")
    return ranked.select(
        *chunks.columns,
        (first_sequence_id + F.col("_place")).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        (first_batch_id + batch_idx).alias("batch_id"),
    )


def _chunk_batches(
    definition: Broadcast,
    max_length: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    release_unused_memory()
    encoder = None
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    for batch in batches:
        encoder = encoder or TextEncoder(definition.value)
        for rows in text_slices(batch["text"], _ENCODE_BATCH_BYTES):
            ids, bounds = encoder.encode(batch["text"][rows])
            ids = np.insert(ids, bounds[1:], end_id)
            doc_lengths = np.diff(bounds) + 1
            chunk_counts = doc_lengths[:, None] // bucket_lengths
            chunk_counts[:, 1:] %= 2
            lengths = np.repeat(
                np.tile(bucket_lengths, len(doc_lengths)), chunk_counts.ravel()
            )
            doc_idx = np.repeat(np.arange(len(doc_lengths)), chunk_counts.sum(axis=1))
            chunk_offsets = segment_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows].take(doc_idx),
                    "start": chunk_offsets[:-1] - segment_offsets(doc_lengths)[doc_idx],
                    "length": lengths,
                    "doc_tokens": doc_lengths[doc_idx],
                    "ids": binary_array(ids.itemsize * chunk_offsets, ids).cast(
                        pa.binary()
                    ),
                }
            )
