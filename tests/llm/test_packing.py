import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sitepulse.llm import queries
from sitepulse.llm.packing import DEFAULT_TOKENIZER, pack_documents
from sitepulse.llm.tokenizing import TextEncoder
from tests.llm.corpora import (
    TEXT_SCHEMA,
    generate_near_duplicates,
    make_edge_case_texts,
    load_sample_rows,
)
from tests.support import to_sorted_tuples

FOLDER = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(FOLDER / DEFAULT_TOKENIZER))
TOKENIZER.encode_special_tokens = True
ENCODER = TextEncoder(TOKENIZER.to_str())
FRAGMENTS = [
    *"  \n\t\r\0\x1c\x85\xa0\u1680\u2003\u3000é€🙂a1.'",
    "'s",
    "the",
    "<|endoftext|>",
]


def expected_pieces(rows, max_length):
    for doc_id, text in rows:
        ids = [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(max_length, 1 << (len(ids) - start).bit_length() - 1)
            sequence = np.array(ids[start : start + length], "<u4")
            yield doc_id, start, length, len(ids), sequence.tobytes()
            start += length


def encode_to_lists(encoder, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    expected = TOKENIZER.encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(ENCODER, texts) == [encoding.ids for encoding in expected]


def test_other_tokenizers_fall_back_to_full_text_encoding():
    tokenizer = Tokenizer.from_file(str(FOLDER / "word_bpe_49k.json"))
    texts = ["Two  Words", ""]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    assert encode_to_lists(TextEncoder(tokenizer.to_str()), texts) == [
        encoding.ids for encoding in expected
    ]


def test_batches_are_filled_by_sequence_length_regardless_of_partitioning(spark):
    rows = generate_near_duplicates(5)
    documents = spark.createDataFrame(rows, TEXT_SCHEMA)
    first, second = (
        sorted(pack_documents(df, max_length=64, batch_tokens=128).collect())
        for df in (documents, documents.repartition(3))
    )
    assert first == second
    assert [tuple(sequence[:5]) for sequence in first] == sorted(
        expected_pieces(rows, 64)
    )
    assert sorted(sequence.sequence_id for sequence in first) == list(range(len(first)))

    batch_sizes = Counter((sequence.batch_id, sequence.length) for sequence in first)
    assert sorted(batch_id for batch_id, _ in batch_sizes) == list(
        range(len(batch_sizes))
    )
    partial_batch_lengths = [
        length for (_, length), count in batch_sizes.items() if length * count != 128
    ]
    assert len(partial_batch_lengths) == len(set(partial_batch_lengths))


def test_handles_edge_cases(odd_documents, no_documents):
    sequences = pack_documents(odd_documents).collect()
    assert Counter(tuple(row[:5]) for row in sequences) == Counter(
        expected_pieces(make_edge_case_texts(), 2048)
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert pack_documents(no_documents).collect() == []
    with pytest.raises(ValueError):
        pack_documents(no_documents, max_length=100)


def test_query_returns_checksum_for_each_sequence(spark, corpus_dir):
    sequences = expected_pieces(load_sample_rows("documents", "doc_id", "text"), 2048)
    actual = queries.packed_sequences(spark, corpus_dir)
    columns = "doc_id", "start", "length", "doc_tokens", "ids_crc32", "offset"
    assert to_sorted_tuples(actual.select(*columns)) == [
        (*sequence[:4], zlib.crc32(sequence[4]), 0) for sequence in sorted(sequences)
    ]
