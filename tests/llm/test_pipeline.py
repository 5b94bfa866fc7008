import random
from collections import Counter

import pytest

import corpus_pipeline
from sitepulse.llm.corpus import DOCUMENT_COLUMNS
from sitepulse.sources.tables import write_table
from tests.llm import brute_force
from tests.llm.corpora import (
    perturb_text,
    make_edge_case_texts,
    generate_text,
    add_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
FOOTER = "all rights to this text are kept by the one who made it up"


def write_corpus(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    rng = random.Random(1)
    clean = {i: generate_text(rng, 150) for i in range(1000, 1200)}
    low_quality = {
        i: generate_text(rng, 150).upper().replace(" ", "!!! ")
        for i in range(2000, 2060)
    }
    near_duplicates = {
        i + 2000: perturb_text(rng, clean[i], 0.01) for i in range(1000, 1020)
    }
    texts = [
        (i, f"{text}\n{FOOTER}")
        for i, text in (clean | low_quality | near_duplicates).items()
    ] + make_edge_case_texts()
    rows = [
        (i, text, None, "big" if n % 4 else None, None)
        for n, (i, text) in enumerate(texts)
    ]
    labels = [(i, int(i in clean)) for i in clean | low_quality]
    folder = write_corpus(spark, tmp_path, rows, labels)

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(
            stage(spark, add_conflicting_columns(docs), folder), f"{folder}/{name}"
        )
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        results.append(docs.collect())
    filtered, line_deduped, doc_deduped, mixed, sequences = results
    filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids, packed_ids = (
        {row.doc_id for row in result} for result in results
    )

    assert (
        filtered_ids >= clean.keys() | near_duplicates.keys()
        and not filtered_ids & low_quality.keys()
    )
    assert line_deduped_ids == filtered_ids - {None}
    assert [row.doc_id for row in line_deduped if FOOTER in row.text] == [
        max(near_duplicates)
    ]
    assert all(row.n_chars == len(row.text) for row in line_deduped)
    components = brute_force.jaccard_join(
        {row.doc_id: row.text for row in line_deduped}
    )
    assert sorted(row.doc_id for row in doc_deduped) == sorted(
        {component[2] for component in components}
    )
    assert (
        doc_deduped_ids >= clean.keys() and not doc_deduped_ids & near_duplicates.keys()
    )
    assert mixed_ids < doc_deduped_ids and len(mixed) == len(mixed_ids)
    assert packed_ids == mixed_ids
    tokens_by_doc = Counter()
    for sequence in sequences:
        tokens_by_doc[sequence.doc_id] += sequence.length
    assert tokens_by_doc == {
        sequence.doc_id: sequence.doc_tokens for sequence in sequences
    }


@pytest.mark.parametrize("n_documents", [0, 30])
def test_run_without_labels(spark, tmp_path, n_documents):
    rows = [
        (i, generate_text(random.Random(i), 50), "en", "web", 0)
        for i in range(n_documents)
    ]
    sequences = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows, []))
    assert sequences.select("doc_id").distinct().count() == 0.8 * n_documents
