import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sitepulse.llm import queries
from sitepulse.llm.quality_classifier import fit_neighbours, score_quality
from sitepulse.llm.term_vectors import term_counts
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    load_sample_rows,
)
from tests.support import get_executed_plan, get_sample_data_dir

LABELS_SCHEMA = "doc_id long, quality int"


def test_score_is_weighted_vote_of_nearest_neighbours(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, rng.randint(20, 80)) for _ in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA).coalesce(1)
    labels = spark.createDataFrame(
        [(i, rng.randint(0, 1)) for i in range(300)], LABELS_SCHEMA
    )

    model = fit_neighbours(
        documents, labels, max_examples=100, dimensions=20, neighbours=5
    )
    scored = score_quality(documents, model)

    assert model.examples.shape == (100, 20)
    for row in scored.collect():
        vector = np.log1p(next(term_counts(pa.array([row.text])))[0]) @ model.projection
        similarities = model.examples @ vector / np.linalg.norm(vector)
        nearest = np.argsort(-similarities)[:5]
        expected_score = np.average(
            model.labels[nearest], weights=similarities[nearest]
        )
        assert row.score == pytest.approx(expected_score)
        assert row.predicted == (row.score >= 0.5)
    assert (
        get_executed_plan(scored.filter("predicted = 1")).count("ArrowEvalPython") == 1
    )


def test_score_includes_all_tied_neighbours(spark):
    documents = spark.createDataFrame(
        [(i, "the same text") for i in range(4)], TEXT_SCHEMA
    )
    labels = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (3, 1)], LABELS_SCHEMA)
    scored = score_quality(documents, fit_neighbours(documents, labels, neighbours=1))
    assert [row.score for row in scored.collect()] == pytest.approx([0.75] * 4)


def test_held_out_accuracy(spark):
    scores = queries.quality_scores(spark, get_sample_data_dir("sf0.01")).collect()
    labels = dict(load_sample_rows("labels", "doc_id", "quality", scale="sf0.01"))
    assert len(scores) == len(load_sample_rows("documents", "doc_id", scale="sf0.01"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in scores
    )
    for label in 0, 1:
        held_out_rows = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9


def test_handles_edge_cases(spark, odd_documents, no_documents):
    rows = [(0, 0), (2, None), (12, 1), (12, 1), (17, 0), (101, 1), (None, 1), (999, 0)]
    labels = spark.createDataFrame(rows, LABELS_SCHEMA)
    scored = score_quality(odd_documents, fit_neighbours(odd_documents, labels))
    assert scored.columns == odd_documents.columns
    for row, (doc_id, text) in zip(
        scored.collect(), make_edge_case_texts(), strict=True
    ):
        assert row.doc_id == doc_id and 0 <= row.score <= bool(brute_force.words(text))

    empty_model = fit_neighbours(no_documents, labels)
    assert {
        row.score for row in score_quality(odd_documents, empty_model).collect()
    } == {0.0, 0.5}
    assert score_quality(no_documents, empty_model).collect() == []
