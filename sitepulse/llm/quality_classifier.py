"""Score document quality with a k-nearest-neighbours classifier in a latent semantic space."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.llm.arrays import pack, unpack
from sitepulse.llm.corpus import broadcast_object, set_default_arrow_batch_size
from sitepulse.llm.term_vectors import SLOTS, term_counts
from sitepulse.workspace import lookup

NEUTRAL_SCORE = 0.5

_BLOCK_ROWS = 128
_POWER_ITERATIONS = 4
_SVD_OVERSAMPLES = 16
_TIE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class NeighbourModel:
    """k-NN model. ``projection`` maps log term counts to the space of unit-norm ``examples``."""

    projection: np.ndarray
    examples: np.ndarray
    labels: np.ndarray
    neighbours: int

    def scores(self, counts: np.ndarray) -> np.ndarray:
        """Return the cosine-weighted mean label of the k nearest examples, including ties."""
        scores = np.full(len(counts), NEUTRAL_SCORE)
        vectors = _normalize_rows(np.log1p(counts) @ self.projection)
        k = min(self.neighbours, len(self.labels))
        for start in range(0, len(vectors) if k else 0, _BLOCK_ROWS):
            cosines = vectors[start : start + _BLOCK_ROWS] @ self.examples.T
            kth_cosine = np.partition(cosines, -k, axis=1)[:, -k, None]
            row, example = np.nonzero(
                cosines > np.maximum(kth_cosine - _TIE_TOLERANCE, 0)
            )
            weights = cosines[row, example]
            votes, totals = (
                np.bincount(row, w) for w in (weights * self.labels[example], weights)
            )
            scores[start + row] = votes[row] / totals[row]
        return np.where(counts.any(axis=1), scores, 0.0)


def fit_neighbours(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 64,
    neighbours: int = 5,
    seed: int = 1,
) -> NeighbourModel:
    """Fit a k-NN model on ``labels``, which has a ``doc_id`` and a ``quality`` of 0 or 1.

    Terms are weighted by inverse document frequency (IDF) over all ``documents``. Labelled
    documents are the training examples, and their top ``dimensions`` singular vectors span the
    latent space. To bound the model size, at most ``max_examples`` are sampled uniformly.

    Null labels and labels for unknown documents are ignored. For duplicate ids, labels are averaged
    and the lexicographically greatest text is used.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select("doc_id", F.col("text").cast("binary"))
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.avg((F.col("quality") > 0).cast("double")).alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = sorted(
        texts.join(lookup(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            "label",
            F.arrow_udf(_packed_counts, "binary")("text").alias("counts"),
        )
        .collect()
    )
    log_tf = np.zeros((len(examples), SLOTS), np.float32)
    for row, example in zip(log_tf, examples):
        row[:] = np.log1p(*unpack(bytes(example.counts)))

    idf = _inverse_document_frequencies(texts)
    projection = idf[:, None] * _top_singular_vectors(
        _normalize_rows(log_tf * idf), dimensions, seed
    )
    vectors = _normalize_rows((log_tf @ projection).astype(np.float64))
    example_labels = np.array([example.label for example in examples])
    return NeighbourModel(
        projection.astype(np.float64), vectors, example_labels, neighbours
    )


def score_quality(documents: DataFrame, model: NeighbourModel) -> DataFrame:
    """Add a ``score`` between 0 and 1, and ``predicted``, which is 1 if the score is at least 0.5.

    Text is the only feature and is compared with every training example. Null texts and texts with
    no words score 0. Other texts score 0.5 if no example is similar or the model has no examples.

    Rows are scored independently, one output row each, even with null or duplicate ids. Texts are
    never truncated. Existing ``score`` and ``predicted`` columns are overwritten, and other columns
    are passed through. Empty input produces an empty result.
    """
    set_default_arrow_batch_size(documents.sparkSession)
    model_broadcast = broadcast_object(documents.sparkSession, model)
    score_udf = F.arrow_udf(
        lambda texts: _score_texts(model_broadcast.value, texts), "double"
    )
    # Prevent a filter on the score from evaluating the UDF a second time.
    score_udf = score_udf.asNondeterministic()
    scored = documents.withColumn("score", score_udf(F.col("text").cast("binary")))
    return scored.withColumn("predicted", (F.col("score") >= NEUTRAL_SCORE).cast("int"))


def _score_texts(model: NeighbourModel, texts: pa.Array) -> pa.Array:
    return pa.array(
        np.concatenate([model.scores(counts) for counts in term_counts(texts)])
    )


def _packed_counts(texts: pa.Array) -> pa.Array:
    return pa.array(
        [pack(row.astype(np.int32)) for block in term_counts(texts) for row in block]
    )


def _inverse_document_frequencies(texts: DataFrame) -> np.ndarray:
    partial_counts = texts.select("text").mapInArrow(
        _count_document_frequencies, "slot long, holders long"
    )
    doc_freqs = np.zeros(SLOTS + 1)
    for slot, count in partial_counts.groupBy("slot").sum("holders").collect():
        doc_freqs[slot] = count
    return (1 + np.log((1 + doc_freqs[SLOTS]) / (1 + doc_freqs[:SLOTS]))).astype(
        np.float32
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count documents per hash slot. One extra slot holds the total document count."""
    doc_freqs = np.zeros(SLOTS + 1, np.int64)
    for batch in batches:
        for counts in term_counts(batch["text"]):
            doc_freqs += np.append(np.count_nonzero(counts, axis=0), len(counts))
    yield pa.record_batch({"slot": np.arange(SLOTS + 1), "holders": doc_freqs})


def _top_singular_vectors(matrix: np.ndarray, rank: int, seed: int) -> np.ndarray:
    """Compute the top right singular vectors by subspace iteration (Halko et al., 2011)."""
    basis = np.random.default_rng(seed).standard_normal(
        (SLOTS, rank + _SVD_OVERSAMPLES), np.float32
    )
    for _ in range(_POWER_ITERATIONS):
        basis = np.linalg.qr(matrix.T @ (matrix @ basis)).Q
    reduced = matrix @ basis
    return basis @ np.linalg.eigh(reduced.T @ reduced).eigenvectors[:, -rank:]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    rows /= np.maximum(np.sqrt(np.einsum("ij,ij->i", rows, rows)), 1e-30)[:, None]
    return rows
