import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sitepulse.llm import queries
from sitepulse.llm.mixing import Mixture, mix_sources
from tests.llm import brute_force
from tests.llm.corpora import make_edge_case_texts, load_sample_rows
from tests.support import assert_same_rows

MAX_DOC_TOKENS = 40
_rng = random.Random(1)
_SOURCES = ["web"] * 3000 + ["books"] * 600 + [None] * 300 + ["law"] * 60
ROWS = [
    (i, source, _rng.randint(1, MAX_DOC_TOKENS)) for i, source in enumerate(_SOURCES)
]
SOURCE_TOKEN_TOTALS = {
    source: sum(row[2] for row in ROWS if row[1] == source) for source in set(_SOURCES)
}


def run_mix_sources(spark, mixture, partitions=3):
    documents = spark.createDataFrame(ROWS, "doc_id long, source string, size long")
    return mix_sources(documents.repartition(partitions), mixture, F.col("size"))


def count_tokens_by_source(samples):
    totals = Counter()
    for row in samples:
        totals[row.source] += row.n_tokens
    return totals


def test_weights_match_target_entropy_and_samples_match_weights(spark):
    samples = run_mix_sources(
        spark, Mixture(budget=1.5, target_bits=1.6, max_epochs=100)
    ).collect()
    weights = {row.source: row.weight for row in samples}
    exponent = samples[0].exponent
    norm = sum(tokens**exponent for tokens in SOURCE_TOKEN_TOTALS.values())

    assert weights == pytest.approx(
        {s: tokens**exponent / norm for s, tokens in SOURCE_TOKEN_TOTALS.items()}
    )
    assert -sum(w * math.log2(w) for w in weights.values()) == pytest.approx(1.6)
    for fraction in 0.25, 1.0:
        sampled_tokens = count_tokens_by_source(
            row for row in samples if row.mix_position <= fraction
        )
        for source, weight in weights.items():
            quota = weight * 1.5 * sum(SOURCE_TOKEN_TOTALS.values())
            assert (
                abs(sampled_tokens[source] - fraction * quota) <= MAX_DOC_TOKENS / 2 + 1
            )

    sample_counts = Counter(row.doc_id for row in samples)
    for source in SOURCE_TOKEN_TOTALS:
        counts = {
            sample_counts[doc_id]
            for doc_id, doc_source, _ in ROWS
            if doc_source == source
        }
        assert max(counts) - min(counts) <= 1
    assert len({(row.doc_id, row.epoch) for row in samples}) == len(samples)


def test_max_epochs_limits_flattening(spark):
    samples = run_mix_sources(spark, Mixture(flattening=1.0, max_epochs=3)).collect()
    assert count_tokens_by_source(samples)["law"] == 3 * SOURCE_TOKEN_TOTALS["law"]
    assert max(row.epoch for row in samples) == 2 and 0 < samples[0].exponent < 1


def test_target_below_natural_entropy_leaves_corpus_unchanged(spark):
    samples = run_mix_sources(spark, Mixture(target_bits=0.1)).collect()
    assert sorted(row.doc_id for row in samples) == list(range(len(ROWS)))


def test_sampling_is_independent_of_partitioning(spark):
    assert_same_rows(
        run_mix_sources(spark, Mixture(), 1), run_mix_sources(spark, Mixture(), 7)
    )


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError):
        Mixture(budget=2, max_epochs=1)


def test_handles_edge_cases(odd_documents, no_documents):
    samples = mix_sources(
        odd_documents.withColumn("source", F.lit(None).cast("string"))
    ).collect()
    sizes = {
        (i, len(brute_force.words(text)))
        for i, text in make_edge_case_texts()
        if i is not None
    }
    assert sorted((row.doc_id, row.n_tokens) for row in samples) == sorted(
        s for s in sizes if s[1]
    )
    assert mix_sources(no_documents).collect() == []


def test_query_approximately_preserves_total_word_count(spark, corpus_dir):
    n_words = sum(
        len(brute_force.words(text))
        for (text,) in load_sample_rows("documents", "text")
    )
    sampled_tokens = count_tokens_by_source(
        queries.source_mixture(spark, corpus_dir).collect()
    )
    assert sampled_tokens.total() == pytest.approx(n_words, rel=0.05)
