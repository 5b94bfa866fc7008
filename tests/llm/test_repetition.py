import random

from sitepulse.llm import queries
from sitepulse.llm.repetition import evaluate_repetition
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    make_edge_case_texts,
    generate_text,
    load_sample_rows,
)


def assert_repetition_metrics(result_df, rows):
    result_rows = result_df.collect()
    assert [row.doc_id for row in result_rows] == [doc_id for doc_id, _ in rows]
    for row, (_, text) in zip(result_rows, rows):
        assert (
            brute_force.compute_repetition_metrics(text).items() <= row.asDict().items()
        )
        assert row.kept == (not row.base_failed and not row.failed_rules)


def test_each_repetition_type_fails_matching_rule(spark):
    rng = random.Random(1)
    passage = generate_text(rng, 12).replace("\n", " ")
    texts = [
        generate_text(rng, 200),
        " ".join(f"subscribe today w{i:03}" for i in range(40)),
        "\n".join(f"menu\n{generate_text(rng, 9)}" for _ in range(20)),
        f"{passage} {generate_text(rng, 100)} {passage}",
    ]
    clean, dup_bigrams, dup_lines, dup_passage = evaluate_repetition(
        spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA)
    ).collect()

    assert clean.kept
    assert (
        dup_bigrams.failed_rules == ["top_2gram_share"]
        and dup_bigrams.top_2gram_share == 14 / 18
    )
    assert dup_lines.failed_rules == ["dup_line_share"] and dup_lines.n_dup_lines == 19
    assert (
        "dup_10gram_share" in dup_passage.failed_rules
        and dup_passage.n_repeat_words == 24
    )
    assert not any(
        row.base_failed or row.kept for row in (dup_bigrams, dup_lines, dup_passage)
    )


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    assert_repetition_metrics(
        evaluate_repetition(odd_documents), make_edge_case_texts()
    )
    assert evaluate_repetition(no_documents).collect() == []


def test_query_matches_brute_force_and_keeps_high_quality_documents(spark, corpus_dir):
    verdicts_df = queries.repetition_verdicts(spark, corpus_dir)
    assert_repetition_metrics(
        verdicts_df, load_sample_rows("documents", "doc_id", "text")
    )
    high_quality_ids = {
        doc_id
        for doc_id, quality in load_sample_rows("labels", "doc_id", "quality")
        if quality
    }
    assert all(
        row.kept or row.base_failed
        for row in verdicts_df.collect()
        if row.doc_id in high_quality_ids
    )
