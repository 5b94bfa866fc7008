"""Tests for PII redaction. All names, addresses and numbers are synthetic."""

import math
import random

import pytest

from sitepulse.llm import queries
from sitepulse.llm.sanitise import (
    RedactionPolicy,
    find_entities,
    find_revealing_terms,
    sanitise,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    TEXT_SCHEMA,
    get_max_text_by_id,
    make_edge_case_texts,
    load_sample_rows,
)
from tests.support import get_executed_plan, to_sorted_tuples

NOTES = [
    "Ask the Zymurgist of Qux at ann@example.com today",
    "🙂 Our zymurgist from Qux: ANN@example.com (the brewery)",
    "Write to ann@example.com, the brewery zymurgist in Qux",
    "The brewery has ann@example.com",
    "A ZYMURGIST came by",
    *["Call the xylographer on +1 (555) 010-0199"] * 3,
    *[f"the bread number {i}" for i in range(200)],
]


@pytest.fixture
def notes(spark):
    return spark.createDataFrame(list(enumerate(NOTES)), TEXT_SCHEMA)


def test_revealing_terms_are_generalised_or_removed_in_all_documents(notes):
    sanitised_rows = sorted(sanitise(notes).collect())
    assert [row.text for row in sanitised_rows] == [
        "Ask the [removed] of [removed] at [email] today",
        "🙂 Our [removed] from [removed]: [email] (the bre*)",
        "Write to [email], the bre* [removed] in [removed]",
        "The bre* has [email]",
        "A [removed] came by",
        *["Call the xylographer on [phone]"] * 3,
        *NOTES[8:],
    ]
    assert [*map(tuple, sanitised_rows[1].spans)] == [
        ("term", 6, 15),
        ("term", 21, 24),
        ("email", 26, 41),
        ("term", 47, 54),
    ]


def test_disclosure_is_pmi_divided_by_self_information(notes):
    policy = RedactionPolicy(max_disclosure=-1.0)
    terms_df = find_revealing_terms(notes, find_entities(notes, policy), policy)
    total = len(NOTES) + 1
    term_counts = [
        ("zymurgist", 3, 4),
        ("qux", 3, 3),
        ("brewery", 3, 3),
        ("the", 4, 207),
    ]
    expected = {
        term: math.log(total * joint_count / (4 * doc_freq)) / math.log(total / 4)
        for term, joint_count, doc_freq in term_counts
    }
    assert dict(terms_df.select("term", "disclosure").collect()) == pytest.approx(
        expected
    )


def test_protected_names_are_treated_as_entities(spark):
    texts = [
        "Dr. Émile Roe, oculist",
        "an oculist, dr. émile roe",
        "oculist DR. ÉMILE ROE",
    ]
    documents_df = spark.createDataFrame(
        list(enumerate([*texts, "Dr. Émile Roes, ocular"])), TEXT_SCHEMA
    )
    sanitised_df = sanitise(
        documents_df, RedactionPolicy(protected_names=["Dr. Émile Roe"])
    )
    expected = [
        "[name], ocu*",
        "an ocu*, [name]",
        "ocu* [name]",
        "Dr. Émile Roes, ocular",
    ]
    assert [row.text for row in sorted(sanitised_df.collect())] == expected


def test_pii_spans_match_brute_force_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        "a",
        "@",
        ".",
        "-",
        " ",
        "+1",
        "_",
        "(",
        "é🙂",
        "\n",
        "0255",
        "256",
        "10.",
        "1.2.3",
    ]
    fragments += ["4111 1111-1111 1111", "x@y.z", "5550100", "00000000000000"]
    rows = [(i, "".join(rng.choices(fragments, k=50))) for i in range(600)]
    sanitised_df = sanitise(spark.createDataFrame(rows, TEXT_SCHEMA))
    for row, (_, text) in zip(sorted(sanitised_df.collect()), rows, strict=True):
        pii_spans = [tuple(span) for span in row.spans if span.kind != "term"]
        assert pii_spans == brute_force.spans(text, brute_force.PII_PATTERNS)


def test_handles_long_repetitive_text_and_many_matches(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " 1",
        "a@" + "b." * 100_000 + "c",
        "a@b.c " * 30_000,
    ]
    sanitised_df = sanitise(spark.createDataFrame(list(enumerate(texts)), TEXT_SCHEMA))
    expected = [*texts[:2], "[email]", "[email] " * 30_000]
    assert [row.text for row in sorted(sanitised_df.collect())] == expected


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    expected = [
        (doc_id, [], text)
        for doc_id, text in get_max_text_by_id(make_edge_case_texts()).items()
    ]
    assert sorted(map(tuple, sanitise(odd_documents).collect())) == expected
    assert sanitise(no_documents).collect() == []


def test_query_matches_brute_force_without_python_udfs(spark, corpus_dir):
    rows = sorted(load_sample_rows("documents", "doc_id", "text"))
    result_df = queries.personal_data_spans(spark, corpus_dir)
    expected = [
        brute_force.build_span_report(*row, brute_force.PII_PATTERNS) for row in rows
    ]
    assert to_sorted_tuples(result_df.drop("spans")) == expected
    assert "Python" not in get_executed_plan(result_df)
