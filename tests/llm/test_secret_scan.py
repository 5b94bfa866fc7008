"""Tests for secret scanning. All passwords, keys and tokens are synthetic."""

import random
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sitepulse.llm import queries
from sitepulse.llm.guess_cost import GuessCostEstimator, character_bits
from sitepulse.llm.secret_scan import scan_secrets
from tests.llm import brute_force
from tests.llm.corpora import TEXT_SCHEMA, make_edge_case_texts, load_sample_rows
from tests.support import to_sorted_tuples

GUESSER = GuessCostEstimator()
PARTS = [
    "pass",
    "W0rd",
    "admin",
    "1999",
    "12",
    "abc",
    "qwer",
    "ty",
    "aa",
    "x",
    "!",
    "0312",
    "-",
]


def get_non_credential_spans(row):
    return [tuple(span[:3]) for span in row.spans if span.kind != "credential"]


@pytest.mark.parametrize(
    ("value", "patterns"),
    [
        ("P@ssw0rd", ["word"]),
        ("drowssap1987", ["word", "date"]),
        ("24.12.2001", ["date"]),
        ("xk7xk7xk7xk7", ["repeat"]),
        ("asdfghjkl", ["keyboard_walk"]),
        ("monkeyZ9#klmnop", ["word", "brute_force", "sequence"]),
        ("", []),
    ],
)
def test_patterns_are_recognised(value, patterns):
    assert [segment.pattern for segment in GUESSER.segments(value)] == patterns


@settings(deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=7).map("".join))
def test_segmentation_minimises_guess_cost(value):
    matches = list(GUESSER.matches(value))

    @cache
    def min_cost(start):
        if start == len(value):
            return 0.0
        candidate_costs = [
            m.bits + min_cost(m.end) for m in matches if m.start == start
        ]
        return min([character_bits(value) + min_cost(start + 1), *candidate_costs])

    assert "".join(value[s.start : s.end] for s in GUESSER.segments(value)) == value
    assert GUESSER.bits(value) == pytest.approx(min_cost(0))


def test_redacts_high_entropy_credentials_and_ignores_placeholders(spark):
    expected_redactions = {
        "🙂 pwd = 'k#9Vq 2!zL' ok": "🙂 pwd = '[secret]' ok",
        "db://app:T7fkq0Zp2@host/x": "db://app:[secret]@host/x",
        "run --token Zq81xKp0aa now": "run --token [secret] now",
        "Authorization: Bearer h8Kd02nsLq": "Authorization: Bearer [secret]",
        "token=Zq81xKp0#aa; next": "[secret]; next",
        "password=changeme": "[secret]",
    }
    benign_texts = [
        "pwd: changeme",
        "pwd=xxxxxxxxxxxx",
        "db://user:password@host",
        "a secret is safe",
    ]
    rows = list(enumerate([*expected_redactions, *benign_texts]))
    scanned_rows = scan_secrets(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    assert [row.text for row in scanned_rows] == [
        *expected_redactions.values(),
        *benign_texts,
    ]


def test_secret_spans_match_brute_force_on_random_text(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_key",
        "paſſword",
        "passwd",
        "=",
        ":",
        " ",
        '"',
        "'",
        "é🙂",
        "\n",
        "x1",
    ]
    fragments += ["AKIA", "TESTTEST", "0123456789ab", "secret="]
    rows = [(i, "".join(rng.choices(fragments, k=60))) for i in range(500)]
    scanned_rows = scan_secrets(spark.createDataFrame(rows, TEXT_SCHEMA)).collect()
    expected = [
        brute_force.spans(text, brute_force.SECRET_PATTERNS) for _, text in rows
    ]
    assert [get_non_credential_spans(row) for row in scanned_rows] == expected


def test_handles_edge_cases_and_empty_input(spark, odd_documents, no_documents):
    assert [
        (row.doc_id, get_non_credential_spans(row))
        for row in scan_secrets(odd_documents).collect()
    ] == [
        (doc_id, brute_force.spans(text, brute_force.SECRET_PATTERNS))
        for doc_id, text in make_edge_case_texts()
    ]
    assert scan_secrets(no_documents).collect() == []
    long_secret_df = spark.createDataFrame(
        [(1, "pwd=" + "z" * 50_000 + "Rk4!u9Xw")], TEXT_SCHEMA
    )
    assert scan_secrets(long_secret_df).first().spans[0].patterns == [
        "repeat",
        "brute_force",
    ]


def test_query_matches_brute_force(spark, corpus_dir):
    rows = sorted(load_sample_rows("documents", "doc_id", "text"))
    expected = [
        brute_force.build_span_report(*row, brute_force.SECRET_PATTERNS) for row in rows
    ]
    assert (
        to_sorted_tuples(queries.secret_spans(spark, corpus_dir).drop("spans"))
        == expected
    )
