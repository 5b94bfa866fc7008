"""Find and redact secrets, using guess cost to distinguish real credentials from placeholders."""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from sitepulse.llm.guess_cost import COMMON_WORDS, GuessCostEstimator

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "credential")
REDACTED = "[secret]"

_ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII | re.IGNORECASE,
)
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX = re.compile("[0-9a-f]{24,}")

_NAME = (
    "pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    "|(?:api|access|auth|private|secret)[_-]?key"
)
_CREDENTIAL_CONTEXT = re.compile(
    rf"""
    (?: (?:{_NAME}) ["']? [\x20\t]* (?:=>|:=|[:=]) [\x20\t]*
      | --(?:{_NAME}) \x20+
      | (?:password\x20is|bearer) \x20+ (?=\S*[0-9])
    )
    (?: "([^"\n]+)" | '([^'\n]+)' | ([^\s"',;]+) )
    | :// [^\s/:@]+ : ([^\s/@]+) @
    """,
    re.ASCII | re.IGNORECASE | re.VERBOSE,
)
# Every text with a finding matches this, and Arrow filters out the rest much faster than Python.
_PREFILTER_PATTERN = (
    f"(?i:{_NAME}|bearer)|://[^/@]+@|{_ACCESS_KEY.pattern}|{_HEX.pattern}"
)

_SPAN_TYPE = (
    "struct<kind: string, start: int, end: int, bits: double, patterns: array<string>>"
)
_SCAN_RESULT_SCHEMA = f"spans array<{_SPAN_TYPE}>, redacted string"


def scan_secrets(
    documents: DataFrame, min_bits: float = 24.0, words: Sequence[str] = COMMON_WORDS
) -> DataFrame:
    """Return each document's ``doc_id``, secret ``spans`` and redacted ``text``.

    Spans use end-exclusive code point offsets and are sorted by start, then by kind:

    - ``assign``: a password, secret, token or API key assigned a value of six or more characters;
    - ``access``: a cloud access key id;
    - ``hex``: 24 or more hexadecimal digits;
    - ``credential``: a value in an assignment, command line, URL or bearer header with a guess cost
      of at least ``min_bits``, given the ranked dictionary ``words``. These spans also include
      that cost in ``bits`` and the ``patterns`` of the lowest-cost guess.

    Each input row is scanned independently and produces one output row, even if its id is null or
    duplicated. Null texts are treated as empty, and texts and values are never truncated. Other
    columns are ignored, and empty input produces an empty result.
    """
    text = F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))
    estimator = GuessCostEstimator(words)
    result_type = to_arrow_type(DataType.fromDDL(_SCAN_RESULT_SCHEMA))
    scan_udf = F.arrow_udf(
        lambda texts: _scan(estimator, min_bits, result_type, texts),
        _SCAN_RESULT_SCHEMA,
    )
    return documents.select(
        "doc_id", text.alias("text"), scan_udf(text).alias("scanned")
    ).select(
        "doc_id", "scanned.spans", F.coalesce("scanned.redacted", "text").alias("text")
    )


def _scan(
    estimator: GuessCostEstimator,
    min_bits: float,
    result_type: pa.DataType,
    texts: pa.Array,
) -> pa.Array:
    results = [([], None)] * len(texts)
    for row_idx in pc.indices_nonzero(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row_idx].as_py()
        spans = [*_find_base_spans(text), *_find_credentials(text, estimator, min_bits)]
        spans.sort(key=lambda span: (span["start"], KINDS.index(span["kind"])))
        results[row_idx] = (spans, _redact(text, spans) if spans else None)
    return pa.array(results, result_type)


def _find_base_spans(text: str) -> Iterator[dict]:
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[2]) >= _MIN_ASSIGNED_LENGTH
    )
    matches_by_kind = assignments, _ACCESS_KEY.finditer(text), _HEX.finditer(text)
    for kind, matches in zip(BASE_KINDS, matches_by_kind):
        yield from ({"kind": kind, "start": m.start(), "end": m.end()} for m in matches)


def _find_credentials(
    text: str, estimator: GuessCostEstimator, min_bits: float
) -> Iterator[dict]:
    for match in _CREDENTIAL_CONTEXT.finditer(text):
        start, end = match.span(match.lastindex)
        segments = estimator.segments(text[start:end])
        bits = sum(s.bits for s in segments)
        patterns = [s.pattern for s in segments]
        if bits >= min_bits:
            yield dict(
                kind="credential", start=start, end=end, bits=bits, patterns=patterns
            )


def _redact(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], REDACTED]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])
