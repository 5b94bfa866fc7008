"""Strict JSON parsing.

``from_json`` stops after the first value and ignores trailing content. To require exactly one
value, the text is wrapped in an envelope that ends in a random sentinel the input cannot forge.
The parser only reaches the sentinel if the text ends where it should.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
MAX_NESTING_DEPTH = 32

_SENTINEL = secrets.token_hex(8)
_JSON_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse ``text`` as exactly one JSON value of ``data_type``, or return null."""
    envelope = F.from_json(
        F.concat(F.lit('{"items":['), text, F.lit(f'],"seal":"{_SENTINEL}"}}')),
        f"items array<{data_type}>, seal string, error string",
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "error"},
    )
    valid_envelopes = F.filter(
        F.array(envelope),
        lambda parsed: parsed.error.isNull()
        & (F.size(parsed.items) == 1)
        & (parsed.seal == _SENTINEL),
    )
    return F.get(F.get(valid_envelopes, 0).items, 0)


def is_json_object(text: Column) -> Column:
    """Check whether ``text`` is exactly one JSON object, ignoring surrounding whitespace."""
    return parse_strict(text, "struct<_: string>").isNotNull()


def parse_object(text: Column, struct_type: str) -> Column:
    """Parse exactly one JSON object, or return null. Fields of the wrong type become null.

    Only text that fails the initial strict parse is parsed again.
    """
    permissive = F.when(
        is_json_object(text), F.from_json(text, struct_type, STRICT_JSON_OPTIONS)
    )
    return F.coalesce(parse_strict(text, struct_type), permissive)


def quote_values(text: Column, keys: Sequence[str]) -> Column:
    """Quote numbers, arrays and objects under ``keys`` so that parsing preserves their raw text.

    Invalid JSON stays invalid.
    """
    key_pattern = rf'("(?:{"|".join(keys)})"\s*+:\s*+)'
    pattern = f"{key_pattern}({_JSON_NUMBER}|{_nested_json_pattern(MAX_NESTING_DEPTH)})"
    key_prefixes, values = (
        F.regexp_extract_all(text, F.lit(pattern), group) for group in (1, 2)
    )
    quoted_values = F.transform(
        values, lambda value: F.btrim(F.to_json(F.array(value)), F.lit("[]"))
    )
    members = F.zip_with(
        key_prefixes, quoted_values, lambda key, value: F.concat(key, value)
    )
    parts = F.zip_with(
        F.split(text, pattern),
        members,
        lambda prefix, member: F.concat_ws("", prefix, member),
    )
    with_nested_quoted = F.when(
        parse_strict(text, "string").isNotNull(), F.array_join(parts, "")
    )
    return (
        F.when(~text.rlike(r'"\s*+:\s*+[-\d\[{]'), text)
        .when(text.rlike(key_pattern + r"[\[{]"), with_nested_quoted)
        .otherwise(F.regexp_replace(text, f"{key_pattern}({_JSON_NUMBER})", '$1"$2"'))
    )


def _nested_json_pattern(max_depth: int) -> str:
    """Build a regex for an array or object in valid JSON, nested up to ``max_depth`` levels."""
    inner = f"|{_nested_json_pattern(max_depth - 1)}" if max_depth > 1 else ""
    return rf'[\[{{](?:[^\[\]{{}}"]++|"(?:[^"\\]++|\\.)*+"{inner})*+[\]}}]'


def variant_text(value: Column) -> Column:
    """Extract a JSON string from a variant, or return null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def variant_number(value: Column) -> Column:
    """Extract a JSON number from a variant as a double, or return null for any other type."""
    is_numeric = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_numeric, value.try_cast("double"))
