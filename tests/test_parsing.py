"""Check that number, JSON and CSV parsing matches Python's parsers. All input is synthetic."""

import csv
import io
import json
import math
import random

import pytest
from pyspark.sql import functions as F

from sitepulse.functions.csv_text import split_fields, unquote
from sitepulse.functions.json_text import is_json_object
from sitepulse.functions.numbers import to_flag, to_number
from sitepulse.operators.prepare import assemble_features, drop_invalid, fill_missing
from sitepulse.schema import WIRE_FIELDS, WIRE_SCHEMA
from sitepulse.sources.messages import decode_payloads, encode_messages
from tests.support import assert_same_rows


def apply(spark, column_fn, texts) -> list:
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(column_fn(F.col("text"))).collect()]


def test_parses_numbers(spark):
    cases = {
        " 1.5\t": 1.5,
        "+.5E1": 5.0,
        "1e50": math.inf,
        "-INF": -math.inf,
        "1e-60": 0.0,
    }
    cases |= dict.fromkeys([None, "", "abc", "1,5", "1 5", "1_0", "e1"])
    cases |= dict.fromkeys(["١", "\xa01", "1\x00", " \x1f1"])
    assert apply(spark, lambda _: to_number("text"), cases) == list(cases.values())
    assert all(
        map(math.isnan, apply(spark, lambda _: to_number("text"), ["NaN", " nan "]))
    )


def test_parses_flags(spark):
    texts = ["true", "True", " true", "1", "false", None]
    assert apply(spark, to_flag, texts) == [1, 0, 0, 0, 0, 0]


def test_infinity_is_neither_dropped_nor_filled(spark):
    df = spark.createDataFrame([(None,), (math.nan,), (math.inf,), (0.0,)], "co float")
    valid_df = assemble_features(drop_invalid(df, ["co"]), ["co"])
    assert [list(row.features.toArray()) for row in valid_df.collect()] == [
        [math.inf],
        [0.0],
    ]
    assert fill_missing(df, ["co"]).collect() == [(0, 1), (0, 1), (math.inf, 0), (0, 0)]


def parses_as_json_object(text: str) -> bool:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return isinstance(json.loads(text, parse_constant=reject_constant), dict)
    except ValueError:
        return False


def test_malformed_json_detection_matches_python_parser(spark):
    rng = random.Random(0)
    valid_json = '{"ts": "1\\n", "_": [1, -2.5e3, {"b": null}], "device": true, "z": {"y": "\\u00e9"}}'
    tokens = [*"{}[],:\"'\\ \t\n0-.ex", "NaN", "null", '],"seal":1}', valid_json]
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json + token for token in tokens
    ]
    for _ in range(5000):
        pos = rng.randrange(len(valid_json) + 1)
        texts.append(
            valid_json[:pos] + rng.choice(tokens) + valid_json[pos + rng.randrange(3) :]
        )
    expected = [parses_as_json_object(text) for text in texts]
    assert apply(spark, is_json_object, texts) == expected

    messages = spark.createDataFrame(
        [(text.encode(),) for text in texts], "payload binary"
    )
    assert [
        row.status == "ok" for row in decode_payloads(messages).collect()
    ] == expected


@pytest.mark.parametrize(
    ("payload", "temp"),
    [
        ('{"temp": 22.10}', "22.10"),
        ('{"temp" : -1e400 }', "-1e400"),
        ('{"temp": false}', "false"),
        ('{"temp":{"temp":5}}', '{"temp":5}'),
        ('{"co": 1.0, "temp": [1.10, 2]}', "[1.10, 2]"),
        (
            '{"temp": [ {"co": [], "]": "\\"}$1"} ], "ts": 1}',
            '[ {"co": [], "]": "\\"}$1"} ]',
        ),
        ('{"temp": "1", "temp": "2"}', "2"),
        ('{"temp": "1", "temp": null}', None),
        ('{"Temp": "1", "x": {"temp": 2}}', None),
        ('{"temp": "\\"temp\\": 5"}', '"temp": 5'),
    ],
)
def test_decoding_preserves_raw_field_values(spark, payload, temp):
    messages = spark.createDataFrame([(payload.encode(),)], "payload binary")
    decoded = decode_payloads(messages).first()
    assert (decoded.status, decoded.temp) == ("ok", temp)


def test_messages_round_trip(spark):
    rng = random.Random(1)
    values = [None, "", " ", '"', "\\", "\n\x00", "ü\U0001f321", '"co": 1', "null"]
    rows = [rng.choices(values, k=len(WIRE_FIELDS)) for _ in range(200)]
    readings = spark.createDataFrame(rows, WIRE_SCHEMA)
    messages = encode_messages(readings)
    assert [
        list(json.loads(row.payload).values()) for row in messages.collect()
    ] == rows
    assert_same_rows(decode_payloads(messages).select(*WIRE_FIELDS), readings)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_fields_round_trip(spark, quoting):
    rng = random.Random(2)
    rows = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(n_fields)]
        for n_fields in rng.choices(range(1, 6), k=2000)
    ]
    rows.append(['long "note", ' * 20_000, "end"])
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows(rows)
    lines = buffer.getvalue().splitlines()
    assert (
        apply(spark, lambda line: F.transform(split_fields(line), unquote), lines)
        == rows
    )
