"""Encode, validate and decode broker messages, each holding one reading as a UTF-8 JSON object."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.json_text import is_json_object, parse_strict, quote_values
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.schema import TOPIC, WIRE_FIELDS, WIRE_SCHEMA


def filter_by_topic(messages: DataFrame, topic: str = TOPIC) -> DataFrame:
    return messages.filter(F.col("topic") == topic).drop("topic")


def encode_messages(readings: DataFrame) -> DataFrame:
    """Replace the wire fields with a JSON ``payload``, preserving null fields."""
    json_text = F.to_json(F.struct(*WIRE_FIELDS), {"ignoreNullFields": "false"})
    return readings.withColumn("payload", json_text.cast("binary")).drop(*WIRE_FIELDS)


def validate_payloads(messages: DataFrame) -> DataFrame:
    """Add ``status``: ``empty``, ``not_utf8``, ``corrupt`` (not exactly one object) or ``ok``."""
    return with_materialized_columns(
        messages, {"status": _payload_status(is_json_object(_text()))}
    )


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Add ``status`` and the wire fields, which are null unless the status is ``ok``."""
    reading = parse_strict(quote_values(_text(), WIRE_FIELDS), f"struct<{WIRE_SCHEMA}>")
    decoded_df = with_materialized_columns(
        messages, {"reading": F.when(F.is_valid_utf8(_text()), reading)}
    )
    status = _payload_status(F.col("reading").isNotNull())
    return decoded_df.select(*messages.columns, status.alias("status"), "reading.*")


def _text() -> Column:
    return F.col("payload").cast("string")


def _payload_status(is_object: Column) -> Column:
    return (
        F.when(F.isnull("payload") | (F.octet_length("payload") == 0), "empty")
        .when(~F.is_valid_utf8(_text()), "not_utf8")
        .when(is_object, "ok")
        .otherwise("corrupt")
    )
