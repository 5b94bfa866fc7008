"""Tests for tracing messages through the pipeline stages, using synthetic readings."""

import json

from sitepulse.plans import training
from sitepulse.streaming import tracing
from tests import made_up_tables
from tests.made_up_tables import at
from tests.support import count_max_broadcast_rows, to_sorted_tuples
from tests.test_training import readings


def test_tracing_does_not_broadcast_per_message_rows(spark, tmp_path, monkeypatch):
    payloads = (json.dumps(fields).encode() for fields in readings(200))
    messages = [
        (1, "telemetry", offset, at(0), payload)
        for offset, payload in enumerate(payloads)
    ]
    data_dir = made_up_tables.write(tmp_path, {"topic_messages": messages})
    monkeypatch.setattr(tracing, "checkpoint", lambda df: df)
    traced_df = training.trace_messages_to_results(spark, data_dir)
    assert count_max_broadcast_rows(traced_df) <= 1
    assert to_sorted_tuples(traced_df) == [
        (1, offset, 1, "stored", "model_1") for offset in range(200)
    ]
