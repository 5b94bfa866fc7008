"""Readers and writers for telemetry, model and result storage."""
