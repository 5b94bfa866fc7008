"""Time arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.functions.numbers import to_number

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_DAY = 86_400

# Timestamps outside this range come from sensor clocks that are unset or report milliseconds.
MIN_EPOCH_SECOND = 1e9
MAX_EPOCH_SECOND = 4e9


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def valid_epoch_second(ts_col: str) -> Column:
    """Parse a sensor timestamp as whole epoch seconds. Invalid or out-of-range values are null."""
    seconds = to_number(ts_col, "double")
    return F.floor(
        F.when((seconds >= MIN_EPOCH_SECOND) & (seconds < MAX_EPOCH_SECOND), seconds)
    )


def epoch_micros(ts_col: str) -> Column:
    """Return epoch microseconds. Avoids ``timestamp_diff``, which shifts times in a DST gap."""
    return F.call_function(
        "div", F.col(ts_col) - _epoch(), F.expr("INTERVAL 1 MICROSECOND")
    )


def epoch_second(ts_col: str) -> Column:
    """Return whole epoch seconds, rounded down."""
    return F.call_function(
        "div",
        round_down(epoch_micros(ts_col), MICROS_PER_SECOND),
        F.lit(MICROS_PER_SECOND),
    )


def round_down(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return value - F.pmod(value, F.lit(step))


def from_epoch_seconds(seconds: Column) -> Column:
    return _epoch() + seconds * F.expr("INTERVAL 1 SECOND")


def from_epoch_millis(millis: Column) -> Column:
    return F.try_add(_epoch(), F.try_multiply(F.expr("INTERVAL 1 MILLISECOND"), millis))


def to_utc(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp, e.g. from a file or broker, to UTC ``TIMESTAMP_NTZ``."""
    return _epoch() + F.unix_micros(timestamp) * F.expr("INTERVAL 1 MICROSECOND")
