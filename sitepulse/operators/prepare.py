"""Parse raw text into typed readings and feature vectors, for batch and streaming DataFrames.

A reading is *valid* if its five measures are numbers, and a *point* if they are also finite.
"""

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numbers import (
    all_of,
    count_true,
    is_finite,
    is_number,
    to_flag,
    to_number,
)
from sitepulse.functions.ranges import Ranges, within_ranges
from sitepulse.functions.times import valid_epoch_second
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.schema import FLAGS, MEASURES


def is_valid(measures: Sequence[str] = MEASURES) -> Column:
    return all_of(is_number(measure) for measure in measures)


def has_finite_measures(measures: Sequence[str] = MEASURES) -> Column:
    return all_of(is_finite(measure) for measure in measures)


def cast_measures(readings: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Cast the measures to 32-bit floats. Unparseable values become null."""
    return with_materialized_columns(
        readings, {name: to_number(name) for name in measures}
    )


def encode_flags(readings: DataFrame, flags: Sequence[str] = FLAGS) -> DataFrame:
    """Encode the flags as 0 or 1."""
    return readings.withColumns({name: to_flag(F.col(name)) for name in flags})


def cast_readings(readings: DataFrame) -> DataFrame:
    """Cast the measures, and any flag columns present, to numeric types."""
    flags = [flag for flag in FLAGS if flag in readings.columns]
    return encode_flags(cast_measures(readings), flags)


def drop_invalid(typed_df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Drop readings with a null or NaN measure."""
    return typed_df.filter(is_valid(measures))


def fill_missing(
    typed_df: DataFrame, measures: Sequence[str] = MEASURES, value: float = 0.0
) -> DataFrame:
    """Replace null and NaN measures with ``value``, and count the replacements in ``n_filled``."""
    n_filled = count_true(~is_number(measure) for measure in measures)
    return typed_df.withColumn("n_filled", n_filled).fillna(
        value, subset=list(measures)
    )


def assemble_features(
    valid_df: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Assemble the unscaled measures into a Spark ML vector column, ``features``."""
    return VectorAssembler(inputCols=list(measures), outputCol="features").transform(
        valid_df
    )


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid typed readings, which count toward a site's generations."""
    return drop_invalid(cast_readings(readings))


def points(readings: DataFrame) -> DataFrame:
    """Return the typed readings with finite measures, which can be clustered and scored."""
    return cast_readings(readings).filter(has_finite_measures())


def filter_points_in_ranges(readings: DataFrame, ranges: Ranges) -> DataFrame:
    """Return the points within ``ranges``. Other measures are parsed only for matching rows."""
    parsed_df = cast_measures(readings, list(ranges))
    in_range_df = parsed_df.filter(within_ranges(parsed_df.schema, ranges))
    other_measures = [measure for measure in MEASURES if measure not in ranges]
    return cast_measures(in_range_df, other_measures).filter(has_finite_measures())


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``second``, the event time in epoch seconds, or null if the timestamp is invalid."""
    return with_materialized_columns(readings, {"second": valid_epoch_second("ts")})


def filter_valid_timestamps(readings: DataFrame) -> DataFrame:
    """Return the readings with a valid event time, which is added as ``second``."""
    return with_event_time(readings).filter(F.col("second").isNotNull())


def drop_null_devices(readings: DataFrame) -> DataFrame:
    return readings.filter(F.col("device").isNotNull())


def device_points(readings: DataFrame) -> DataFrame:
    """Return the points with a non-null device and a valid event time."""
    return points(filter_valid_timestamps(drop_null_devices(readings)))
