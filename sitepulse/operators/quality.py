"""Data quality checks for landed readings: invalid values, duplicates, late arrivals and gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.numbers import any_of, is_finite, to_number
from sitepulse.functions.times import (
    SECONDS_PER_DAY,
    epoch_second,
    from_epoch_seconds,
    round_down,
)
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.operators.ordered import id_slice, with_preceding_max
from sitepulse.operators.prepare import (
    cast_measures,
    drop_null_devices,
    has_finite_measures,
    is_valid,
    filter_valid_timestamps,
    with_event_time,
)
from sitepulse.schema import FLAGS, MEASURES, PLACE_KEY, WIRE_FIELDS

LATE_SECONDS = 300
MAX_GAP_SECONDS = 300


def with_validation_errors(readings: DataFrame) -> DataFrame:
    """Add ``problems``: the ``measure``, ``raw_text`` and ``reason`` of each non-finite measure.

    The column is null for readings with no errors.
    """
    parsed_cols = {f"_{name}": to_number(name) for name in MEASURES}
    checks = (
        F.struct(
            F.lit(name).alias("measure"),
            F.col(name).alias("raw_text"),
            _invalid_reason(F.col(name), F.col(parsed_col)).alias("reason"),
        )
        for name, parsed_col in zip(MEASURES, parsed_cols)
    )
    errors = F.when(
        any_of(~is_finite(parsed_col) for parsed_col in parsed_cols),
        F.filter(F.array(*checks), lambda check: check.reason.isNotNull()),
    )
    return (
        with_materialized_columns(readings, parsed_cols)
        .withColumn("problems", errors)
        .drop(*parsed_cols)
    )


def _invalid_reason(text: Column, value: Column) -> Column:
    return (
        F.when(text.isNull(), "missing")
        .when(text.rlike(r"\A\s*\z"), "blank")
        .when(value.isNull(), "not_number")
        .when(F.isnan(value), "nan")
        .when(~is_finite(value), "infinite")
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Deduplicate each site's readings on their raw fields, keeping the first occurrence.

    ``n_copies`` counts the occurrences and ``n_batches`` the distinct batches they arrived in.
    """
    return readings.groupBy("site_id", *WIRE_FIELDS).agg(
        F.min("reading_id").alias("reading_id"),
        F.min_by("batch_no", "reading_id").alias("batch_no"),
        F.min_by("landed_at", "reading_id").alias("landed_at"),
        F.count("*").alias("n_copies"),
        F.count_distinct("batch_no").alias("n_batches"),
    )


def quality_by_device(readings: DataFrame) -> DataFrame:
    """Count the readings per device that preprocessing drops or silently misinterprets."""
    has_invalid_flag = any_of(
        F.isnull(flag) | ~F.col(flag).isin("true", "false") for flag in FLAGS
    )
    return (
        with_event_time(cast_measures(readings))
        .groupBy("device")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("site_id").alias("n_sites"),
            F.count_if(~is_valid()).alias("n_dropped"),
            F.count_if(is_valid() & ~has_finite_measures()).alias("n_infinite"),
            F.count_if(has_invalid_flag).alias("n_odd_flags"),
            F.count_if(F.isnull("second")).alias("n_bad_times"),
        )
        .withColumn("dropped_share", F.col("n_dropped") / F.col("n_readings"))
    )


def lag_by_day(readings: DataFrame, late_seconds: int = LATE_SECONDS) -> DataFrame:
    """Compute median and maximum ingestion lag and late-arrival counts per site and landing date.

    A reading is late if its event time is more than ``late_seconds`` behind that of an earlier
    arrival from the same site. The exact median comes from a lag histogram with one-second bins,
    whose size does not grow with the site's row count.
    """
    lag_df = filter_valid_timestamps(readings).select(
        "site_id",
        "reading_id",
        "second",
        F.col("landed_at").cast("date").alias("landed_date"),
        (epoch_second("landed_at") - F.col("second")).alias("lag"),
    )
    high_watermark_df = with_preceding_max(
        lag_df,
        ["site_id"],
        ["reading_id"],
        F.col("second"),
        "newest",
        id_slice("reading_id"),
    )
    day_key = ["site_id", "landed_date"]
    histogram = high_watermark_df.groupBy(*day_key, "lag").agg(
        F.count("*").alias("n"),
        F.count_if(F.col("newest") - F.col("second") > late_seconds).alias("n_late"),
    )
    day_window = Window.partitionBy(*day_key)
    in_upper_half = 2 * F.sum("n").over(day_window.orderBy("lag")) >= F.sum("n").over(
        day_window
    )
    return (
        histogram.withColumn("upper_lag", F.when(in_upper_half, F.col("lag")))
        .groupBy(*day_key)
        .agg(
            F.sum("n").alias("n_readings"),
            F.min("upper_lag").alias("median_lag"),
            F.max("lag").alias("max_lag"),
            F.sum("n_late").alias("n_late"),
        )
    )


def find_reading_gaps(
    readings: DataFrame, max_gap_seconds: int = MAX_GAP_SECONDS
) -> DataFrame:
    """Find gaps between valid readings per ``PLACE_KEY`` and count the invalid readings in each.

    Only gaps longer than ``max_gap_seconds`` are reported, so none fits within a time bucket of
    that length. Each bucket's valid readings are therefore pre-aggregated into one row with their
    first (``second``) and last (``heard``) event times. Invalid readings keep their exact second.
    """
    second = F.col("second")
    last_seen = F.col("last_heard")
    is_invalid = F.col("invalid")
    bucket = F.when(is_invalid, second).otherwise(
        round_down(second, max(int(max_gap_seconds), 1))
    )
    bucketed_df = (
        cast_measures(filter_valid_timestamps(drop_null_devices(readings)))
        .withColumn("invalid", ~is_valid())
        .groupBy(*PLACE_KEY, is_invalid, bucket.alias("period"))
        .agg(
            F.min(second).alias("second"),
            F.max(F.when(~is_invalid, second)).alias("heard"),
            F.count_if(is_invalid).alias("n_invalid"),
        )
        .drop("period")
    )
    day = round_down(second, SECONDS_PER_DAY)
    gaps = (
        with_preceding_max(
            bucketed_df,
            PLACE_KEY,
            [second, is_invalid],
            F.col("heard"),
            "last_heard",
            day,
        )
        .filter(second - last_seen > F.when(is_invalid, 0).otherwise(max_gap_seconds))
        .groupBy(*PLACE_KEY, last_seen)
        .agg(
            F.max(F.when(~is_invalid, second)).alias("heard_again"),
            F.sum("n_invalid").alias("n_invalid"),
        )
    )
    return gaps.filter(F.isnotnull("heard_again")).select(
        *PLACE_KEY,
        from_epoch_seconds(last_seen).alias("silent_from"),
        from_epoch_seconds(F.col("heard_again")).alias("silent_to"),
        (F.col("heard_again") - last_seen).alias("silent_seconds"),
        "n_invalid",
    )
