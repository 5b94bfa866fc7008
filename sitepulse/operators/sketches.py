"""Approximate aggregations using sketches whose size does not grow with the number of readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.numbers import is_finite
from sitepulse.operators.prepare import cast_measures, drop_null_devices
from sitepulse.schema import MEASURES, PLACE_KEY

QUANTILES = {"p01": 0.01, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def measure_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Return count, min, max and approximate quantiles of finite values per device and measure."""
    finite_values = cast_measures(drop_null_devices(readings)).withColumns(
        {name: F.when(is_finite(name), F.col(name)) for name in MEASURES}
    )
    summaries = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("n_values"),
            F.min(name).alias("min_value"),
            F.max(name).alias("max_value"),
            F.percentile_approx(
                name, list(QUANTILES.values()), int(1 / rank_error)
            ).alias("found"),
        )
        for name in MEASURES
    )
    return (
        finite_values.groupBy("device")
        .agg(F.array(*summaries).alias("summaries"))
        .select("device", F.inline("summaries"))
        .filter(F.col("n_values") > 0)
        .withColumns(
            {name: F.col("found")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("found")
    )


def distinct_by_day(readings: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct devices and readings per landing date, plus cumulative distinct readings.

    Each date uses HyperLogLog sketches with ``2 ** precision`` buckets, giving a standard error of
    0.8% by default. The cumulative count merges the sketches in a window over one row per date.
    """
    daily_sketches = (
        drop_null_devices(readings)
        .filter(F.col("ts").isNotNull())
        .groupBy(F.col("landed_at").cast("date").alias("landed_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("device"), precision).alias("devices"),
            F.hll_sketch_agg(F.xxhash64(*PLACE_KEY, "ts"), precision).alias("readings"),
        )
    )
    cumulative_sketch = F.hll_union_agg("readings").over(Window.orderBy("landed_date"))
    return daily_sketches.select(
        "landed_date",
        "n_rows",
        F.hll_sketch_estimate("devices").alias("est_devices"),
        F.hll_sketch_estimate("readings").alias("est_readings"),
        F.hll_sketch_estimate(cumulative_sketch).alias("est_readings_to_date"),
    )
