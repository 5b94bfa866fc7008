"""Sensor condition analytics: rollups, correlations, rankings, range crossings and sessions."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.numbers import variance
from sitepulse.functions.ranges import Ranges, within_ranges
from sitepulse.functions.times import from_epoch_seconds, round_down
from sitepulse.operators.ordered import id_slice, with_previous_value, with_row_number
from sitepulse.operators.prepare import drop_null_devices, has_finite_measures
from sitepulse.schema import GENERATIONS, MEASURES, PLACE_KEY
from sitepulse.workspace import lookup

SESSION_KEY = (*PLACE_KEY, "prediction")


def daily_rollup(timestamped_points: DataFrame) -> DataFrame:
    """Aggregate daily conditions at three grains: ``device``, ``site`` and ``fleet``.

    Readings are pre-aggregated by device, so the grouping sets only expand those aggregates.
    """
    date = from_epoch_seconds(F.col("second")).cast("date").alias("reading_date")
    aggregations = {
        "n_points": (F.sum, F.lit(1)),
        "min_temp": (F.min, "temp"),
        "mean_temp": (F.sum, "temp"),
        "max_temp": (F.max, "temp"),
        "mean_humidity": (F.sum, "humidity"),
        "max_co": (F.max, "co"),
        "max_lpg": (F.max, "lpg"),
        "max_smoke": (F.max, "smoke"),
        "n_light": (F.sum, "light"),
        "n_motion": (F.sum, "motion"),
    }
    device_stats = timestamped_points.groupBy(date, *PLACE_KEY).agg(
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in aggregations.items()
        )
    )
    keys = ["reading_date", *PLACE_KEY]
    rollup = device_stats.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items())
    )
    grain = F.when(F.isnull("site_id"), "fleet").when(F.isnull("device"), "site")
    return rollup.select(grain.otherwise("device").alias("grain"), "*").withColumns(
        {
            name: F.col(name) / F.col("n_points")
            for name in ("mean_temp", "mean_humidity")
        }
    )


def correlate_measures(points: DataFrame) -> DataFrame:
    """Compute pairwise Pearson correlations per site; null if either measure is constant."""
    pairs = (
        F.struct(
            F.lit(a).alias("measure_a"),
            F.lit(b).alias("measure_b"),
            F.count("*").alias("n_points"),
            F.try_divide(F.covar_pop(a, b), F.sqrt(variance(a) * variance(b))).alias(
                "correlation"
            ),
        )
        for a, b in combinations(MEASURES, 2)
    )
    site_stats = points.groupBy("site_id").agg(F.array(*pairs).alias("pairs"))
    correlation = F.col("correlation")
    clamped = F.when(F.abs(correlation) > 1, F.signum(correlation)).otherwise(
        correlation
    )
    return site_stats.select("site_id", F.inline("pairs")).withColumn(
        "correlation", clamped
    )


def filter_weather_readings(results: DataFrame) -> DataFrame:
    """Keep stored results with a known generation and a finite temperature and humidity."""
    return results.filter(
        F.col("generation").isin(*GENERATIONS)
        & has_finite_measures(["temp", "humidity"])
    )


def rank_places(results: DataFrame, ranges: Ranges) -> DataFrame:
    """Rank places across sites by their share of readings in ``ranges``, omitting zero shares."""
    in_range = within_ranges(results.schema, ranges)
    place_stats = (
        drop_null_devices(filter_weather_readings(results))
        .groupBy(*PLACE_KEY)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(in_range).alias("n_matches"),
            (F.count_if(in_range) / F.count("*")).alias("match_share"),
            F.avg(F.when(in_range, F.col("temp"))).alias("mean_temp"),
            F.avg(F.when(in_range, F.col("humidity"))).alias("mean_humidity"),
        )
        .filter(F.col("n_matches") > 0)
    )
    order_by = [F.desc("match_share"), F.desc("n_matches"), *PLACE_KEY]
    return with_row_number(place_stats, [], order_by, "rank_no")


def find_range_crossings(
    points: DataFrame, ranges: Ranges, initial_state: DataFrame
) -> DataFrame:
    """Find the points at which a place enters or leaves ``ranges``, in ``reading_id`` order.

    ``initial_state`` has the place key and its prior ``inside`` flag. Other places start outside.
    """
    in_range = within_ranges(points.schema, ranges).alias("inside")
    flagged = points.select(
        "reading_id", *PLACE_KEY, "ts", "humidity", "temp", in_range
    )
    lagged = with_previous_value(
        flagged,
        PLACE_KEY,
        ["reading_id"],
        F.col("inside"),
        "previous",
        id_slice("reading_id"),
    )
    state_lookup = lookup(
        initial_state.select(*PLACE_KEY, F.col("inside").alias("at_start"))
    )
    return (
        lagged.filter(~F.col("inside").eqNullSafe(F.col("previous")))
        .join(state_lookup, list(PLACE_KEY), "left")
        .filter(F.col("inside") != F.coalesce("previous", "at_start", F.lit(False)))
        .withColumn("crossing", F.when(F.col("inside"), "enter").otherwise("leave"))
        .select("reading_id", *PLACE_KEY, "crossing", "ts", "humidity", "temp")
    )


def build_partial_sessions(scored: DataFrame, max_gap: int) -> DataFrame:
    """Aggregate timestamped, scored points into partial sessions by ``max_gap``-second bucket."""
    return (
        scored.groupBy(*SESSION_KEY, round_down(F.col("second"), max_gap).alias("slot"))
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("n_points"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, max_gap: int) -> DataFrame:
    """Merge partial sessions that overlap or are at most ``max_gap`` seconds apart.

    The number of partial sessions per key scales with its time span, not its number of readings.
    """
    window = Window.partitionBy(*SESSION_KEY).orderBy("first_second")
    previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "begins", F.col("first_second") - previous_end > max_gap
        )
        .withColumn("stay_no", F.count_if("begins").over(window))
        .groupBy(*SESSION_KEY, "stay_no")
        .agg(
            F.min("first_second").alias("first_second"),
            F.max("last_second").alias("last_second"),
            F.sum("n_points").alias("n_points"),
        )
        .drop("stay_no")
    )
