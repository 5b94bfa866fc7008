"""Summary statistics for the landed readings."""

from pyspark.sql import DataFrame, SparkSession

from sitepulse.operators import conditions, sketches
from sitepulse.operators.prepare import device_points, points
from sitepulse.plans.common import read_sensor_readings


def daily_conditions_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily conditions at the device, site and fleet level."""
    return conditions.daily_rollup(device_points(read_sensor_readings(spark, data_dir)))


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the clustering features for each site."""
    return conditions.correlate_measures(points(read_sensor_readings(spark, data_dir)))


def approx_measure_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per device and measure, for choosing filter bounds."""
    return sketches.measure_quantiles(read_sensor_readings(spark, data_dir))


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct readings and active devices, for sizing replays."""
    return sketches.distinct_by_day(read_sensor_readings(spark, data_dir))
