"""Table readers, output locations and weather bounds shared by the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from sitepulse.functions.ranges import parse_weather_ranges
from sitepulse.sources.deliveries import DeliveryStore
from sitepulse.sources.tables import read_table
from sitepulse.workspace import new_temp_path

# Cool temperature with moderate humidity.
TARGET_WEATHER = {"temperature_max": 22.3, "humidity_min": 50, "humidity_max": 76}
TARGET_RANGES = parse_weather_ranges(TARGET_WEATHER)


def read_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_readings")


def saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_models")


def read_scored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_readings")


def create_store(spark: SparkSession, purpose: str) -> DeliveryStore:
    return DeliveryStore(spark, new_temp_path(spark, purpose), compressed=True)
