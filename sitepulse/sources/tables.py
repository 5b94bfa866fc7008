"""Read and write Parquet tables: each stage's archived input and unversioned outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.schema import TABLE_SCHEMAS
from sitepulse.sources import filesystem


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_delivery: int | None = None
) -> DataFrame:
    """Read an archived table as a stream.

    The files are unordered, so all existing files form one micro-batch and new files form later
    ones. Jobs that do not depend on order can limit the batch size with ``bytes_per_delivery``.
    """
    path = f"{data_dir}/{name}.parquet"
    if not filesystem.is_folder(spark, path):
        # The streaming file source accepts a single file only as a glob pattern.
        path = f"{data_dir}/{{{name}.parquet}}"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if bytes_per_delivery:
        reader = reader.option("maxBytesPerTrigger", bytes_per_delivery)
    return reader.parquet(path)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back. Fails if the path already exists."""
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def compression_options(file_format: str, compressed: bool) -> dict[str, str]:
    """Return writer options for fast gzip compression of JSON. Parquet is already compressed."""
    if compressed and file_format == "json":
        # Gzip files are not splittable, so cap the number of records per file.
        gzip_options = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
        return {**gzip_options, "maxRecordsPerFile": "500000"}
    return {}


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
