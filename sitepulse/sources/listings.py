"""Build and write listings: the full records of each result file, in order, keyed by file stem.

A file's records may be too large for one row or one task, so they are stored as consecutive rows
of a sorted table. On disk, each stem is a partition folder whose part files are ordered by
name.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.session import limit_listing_parallelism
from sitepulse.sources.tables import compression_options
from sitepulse.workspace import lookup

FILE_KEY = ["site_id", "generation", "file_stem"]

_PARTITION_COLUMNS = ["site_id", "generation", "stem"]
_MAX_FOLDER_NAME_LENGTH = 120


def listing(records: DataFrame) -> DataFrame:
    """Sort records by file and ``line_no``, adding the row count per ``FILE_KEY`` as ``file_rows``.

    Also adds ``stem``, the file stem encoded for use as a folder name.
    """
    counts_df = records.groupBy(FILE_KEY).agg(F.count("*").alias("file_rows"))
    stem = F.url_encode("file_stem")
    stem = F.when(F.length(stem) <= _MAX_FOLDER_NAME_LENGTH, stem).otherwise(
        F.sha2(stem, 256)
    )
    joined_df = records.join(lookup(counts_df.withColumn("stem", stem)), FILE_KEY)
    # Write time depends on file count rather than size, so small partitions must not be coalesced.
    n_partitions = int(joined_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [*_PARTITION_COLUMNS, "line_no"]
    return joined_df.repartitionByRange(n_partitions, *sort_cols).sortWithinPartitions(
        sort_cols
    )


def write_listing(
    df: DataFrame, folder: str, file_format: str = "json", compressed: bool = False
) -> DataFrame:
    """Write a listing to a new folder and read it back."""
    options = {
        "ignoreNullFields": "false",
        **compression_options(file_format, compressed),
    }
    df.write.save(folder, file_format, partitionBy=_PARTITION_COLUMNS, **options)
    with limit_listing_parallelism(df.sparkSession):
        return df.sparkSession.read.load(folder, file_format, df.schema)
