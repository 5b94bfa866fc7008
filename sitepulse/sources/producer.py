"""Incrementally publish readings from the sites' CSV files to a topic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.session import run_concurrently
from sitepulse.sources.csv_files import csv_readings
from sitepulse.sources.deliveries import DeliveryStore, Table
from sitepulse.sources.messages import encode_messages
from sitepulse.sources.topics import Topic
from sitepulse.workspace import lookup, checkpoint_with_size

# The state of each file at publish time: its last line number and a digest of its lines.
PUBLISHED = Table(
    "published",
    "site_id bigint, file_name string, last_line bigint, digest bigint",
    read_back=True,
)

_FILE_KEY = ["site_id", "file_name"]


def publish_csv(lines: DataFrame, topic: Topic) -> None:
    """Append one message for each reading that has not been published yet.

    Each site's files are published in natural sort order by name. Files are identified by name and
    content, so reruns are idempotent. If lines were appended to a file, only those are published.
    A renamed or otherwise modified file is republished in full.
    """
    if "file_name" not in lines.columns:
        lines = lines.withColumn("file_name", F.lit(""))
    journal = topic.journal(lines.sparkSession)
    window = Window.partitionBy("site_id").orderBy(
        _natural_sort_key("file_name"), "file_name"
    )
    end_position = F.sum(F.col("last_line") - F.col("first_line") + 1).over(window)
    files = checkpoint_with_size(
        _find_unpublished_files(lines, journal).withColumn("end", end_position)
    )
    if files.empty:
        return
    position = (F.col("end") - 1) - (F.col("last_line") - F.col("line_no"))
    new_readings = (
        csv_readings(lines)
        .join(files.for_join, _FILE_KEY)
        .filter("line_no >= first_line")
    )
    with journal.delivery() as delivery:
        run_concurrently(
            lines.sparkSession,
            lambda: topic.publish(
                encode_messages(new_readings).withColumn("position", position), delivery
            ),
            lambda: delivery.write(PUBLISHED, files.rows),
        )


def _find_unpublished_files(lines: DataFrame, journal: DeliveryStore) -> DataFrame:
    """Return files with new lines (``first_line`` to ``last_line``) and their current digests."""
    digest = F.bit_xor(F.xxhash64("line_no", "line_text"))
    files = lines.groupBy(_FILE_KEY).agg(
        F.min("line_no").alias("first_line"),
        F.max("line_no").alias("last_line"),
        digest.alias("digest"),
    )
    if journal.last_number() < 0:
        return files
    unchanged_prefixes = (
        lines.join(lookup(journal.near(lines).read(PUBLISHED)), _FILE_KEY)
        .filter("line_no <= last_line")
        .groupBy(*_FILE_KEY, "last_line", "digest")
        .agg(digest.alias("found"))
        .filter("found = digest")
    )
    high_water_marks = unchanged_prefixes.groupBy(_FILE_KEY).agg(
        F.max("last_line").alias("known")
    )
    return (
        files.join(high_water_marks, _FILE_KEY, "left")
        .filter("known IS NULL OR known < last_line")
        .withColumn("first_line", F.coalesce(F.col("known") + 1, "first_line"))
        .drop("known")
    )


def _natural_sort_key(column: str) -> Column:
    """Build a natural sort key by zero-padding every number in the string to 20 digits."""
    return F.regexp_replace(
        F.regexp_replace(column, r"\d+", "0" * 20 + "$0"), r"0*(\d{20})", "$1"
    )
