"""Shared helpers for reading, deduplicating and processing the corpus tables."""

import pickle
from collections.abc import Sequence

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.session import temporary_settings
from sitepulse.workspace import checkpoint, checkpoint_with_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(df: DataFrame, key: str = "doc_id") -> DataFrame:
    """Drop rows with a null id and keep the greatest row for each remaining id.

    Rows are ordered by their columns cast to strings, from left to right, nulls first. Only the ids
    are shuffled to detect duplicates, so a table without duplicates needs just the null filter.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    duplicates = checkpoint_with_size(
        valid_df.groupBy(key).count().filter("count > 1").select(key)
    )
    if duplicates.empty:
        return valid_df
    duplicate_ids = duplicates.for_join
    columns = [column(name) for name in df.columns]
    sort_key = F.array(*(col.cast("string") for col in columns))
    max_rows = (
        valid_df.join(duplicate_ids, key, "left_semi")
        .groupBy(key)
        .agg(F.max_by(F.struct(*columns), sort_key).alias("row"))
    )
    return (
        valid_df.join(duplicate_ids, key, "left_anti")
        .select(*columns)
        .union(max_rows.select("row.*"))
    )


def get_texts_by_id(documents: DataFrame) -> DataFrame:
    """Return a 64-bit ``doc_id`` and non-null ``text``, deduplicated by ``deduplicate_by_id``."""
    text = F.coalesce(F.col("text"), F.lit("")).alias("text")
    return deduplicate_by_id(documents.select(F.col("doc_id").cast("long"), text))


def total_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Both the JVM and Python retain buffers several times the batch size. The setting is not restored
    because DataFrames are lazy and Spark reads it only at execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "3m")


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint a small result and eagerly clean up its large upstream shuffle files."""
    with temporary_settings(df.sparkSession, {_SHUFFLE_CLEANUP_CONF: True}):
        # The setting is read at planning time, so force a new query plan.
        return checkpoint(df.select("*"))


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a value with its class definitions, so executors do not need them installed."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


class _Pickled(bytes):
    def __reduce_ex__(self, protocol: int) -> tuple:
        return pickle.loads, (bytes(self),)


def expand_struct(
    df: DataFrame, keep_columns: Sequence[str], struct_col: Column
) -> DataFrame:
    """Select ``keep_columns`` and add the struct's fields, replacing columns of the same name."""
    temp_name = unique_column_name(df, "record")
    struct_df = df.select(*map(column, keep_columns), struct_col.alias(temp_name))
    fields = {
        name: F.col(temp_name)[name]
        for name in struct_df.schema[temp_name].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_name)


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {existing.lower() for existing in df.columns}
    while name in existing_names:
        name += "_"
    return name


def column(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
