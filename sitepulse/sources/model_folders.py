"""Read and write models in Spark ML's ``KMeansModel`` format: ``metadata`` and ``data`` folders."""

import logging
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructType

from sitepulse.functions.times import epoch_micros, from_epoch_millis
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.models import describe_models, is_usable
from sitepulse.schema import TABLE_SCHEMAS
from sitepulse.session import limit_listing_parallelism
from sitepulse.sources import filesystem
from sitepulse.sources.tables import create_empty_df
from sitepulse.sources.text_files import folder_below_site, site_of, source_path
from sitepulse.workspace import checkpoint, repartition_for_parallelism

_LOG = logging.getLogger(__name__)

_MODEL_CLASS = "org.apache.spark.ml.clustering.KMeansModel"
_CENTERS_SCHEMA = (
    StructType().add("clusterIdx", IntegerType()).add("clusterCenter", VectorUDT())
)
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_DENSE_VECTOR_TYPE = 1
_MAX_LOGGED_EXAMPLES = 20


def export_models(versions: DataFrame, folder: str) -> None:
    """Write each usable model to ``<folder>/site_id=<n>/model_id=<n>``, and log the others.

    Re-exporting a model overwrites its existing files.
    """
    spark = versions.sparkSession
    defaults = KMeansParams()
    _log_skipped("models are unusable", versions.where(~is_usable()).select("model_id"))
    param_map = F.struct(
        F.coalesce("k", F.lit(defaults.k)).alias("k"),
        F.coalesce("seed", F.lit(defaults.seed)).alias("seed"),
        F.coalesce("max_iter", F.lit(defaults.max_iterations)).alias("maxIter"),
        F.coalesce("tol", F.lit(defaults.tolerance)).alias("tol"),
    )
    metadata = F.struct(
        F.lit(_MODEL_CLASS).alias("class"),
        F.floor(epoch_micros("saved_at") / 1000).alias("timestamp"),
        F.lit(spark.version).alias("sparkVersion"),
        F.coalesce("uid", F.format_string("KMeans_%x", "model_id")).alias("uid"),
        param_map.alias("paramMap"),
        F.struct().alias("defaultParamMap"),
        F.struct("model_id", "generation").alias("sitepulse"),
    )
    usable_df = describe_models(versions, kept=["saved_at", "centers"]).where("usable")
    models = repartition_for_parallelism(usable_df).select(
        F.format_string("site_id=%d/model_id=%d", "site_id", "model_id").alias("name"),
        F.to_json(metadata).alias("metadata"),
        "centers",
    )
    filesystem.make_folder(spark, folder)
    arrow_schema = to_arrow_schema(_CENTERS_SCHEMA).with_metadata(
        {_SPARK_SCHEMA_KEY: _CENTERS_SCHEMA.json()}
    )
    write_partition = partial(
        _write_folders, filesystem.to_arrow_uri(spark, folder), arrow_schema
    )
    models.mapInArrow(write_partition, "name string").write.save(
        format="noop", mode="append"
    )


def read_spark_ml_models(spark: SparkSession, path_pattern: str) -> DataFrame:
    """Read the models under a path or glob pattern into the ``saved_models`` schema.

    Models saved directly by Spark ML use their folder name as the generation. Folders with missing
    metadata or centers are logged and skipped.
    """
    if not filesystem.glob(spark, path_pattern):
        return create_empty_df(spark, TABLE_SCHEMAS["saved_models"])
    with limit_listing_parallelism(spark):
        centers_df = spark.read.schema(_CENTERS_SCHEMA).parquet(
            path_pattern, recursiveFileLookup=True
        )
        metadata_df = spark.read.text(path_pattern, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    folder = F.regexp_extract(source_path(), r"(.*/)(?:meta)?data/", 1).alias("folder")
    center = F.struct("clusterIdx", vector_to_array("clusterCenter").alias("center"))
    models = checkpoint(
        centers_df.where(path.rlike("/data/[^/]+$"))
        .groupBy(folder)
        .agg(F.sort_array(F.collect_list(center)).center.alias("centers"))
        .join(
            metadata_df.where(path.rlike("/metadata/[^/]+$")).select(folder, "value"),
            "folder",
            "full",
        )
    )
    is_complete = F.isnotnull("centers") & F.isnotnull("value")
    _log_skipped(
        "model folders lack metadata or centers",
        models.where(~is_complete).select("folder"),
    )

    def get_metadata(key: str) -> Column:
        return F.get_json_object("value", f"$.{key}")

    stored_id = get_metadata("sitepulse.model_id").try_cast("bigint")
    generation = F.coalesce(
        get_metadata("sitepulse.generation"), folder_below_site(F.col("folder"))
    )
    return models.where(is_complete).select(
        F.coalesce(stored_id, F.xxhash64("folder", "value")).alias("model_id"),
        site_of(F.col("folder")).alias("site_id"),
        generation.alias("generation"),
        from_epoch_millis(get_metadata("timestamp").try_cast("bigint")).alias(
            "saved_at"
        ),
        F.col("value").alias("metadata_json"),
        "centers",
    )


def _log_skipped(reason: str, skipped_df: DataFrame) -> None:
    if examples := [name for (name,) in skipped_df.head(_MAX_LOGGED_EXAMPLES)]:
        _LOG.warning(
            "%d %s and were left out, such as %s", skipped_df.count(), reason, examples
        )


def _write_folders(
    root: str, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, base_path = FileSystem.from_uri(root)
    for batch in batches:
        for model in batch.to_pylist():
            folder = f"{base_path}/{model['name']}"
            centers = [
                {
                    "clusterIdx": index,
                    "clusterCenter": {"type": _DENSE_VECTOR_TYPE, "values": center},
                }
                for index, center in enumerate(model["centers"])
            ]
            for subfolder in "data", "metadata":
                file_system.create_dir(f"{folder}/{subfolder}")
            with file_system.open_output_stream(
                f"{folder}/data/part-00000.parquet"
            ) as file:
                pq.write_table(pa.Table.from_pylist(centers, layout), file)
            with file_system.open_output_stream(
                f"{folder}/metadata/part-00000"
            ) as file:
                file.write(f"{model['metadata']}\n".encode())
        yield batch.select(["name"])
