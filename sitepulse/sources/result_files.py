"""Read and query JSON Lines result files produced by other runs.

These files are untrusted. If any line is not a single JSON object, the entire file is treated as
corrupt and skipped.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.json_text import is_json_object, parse_object, variant_text
from sitepulse.functions.names import file_stem
from sitepulse.functions.ranges import Ranges, parse_weather_ranges, within_ranges
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.operators.generations import check_generation
from sitepulse.schema import GENERATIONS, MEASURES
from sitepulse.sources import listings
from sitepulse.sources.text_files import folder_below_site, read_lines, site_of
from sitepulse.workspace import (
    checkpoint,
    checkpoint_with_size,
    repartition_for_parallelism,
)

_LOG = logging.getLogger(__name__)

# The type used to parse each field. Measures are read as doubles to keep the written precision.
# Text is read as a variant, because a string field would accept a value of any type.
RESULT_FIELDS = {
    "ts": "variant",
    "device": "variant",
    "co": "double",
    "humidity": "double",
    "light": "int",
    "lpg": "double",
    "motion": "int",
    "smoke": "double",
    "temp": "double",
    "prediction": "int",
    "features": "struct<type: int, indices: array<int>, values: array<double>>",
}

_FILE_KEY = ["site_id", "folder", "file_name"]


def read_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``<folder>/site_id=<n>/<generation>/<file>`` into the ``result_lines`` schema."""
    path = F.col("path")
    return read_lines(spark, folder).select(
        site_of(path).alias("site_id"),
        folder_below_site(path).alias("folder"),
        F.substring_index(path, "/", -1).alias("file_name"),
        "line_no",
        "line_text",
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Summarize each file's malformed lines and whether it is used, ignored or corrupt."""
    validated_df = with_materialized_columns(
        repartition_for_parallelism(lines), {"bad": ~is_json_object(F.col("line_text"))}
    )
    status = (
        F.when(~F.col("folder").isin(*GENERATIONS), "unknown_folder")
        .when(~_is_result_file(), "ignored_name")
        .when(F.count_if("bad") > 0, "damaged")
        .otherwise("used")
    )
    return validated_df.groupBy(*_FILE_KEY).agg(
        F.count("*").alias("n_lines"),
        F.count_if("bad").alias("n_bad"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
        status.alias("status"),
    )


@dataclass(frozen=True)
class ResultFiles:
    """Queries over result lines. Corrupt files are logged and listed in ``report_folder``."""

    lines: DataFrame
    report_folder: str

    def load(
        self,
        generations: Sequence[str] = GENERATIONS,
        fields: Sequence[str] = tuple(RESULT_FIELDS),
        ranges: Ranges | None = None,
    ) -> DataFrame:
        """Load ``fields`` from valid files, with the site, generation, file name and line number.

        Each line is parsed once, for the required fields only, and lines outside ``ranges`` are
        dropped before anything is stored or shuffled. ``features`` is converted to an array.
        """
        for generation in generations:
            check_generation(generation)
        required_fields = [
            name for name in RESULT_FIELDS if name in fields or name in (ranges or {})
        ]
        schema = f"struct<{', '.join(f'{name}: {RESULT_FIELDS[name]}' for name in required_fields)}>"
        result_lines = self.lines.filter(
            F.col("folder").isin(*generations) & _is_result_file()
        )
        records = with_materialized_columns(
            repartition_for_parallelism(result_lines),
            {"record": parse_object(F.col("line_text"), schema)},
        ).select(
            *_FILE_KEY,
            "line_no",
            F.isnull("record").alias("bad"),
            *map(_extract_field, required_fields),
        )
        if ranges is not None:
            records = records.filter(
                F.col("bad") | within_ranges(records[required_fields].schema, ranges)
            )
        records = checkpoint(records)
        valid_df = records.join(self._damaged_files(records), _FILE_KEY, "left_anti")
        generation = F.col("folder").alias("generation")
        return valid_df.select("site_id", generation, "file_name", "line_no", *fields)

    def predictions_in_range(self, generation: str, ranges: Ranges) -> DataFrame:
        """Return the stored cluster predictions for a generation's readings within ``ranges``."""
        return self.load([generation], ["prediction"], ranges or {}).select(
            "site_id", "prediction"
        )

    def weather(self, **bounds: float) -> DataFrame:
        """Return readings from all generations within the bounds of a weather request."""
        fields = ["device", "humidity", "temp"]
        return self.load(GENERATIONS, fields, parse_weather_ranges(bounds)).select(
            "site_id", *fields
        )

    def listing(self, generation: str) -> DataFrame:
        """Return the records of a generation's valid files in the ``listings.listing`` format."""
        df = self.load([generation]).withColumn(
            "file_stem", file_stem(F.col("file_name"))
        )
        return listings.listing(df.drop("file_name"))

    def _damaged_files(self, records: DataFrame) -> DataFrame:
        corrupt_files = checkpoint_with_size(
            records.filter("bad")
            .groupBy(*_FILE_KEY)
            .agg(F.count("*").alias("n_bad"), F.min("line_no").alias("first_bad_line"))
        )
        if not corrupt_files.empty:
            corrupt_files.rows.write.parquet(self.report_folder, mode="append")
            _LOG.warning(
                "Left out the damaged result files listed in %s", self.report_folder
            )
        return corrupt_files.for_join


def _is_result_file() -> Column:
    return F.col("file_name").endswith(".json") & ~F.col("file_name").startswith(".")


def _extract_field(name: str) -> Column:
    value = F.col("record")[name]
    if name == "features":
        value = _to_dense_array(value)
    elif RESULT_FIELDS[name] == "variant":
        value = variant_text(value)
    return value.alias(name)


def _to_dense_array(vector: Column) -> Column:
    """Convert a Spark ML vector's JSON form (type 1 is dense, type 0 sparse) to a dense array."""
    positions = (
        F.array_position(vector["indices"], index) - 1 for index in range(len(MEASURES))
    )
    values = (
        F.coalesce(F.get(vector["values"], pos.cast("int")), F.lit(0.0))
        for pos in positions
    )
    return F.when(vector["type"] == 1, vector["values"]).when(
        vector["type"] == 0, F.array(*values)
    )
