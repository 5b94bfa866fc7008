"""Parsing and validation of the sites' CSV files, using each file's own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitepulse.functions.csv_text import split_fields, unquote
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.schema import WIRE_FIELDS
from sitepulse.sources.text_files import read_lines, site_of
from sitepulse.workspace import lookup, repartition_for_parallelism


def read_csv_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory's CSV files as ``site_id``, ``file_name``, ``line_no`` and ``line_text``."""
    path = F.col("path")
    file_name = F.regexp_replace(path, r"^.*/site_id=[^/]+/|^.*/", "").alias(
        "file_name"
    )
    lines = read_lines(spark, input_dir, "*.csv")
    return lines.select(
        site_of(path).alias("site_id"), file_name, "line_no", "line_text"
    )


def csv_readings(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header, replacing ``line_text`` with the wire fields.

    Without a ``file_name`` column, all lines of a site are treated as one file.
    Fields missing from the header or from a short line are null, and empty fields stay empty.
    If the header has duplicate column names, the last one is used.
    """
    header_names = F.col("names")
    positions = (
        F.size(header_names)
        - F.nullif(F.array_position(F.reverse(header_names), field), F.lit(0))
        for field in WIRE_FIELDS
    )
    keys = _file_key(lines)
    column_mappings = _extract_headers(lines).select(
        *keys, "header_no", F.array(*positions).alias("positions")
    )
    is_data_row = (F.col("line_no") > F.col("header_no")) & (F.col("line_text") != "")
    data_rows = (
        repartition_for_parallelism(lines)
        .join(lookup(column_mappings), keys)
        .filter(is_data_row)
    )
    return with_materialized_columns(
        data_rows, {"fields": split_fields(F.col("line_text"))}
    ).select(
        *lines.drop("line_text").columns,
        *(
            unquote(F.get("fields", F.col("positions")[index].cast("int"))).alias(field)
            for index, field in enumerate(WIRE_FIELDS)
        ),
    )


def check_csv_files(lines: DataFrame) -> DataFrame:
    """Report data quality metrics for each file.

    Lists the wire fields missing from the header, and counts data rows, empty lines, rows with too
    few or too many fields, and repeated headers.
    """
    missing_fields = F.array_join(
        F.array_except(F.lit(list(WIRE_FIELDS)), "names"), ","
    )
    headers = _extract_headers(lines).withColumns(
        {"n_columns": F.size("names"), "missing_fields": missing_fields}
    )
    text = F.col("line_text")
    n_fields = F.col("n_fields")
    is_after_header = F.col("line_no") > F.col("header_no")
    is_data_row = is_after_header & (text != "")
    return (
        with_materialized_columns(lines, {"n_fields": F.size(split_fields(text))})
        .join(lookup(headers.drop("names")), _file_key(lines))
        .groupBy(*_file_key(lines), "n_columns", "missing_fields")
        .agg(
            F.count_if(is_after_header & (text == "")).alias("n_empty"),
            F.count_if(is_data_row).alias("n_rows"),
            F.count_if(is_data_row & (n_fields < F.col("n_columns"))).alias("n_short"),
            F.count_if(is_data_row & (n_fields > F.col("n_columns"))).alias("n_long"),
            F.count_if(is_data_row & (text == F.col("header"))).alias(
                "n_repeated_headers"
            ),
        )
    )


def _file_key(lines: DataFrame) -> list[str]:
    return [name for name in ("site_id", "file_name") if name in lines.columns]


def _extract_headers(lines: DataFrame) -> DataFrame:
    keys = _file_key(lines)
    first_lines = lines.groupBy(keys).agg(F.min("line_no").alias("line_no"))
    return lines.join(lookup(first_lines), [*keys, "line_no"]).select(
        *keys,
        F.col("line_no").alias("header_no"),
        F.col("line_text").alias("header"),
        F.transform(split_fields(F.col("line_text")), unquote).alias("names"),
    )
