"""Range and weather queries over typed results. All bounds are pushed down to the scan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numbers import any_of
from sitepulse.functions.ranges import Ranges, parse_weather_ranges, within_ranges
from sitepulse.operators.generations import check_generation
from sitepulse.schema import GENERATIONS


def range_filter(results: DataFrame, ranges: Ranges) -> DataFrame:
    """Return the rows that satisfy all ranges. See ``within_ranges`` for the matching rules."""
    return results.filter(within_ranges(results.schema, ranges))


def match_specs(results: DataFrame, specs: Mapping[str, Ranges]) -> DataFrame:
    """Apply named range filters in one scan, returning a row per ``spec_name`` and matching row."""
    predicates = {
        name: within_ranges(results.schema, ranges) for name, ranges in specs.items()
    }
    matched_specs = F.array(
        *(F.when(predicate, name) for name, predicate in predicates.items())
    )
    return (
        results.filter(any_of(predicates.values()))
        .withColumn("spec_name", F.explode(matched_specs))
        .filter(F.isnotnull("spec_name"))
    )


def predictions_within(
    results: DataFrame, generation: str, ranges: Ranges
) -> DataFrame:
    """Return the stored cluster assignments of a generation's readings within ``ranges``."""
    check_generation(generation)
    generation_results = results.filter(F.col("generation") == generation)
    return range_filter(generation_results, ranges).select("site_id", "prediction")


def filter_by_weather(results: DataFrame, **bounds: float) -> DataFrame:
    """Return the readings from all known generations that fall within the weather bounds."""
    known_results = results.filter(F.col("generation").isin(*GENERATIONS))
    matches = range_filter(known_results, parse_weather_ranges(bounds))
    return matches.select("site_id", "generation", "device", "humidity", "temp")
