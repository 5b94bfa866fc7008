"""A quantile grid over temperature and humidity for estimating weather request match counts.

Each axis is split into buckets at its quantiles. Every cut point gets its own bucket, so frequent
values are counted exactly, and a bucket between two cut points holds at most about 1/256 of the
readings. A bounding box partially overlaps at most four such buckets and counts half of each, which
keeps the error below 0.9%.
"""

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AXES = ("temp", "humidity")
QUANTILE_STEPS = 256

_RANK_ERROR = 1e-4


def quantile_cuts(readings: DataFrame, steps: int) -> list[list[float]]:
    """Return each axis's distinct quantiles at ``steps`` equal intervals, including min and max."""
    probabilities = np.linspace(0, 1, steps + 1).tolist()
    quantiles = readings.approxQuantile(list(AXES), probabilities, _RANK_ERROR)
    return [sorted({value + 0.0 for value in values}) for values in quantiles]


def with_bands(readings: DataFrame, boundaries: list[list[float]]) -> DataFrame:
    """Add the bucket indices ``temp_band`` and ``humidity_band``.

    Each index is the number of that axis's ``boundaries`` at or below the value.
    """
    band_cols = [f"{axis}_band" for axis in AXES]
    if not all(boundaries):
        return readings.withColumns({band: F.lit(0) for band in band_cols})
    # Adding zero normalizes -0.0 to 0.0, which Bucketizer's binary search treats as distinct.
    values = {f"_{axis}": F.col(axis) + 0.0 for axis in AXES}
    splits = [[-math.inf, *axis_boundaries, math.inf] for axis_boundaries in boundaries]
    bucketed = Bucketizer(
        splitsArray=splits, inputCols=list(values), outputCols=band_cols
    ).transform(readings.withColumns(values))
    return bucketed.withColumns(
        {band: F.col(band).cast("int") for band in band_cols}
    ).drop(*values)


def summarize_weather(readings: DataFrame) -> DataFrame:
    """Return the non-empty grid cells (at most 515 x 515) with their bounds and ``n_readings``."""
    boundaries = [
        [boundary for cut in cuts for boundary in (cut, math.nextafter(cut, math.inf))]
        for cuts in quantile_cuts(readings, QUANTILE_STEPS)
    ]
    return (
        with_bands(readings.select(*AXES), boundaries)
        .groupBy(*(f"{axis}_band" for axis in AXES))
        .agg(
            *(F.min(axis).cast("double").alias(f"low_{axis}") for axis in AXES),
            *(F.max(axis).cast("double").alias(f"high_{axis}") for axis in AXES),
            F.count("*").alias("n_readings"),
        )
    )


def estimate_matches(boxes: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``n_total`` and ``est_matches`` to weather bounding boxes, using only the grid summary.

    The summary is converted to a summed-area table of at most 2 MB, so each box needs only a few
    lookups.
    """
    cells = summary.toArrow().to_pandas()
    counts = cells.pivot(
        index="temp_band", columns="humidity_band", values="n_readings"
    )
    prefix_sums = np.pad(
        counts.fillna(0).to_numpy(np.int64).cumsum(0).cumsum(1), (1, 0)
    )
    band_mins = [
        cells.groupby(f"{axis}_band")[f"low_{axis}"].min().to_numpy() for axis in AXES
    ]
    band_maxes = [
        cells.groupby(f"{axis}_band")[f"high_{axis}"].max().to_numpy() for axis in AXES
    ]

    @F.pandas_udf("bigint")
    def estimate(bounds: pd.DataFrame) -> pd.Series:
        min_matches = _count_bands(prefix_sums, bounds, band_mins, band_maxes)
        max_matches = _count_bands(prefix_sums, bounds, band_maxes, band_mins)
        return pd.Series((min_matches + max_matches) // 2)

    bounds = F.struct(*(f"{side}_{axis}" for axis in AXES for side in ("min", "max")))
    is_inverted = F.greatest(
        *(F.col(f"min_{axis}") > F.col(f"max_{axis}") for axis in AXES)
    )
    return boxes.withColumns(
        {
            "n_total": F.lit(int(prefix_sums[-1, -1])).cast("bigint"),
            "est_matches": F.when(is_inverted, 0).otherwise(estimate(bounds)),
        }
    )


def _count_bands(
    prefix_sums: np.ndarray,
    bounds: pd.DataFrame,
    edges_for_min: list,
    edges_for_max: list,
) -> np.ndarray:
    """Count readings in the buckets where ``edges_for_min >= min`` and ``edges_for_max <= max``."""
    index_ranges = []
    for axis, start_edges, stop_edges in zip(AXES, edges_for_min, edges_for_max):
        start = start_edges.searchsorted(bounds[f"min_{axis}"], "left")
        stop = stop_edges.searchsorted(bounds[f"max_{axis}"], "right")
        index_ranges.append((start, np.maximum(start, stop)))
    (left, right), (bottom, top) = index_ranges
    return (
        prefix_sums[right, top]
        - prefix_sums[left, top]
        - prefix_sums[right, bottom]
        + prefix_sums[left, bottom]
    )
