"""Approximate cluster labels with a small set of temperature and humidity boxes.

Spark counts the labels in a fixed-size quantile grid, and the boxes are selected from those counts.
Boxes align with the grid, so their statistics are exact without another scan.

Cluster boundaries are oblique, which a greedy decision tree approximates poorly. Instead, the plane
is split into strips along one axis and each strip into boxes along the other, and dynamic
programming finds the optimal tiling of that form.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.weather_grid import AXES, quantile_cuts, with_bands
from sitepulse.workspace import checkpoint

GRID_STEPS = 128
BOXES_PER_STRIP = 4

_SCHEMA = (
    "box_no int, temp_above double, temp_max double, humidity_above double, humidity_max double, "
    "prediction int, n_points bigint, n_correct bigint"
)

# A box as a range of bands on each axis.
_Box = tuple[slice, slice]


def learn_boxes(scored: DataFrame, max_boxes: int = 16) -> DataFrame:
    """Return boxes that tile the plane, each with its most frequent ``prediction`` and its count.

    Lower bounds are exclusive, upper bounds are inclusive, and unbounded sides are null. Boxes are
    only added if they improve accuracy, so none is empty.
    """
    scored = checkpoint(scored.select(*AXES, "prediction"))
    cuts = [values[:-1] for values in quantile_cuts(scored, GRID_STEPS)]
    band_starts = [[math.nextafter(cut, math.inf) for cut in values] for values in cuts]
    cells = (
        with_bands(scored, band_starts)
        .groupBy("temp_band", "humidity_band", "prediction")
        .count()
    )
    *bands, predictions, sizes = (
        column.to_numpy() for column in cells.toArrow().columns
    )
    labels, label_indices = np.unique(predictions, return_inverse=True)
    counts = np.zeros([*(len(values) + 1 for values in cuts), len(labels)], np.int64)
    counts[(*bands, label_indices)] = sizes

    rows = []
    edges = [[None, *values, None] for values in cuts]
    for box in _find_best_tiling(counts, max_boxes) if counts.size else []:
        label_counts = counts[box].sum(axis=(0, 1))
        bounds = [
            axis[end]
            for axis, span in zip(edges, box)
            for end in (span.start, span.stop)
        ]
        stats = labels[label_counts.argmax()], label_counts.sum(), label_counts.max()
        rows.append((len(rows) + 1, *bounds, *map(int, stats)))
    boxes = scored.sparkSession.createDataFrame(rows, _SCHEMA)
    return boxes.withColumn("n_total", F.lit(int(counts.sum())).cast("bigint"))


def _find_best_tiling(counts: np.ndarray, max_boxes: int) -> list[_Box]:
    def score_tiling(boxes: list[_Box]) -> tuple[int, int]:
        return sum(counts[box].sum(axis=(0, 1)).max() for box in boxes), -len(boxes)

    by_temp = _tile_by_strips(counts, max_boxes)
    by_humidity = [
        box[::-1] for box in _tile_by_strips(counts.swapaxes(0, 1), max_boxes)
    ]
    return max(by_temp, by_humidity, key=score_tiling)


def _tile_by_strips(counts: np.ndarray, max_boxes: int) -> list[_Box]:
    """Find the optimal strips along the first axis, each split into boxes along the second."""
    prefix_sums = np.pad(
        counts.cumsum(0).cumsum(1), [(1, 0), (1, 0), (0, 0)]
    ).transpose(0, 2, 1)
    strip_scores = np.stack(
        [_score_strips(prefix_sums - offset) for offset in prefix_sums], axis=1
    )
    boxes = []
    for strip, n_boxes in _find_best_spans(strip_scores, max_boxes):
        strip_sums = prefix_sums[strip.stop] - prefix_sums[strip.start]
        box_scores = (strip_sums[:, None, :] - strip_sums[:, :, None]).max(
            axis=0, keepdims=True
        )
        boxes += [(strip, span) for span, _ in _find_best_spans(box_scores, n_boxes)]
    return boxes


def _score_strips(prefix_sums: np.ndarray) -> np.ndarray:
    """Count the points that n boxes classify correctly, indexed by ``[n - 1, strip]``.

    ``prefix_sums`` holds cumulative counts indexed by ``[strip, label, band]``.
    """
    best, scores = prefix_sums.max(axis=1), []
    for _ in range(BOXES_PER_STRIP):
        scores.append(best[:, -1])
        best = (
            prefix_sums + np.maximum.accumulate(best[:, None] - prefix_sums, axis=2)
        ).max(axis=1)
    return np.array(scores)


def _find_best_spans(scores: np.ndarray, max_boxes: int) -> list[tuple[slice, int]]:
    """Split an axis into the highest-scoring (span, box count) pairs, using fewer boxes on ties.

    ``scores[n - 1, start, stop]`` is the score of a span of bands split into n boxes.
    """
    scores = np.where(np.tri(scores.shape[1], dtype=bool), -np.inf, scores)
    best = np.full((max_boxes + 1, scores.shape[1]), -np.inf)
    best[0, 0] = 0

    def score_by_last_span(n_boxes: int) -> np.ndarray:
        prefix_scores = best[n_boxes - 1 :: -1][: len(scores), :, None]
        return prefix_scores + scores[: len(prefix_scores)]

    for n_boxes in range(1, max_boxes + 1):
        best[n_boxes] = score_by_last_span(n_boxes).max(axis=(0, 1))

    spans, n_boxes, stop = [], best[:, -1].argmax(), best.shape[1] - 1
    while n_boxes:
        candidate_scores = score_by_last_span(n_boxes)[:, :, stop]
        n_splits, start = np.unravel_index(
            candidate_scores.argmax(), candidate_scores.shape
        )
        spans.append((slice(start, stop), n_splits + 1))
        n_boxes, stop = n_boxes - n_splits - 1, start
    return spans[::-1]
