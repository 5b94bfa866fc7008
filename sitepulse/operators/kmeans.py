"""K-Means for a single global model, or for millions of groups of any size.

Spark ML fits one model per series of jobs and cannot warm-start from saved centers. Here a group of
up to ``TASK_ROWS`` points is fitted inside a task after a single shuffle. Larger groups stay
distributed and are fitted together, with one scan per iteration (see ``large_fits``). Both paths
run the algorithm in the ``fitting`` module and produce the same model up to rounding error.

A model is one row: its keys, ``centers``, the ``sizes`` and ``costs`` (summed squared distances) of
its clusters, its ``silhouette`` and the number of iterations run, ``n_rounds``. Cold starts number
their centers in lexicographic order and do not depend on how the rows are ordered or partitioned.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.geometry import center_to_columns
from sitepulse.operators.blocks import block_udf, find_large_groups, pack_small_groups
from sitepulse.operators.fitting import build_fit_coroutine, run_local_fit
from sitepulse.operators.large_fits import DRAW, GROUP, DistributedPoints, spread_points
from sitepulse.operators.lloyd import (
    MODEL_SCHEMA,
    TASK_ROWS,
    KMeansParams,
    to_point_matrix,
)
from sitepulse.operators.ordered import with_row_number
from sitepulse.operators.sampling import uniform_draw
from sitepulse.schema import MEASURES
from sitepulse.workspace import checkpoint, lookup

# Maximum number of large groups fitted together. Limits how much data is collected and broadcast.
FITS_PER_WAVE = 2_000

_PACKED = (DRAW, *MEASURES)


def fit_clusters(
    points: DataFrame, params: KMeansParams = KMeansParams(), silhouette: bool = False
) -> DataFrame:
    """Fit a single model from scratch on all points. Empty input produces no model."""
    with _distribute_single_group(points, params) as distributed:
        fits = [
            (group, build_fit_coroutine(params, silhouette=silhouette))
            for group in distributed.groups
        ]
        return distributed.models(fits).drop(GROUP)


def refine_clusters(
    points: DataFrame, start: DataFrame, params: KMeansParams = KMeansParams()
) -> DataFrame:
    """Refit the single model in ``start``, if any, on all points, preserving cluster numbers."""
    with _distribute_single_group(points, params) as distributed:
        fits = [
            (0, build_fit_coroutine(params, model.centers)) for model in start.head(1)
        ]
        return distributed.models([] if distributed.infinite else fits).drop(GROUP)


def fit_each_k(
    points: DataFrame, k_values: Sequence[int], params: KMeansParams = KMeansParams()
) -> DataFrame:
    """Fit a model on all points for each ``k`` that does not exceed the distinct point count."""
    with _distribute_single_group(points, params) as distributed:
        fits = [
            (g, build_fit_coroutine(replace(params, k=k), None, True))
            for g in distributed.groups
            for k in k_values
        ]
        models = distributed.models(fits).drop(GROUP).withColumn("k", F.size("centers"))
    # Any k above the distinct point count gives the same model as that count, so deduplicate.
    return models.filter(F.col("k").isin(*k_values)).coalesce(1).dropDuplicates(["k"])


def fit_groups(
    points: DataFrame,
    keys: Sequence[str],
    params: KMeansParams = KMeansParams(),
    starts: DataFrame | None = None,
    silhouette: bool = False,
    census: DataFrame | None = None,
    max_group_rows: int | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit one model for each value of ``keys``, which must not be null.

    A group with an infinite measure cannot be fitted, and its row has null ``centers``.

    Args:
        starts: The keys and initial ``centers`` for warm starts. Only these groups are fitted.
        silhouette: Whether to compute the silhouette score. Large groups need an extra scan.
        census: A superset of ``points`` that is cheaper to read, such as the unparsed readings,
            used instead of ``points`` to compute group sizes.
        max_group_rows: A known upper bound on group size, which can avoid the need to count.
        task_rows: The maximum size of a group fitted inside a single task.
    """
    keys = list(keys)
    if starts is not None:
        starts = lookup(starts.select(*keys, "centers"))
        points = points.join(starts, keys, "left_semi")
    if max_group_rows is not None and max_group_rows <= task_rows:
        return _fit_small_groups(points, keys, params, starts, silhouette)

    large_groups = find_large_groups(
        points if census is None else census, keys, task_rows
    )
    if large_groups.empty:
        return _fit_small_groups(points, keys, params, starts, silhouette)
    small_group_points = points.join(large_groups.for_join, keys, "left_anti")
    groups = large_groups.rows.select(keys)
    if starts is not None:
        groups = groups.join(starts, keys)
    large_group_models = fit_large_groups(points, groups, params, silhouette)
    return _fit_small_groups(
        small_group_points, keys, params, starts, silhouette
    ).unionByName(large_group_models)


def fit_large_groups(
    points: DataFrame,
    groups: DataFrame,
    params: KMeansParams = KMeansParams(),
    silhouette: bool = False,
) -> DataFrame:
    """Fit one model per row of ``groups``, which has the keys and optional initial ``centers``."""
    keys = groups.drop("centers").columns
    numbered_groups = checkpoint(with_row_number(groups, [], keys, GROUP))
    fit_input = _with_random_draw(points, keys, params)
    chunks = (
        numbered_groups.filter(F.col(GROUP).between(offset + 1, offset + FITS_PER_WAVE))
        for offset in range(0, max(numbered_groups.count(), 1), FITS_PER_WAVE)
    )
    models = (
        _fit_group_chunk(fit_input, chunk, keys, params, silhouette) for chunk in chunks
    )
    return reduce(DataFrame.unionByName, models)


def fit_cumulative_batches(
    points: DataFrame,
    keys: Sequence[str],
    max_group_rows: int,
    params: KMeansParams = KMeansParams(),
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Fit a model from scratch per group and ``batch_no``, on the group's batches up to that one.

    If groups are known to be small, a task receives each once and fits all its prefixes. Otherwise
    every prefix becomes a separate group. Both paths produce the same models.
    """
    keys, batch_key = list(keys), [*keys, "batch_no"]
    fit_input = _with_random_draw(points, batch_key, params)
    if max_group_rows > task_rows:
        batches = lookup(fit_input.select(batch_key).distinct())
        prefixes = fit_input.withColumnRenamed("batch_no", "_own").join(batches, keys)
        prefixes = prefixes.filter("_own <= batch_no")
        return fit_groups(
            prefixes, batch_key, params, silhouette=True, task_rows=task_rows
        )
    blocks = pack_small_groups(fit_input, keys, ["batch_no", *_PACKED])
    return_type = f"array<struct<batch_no bigint, {MODEL_SCHEMA}>>"
    fit_udf = block_udf(partial(_fit_prefixes, params), return_type)
    return blocks.select(*keys, F.inline(fit_udf("block")))


def total_size() -> Column:
    """Return the number of points that a model was fitted on."""
    return F.aggregate(
        "sizes", F.lit(0).cast("bigint"), lambda total, size: total + size
    )


def model_clusters(models: DataFrame) -> DataFrame:
    """Return a row per cluster: ``cluster_no``, center, ``n_points``, ``cost`` and ``n_total``."""
    clusters = models.select(
        "*",
        total_size().alias("n_total"),
        F.posexplode("centers").alias("cluster_no", "center"),
    )
    return clusters.select(
        "*",
        *center_to_columns(F.col("center")),
        F.col("sizes")[F.col("cluster_no")].alias("n_points"),
        F.col("costs")[F.col("cluster_no")].alias("cost"),
    ).drop("center", "centers", "sizes", "costs")


def _distribute_single_group(
    points: DataFrame, params: KMeansParams
) -> AbstractContextManager[DistributedPoints]:
    return spread_points(
        _with_random_draw(points, [], params).withColumn(GROUP, F.lit(0))
    )


def _with_random_draw(
    points: DataFrame, keys: Sequence[str], params: KMeansParams
) -> DataFrame:
    """Select the keys, measures and random draw needed for fitting.

    The draw is a hash of the whole row, so IDs distinguish otherwise identical readings.
    """
    if DRAW in points.columns:
        return points.select(*keys, *MEASURES, DRAW)
    draw = uniform_draw(sorted(points.columns), params.seed)
    return points.select(*keys, *MEASURES, draw.alias(DRAW))


def _fit_small_groups(
    points: DataFrame,
    keys: list[str],
    params: KMeansParams,
    starts: DataFrame | None,
    silhouette: bool,
) -> DataFrame:
    blocks = pack_small_groups(_with_random_draw(points, keys, params), keys, _PACKED)
    if starts is not None:
        blocks = blocks.join(starts, keys)
    fit_udf = block_udf(partial(_fit_block, params, silhouette), MODEL_SCHEMA)
    model = fit_udf(*blocks.drop(*keys).columns)
    return blocks.select(*keys, model.alias("model")).select(*keys, "model.*")


def _fit_block(
    params: KMeansParams,
    silhouette: bool,
    block: pa.RecordBatch,
    start: list | None = None,
) -> dict:
    block = block.sort_by(DRAW)
    points = to_point_matrix(block)
    fit = build_fit_coroutine(params, start, silhouette)
    return (
        run_local_fit(fit, points, block[DRAW].to_numpy())
        if np.isfinite(points).all()
        else {}
    )


def _fit_prefixes(params: KMeansParams, block: pa.RecordBatch) -> list[dict]:
    batch_nos = block["batch_no"].to_numpy()
    return [
        {
            "batch_no": batch_no,
            **_fit_block(params, True, block.filter(batch_nos <= batch_no)),
        }
        for batch_no in np.unique(batch_nos)
    ]


def _fit_group_chunk(
    points: DataFrame,
    chunk: DataFrame,
    keys: list[str],
    params: KMeansParams,
    silhouette: bool,
) -> DataFrame:
    initial_centers = {
        row[GROUP]: row.asDict().get("centers") for row in chunk.drop(*keys).collect()
    }
    group_lookup = F.broadcast(chunk.select(*keys, GROUP))
    # Catalyst pushes the semi join below any parsing, so rows from other groups are not parsed.
    chunk_points = points.join(group_lookup, keys, "left_semi").join(group_lookup, keys)
    with spread_points(chunk_points.sortWithinPartitions(GROUP)) as distributed:
        fits = [
            (group, build_fit_coroutine(params, initial_centers[group], silhouette))
            for group in distributed.groups
        ]
        return distributed.models(fits).join(group_lookup, GROUP).drop(GROUP)
