"""Online K-Means: update a site's centers batch by batch, without reassigning earlier points.

Each batch is assigned using the centers produced by the preceding batches, so a site is inherently
sequential. A small site is processed as a single block. A large site is split into stages that run
speculatively in parallel from an estimate of the earlier stages' totals. Each batch is summarized
as the totals of its unambiguous points, plus its few borderline points. A sequential replay of
these summaries then assigns the borderline points using the actual centers. If those are close
enough to the estimated centers that no other point can change cluster, the result matches a
sequential run. Otherwise, the remaining stages are rerun with the replay's much better estimates.

A site's state consists of ``site_id``, its initial ``centers`` and ``totals``: a flat array that
holds, for each center, the number of points assigned so far and the sums of their five measures.
"""

import pickle
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitepulse.operators.blocks import block_udf, find_large_groups, pack_small_groups
from sitepulse.operators.lloyd import (
    TASK_ROWS,
    cluster_totals,
    update_centers,
    to_point_matrix,
    squared_distances,
)
from sitepulse.operators.ordered import with_running_sum
from sitepulse.schema import BATCH_KEY, MEASURES
from sitepulse.workspace import checkpoint, lookup

_PER_CENTER = 1 + len(MEASURES)
_PACKED = ("batch_no", *MEASURES)
_PIECE = ["site_id", "stage", "part"]
_WALKED = (
    "site_id bigint, stage bigint, part bigint, centers array<array<double>>, "
    "totals array<double>, proven boolean"
)
_POINTS_PER_BORDERLINE = 16
_ROUNDING = 1e-9


def init_states(models: DataFrame) -> DataFrame:
    """Create each site's initial state from its model, with all totals set to zero."""
    zeros = F.array_repeat(F.lit(0.0), F.size("centers") * _PER_CENTER)
    return models.select("site_id", "centers", zeros.alias("totals"))


def get_current_centers(states: DataFrame) -> DataFrame:
    """Return one row per cluster: the mean of its ``n_points``, or its initial center if empty."""
    size, *sums = (
        F.col("totals")[F.col("cluster_no") * _PER_CENTER + index]
        for index in range(_PER_CENTER)
    )
    means = (
        F.coalesce(F.try_divide(sums[axis], size), F.col("center")[axis]).alias(name)
        for axis, name in enumerate(MEASURES)
    )
    centers = states.select("*", F.posexplode("centers").alias("cluster_no", "center"))
    return centers.select(
        "site_id", "cluster_no", size.cast("bigint").alias("n_points"), *means
    )


def update_states(
    points: DataFrame,
    states: DataFrame,
    census: DataFrame | None = None,
    task_rows: int = TASK_ROWS,
) -> DataFrame:
    """Apply all batches in ``points`` and return the new states of sites with points and a state.

    Site sizes are first counted from ``census``, which defaults to ``points`` but can be a superset
    that is cheaper to scan.
    """
    large_groups = find_large_groups(
        points if census is None else census, ["site_id"], task_rows
    )
    if large_groups.empty:
        return _update_small_sites(points, states)
    large_sites = large_groups.for_join
    pieces = _pack_stages(points.join(large_sites, "site_id", "left_semi"), task_rows)
    large_states = _update_in_stages(
        pieces, checkpoint(states.join(large_sites, "site_id", "left_semi"))
    )
    return _update_small_sites(
        points.join(large_sites, "site_id", "left_anti"), states
    ).unionByName(large_states)


def _update_small_sites(points: DataFrame, states: DataFrame) -> DataFrame:
    return (
        pack_small_groups(points, ["site_id"], _PACKED)
        .join(lookup(states), "site_id")
        .withColumn(
            "totals",
            block_udf(_update_totals, "array<double>")("block", "centers", "totals"),
        )
        .select(states.columns)
    )


def _pack_stages(points: DataFrame, task_rows: int) -> DataFrame:
    """Group whole batches into stages. An oversized batch gets its own stage, split into parts."""
    size = F.col("count")
    batches = points.groupBy(*BATCH_KEY).count()
    batches = with_running_sum(batches, ["site_id"], ["batch_no"], size, "total")
    stage = 2 * F.floor((F.col("total") - size) / task_rows) + (size > task_rows).cast(
        "int"
    )
    part = F.pmod(F.xxhash64(*points.columns), F.ceil(size / task_rows))
    keys = ["site_id", stage.alias("stage"), part.alias("part")]
    joined_df = points.join(lookup(batches), list(BATCH_KEY))
    return checkpoint(pack_small_groups(joined_df, keys, _PACKED))


def _update_in_stages(pieces: DataFrame, states: DataFrame) -> DataFrame:
    pending = pieces.select(_PIECE).join(states, "site_id")
    verified_df = pending.limit(0)
    while not pending.isEmpty():
        replayed_df = _run_stages(pieces, pending)
        verified_df = verified_df.unionByName(
            replayed_df.filter("proven").drop("proven")
        )
        pending = replayed_df.filter("not proven").drop("proven")
    final_state = F.max_by(F.struct("centers", "totals"), "stage").alias("last")
    return verified_df.groupBy("site_id").agg(final_state).select("site_id", "last.*")


def _run_stages(pieces: DataFrame, pending: DataFrame) -> DataFrame:
    """Run pending parts from their estimated ``totals``, which are exact for a site's first stage.

    Verified parts are marked ``proven`` and hold the totals after their stage. The others hold an
    improved estimate.
    """
    summary = block_udf(_summarize_batches, "binary")("block", "centers", "totals")
    return checkpoint(
        pieces.join(lookup(pending), _PIECE)
        .select(*pending.columns, summary.alias("summary"))
        .repartition("site_id")
        .sortWithinPartitions(_PIECE)
        .mapInArrow(_replay_stages, _WALKED)
    )


def _split_batches(block: pa.RecordBatch) -> list[np.ndarray]:
    block = block.sort_by("batch_no")
    batch_starts = np.flatnonzero(np.diff(block["batch_no"].to_numpy())) + 1
    return np.split(to_point_matrix(block), batch_starts, axis=1)


def _compute_totals_delta(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return cluster_totals(points, centers)[:, :_PER_CENTER]


def _update_totals(
    block: pa.RecordBatch, first_centers: list, totals: list
) -> np.ndarray:
    """Apply a block's batches in order and return the updated totals."""
    first_centers = np.array(first_centers)
    totals = np.reshape(totals, (-1, _PER_CENTER))
    for batch in _split_batches(block):
        totals += _compute_totals_delta(batch, update_centers(first_centers, totals))
    return totals.ravel()


def _summarize_batches(
    block: pa.RecordBatch, first_centers: list, guess: list
) -> bytes:
    """Return pickled batch summaries, computed from the estimated totals in ``guess``.

    Each holds the centers used, the totals and minimum margin of the unambiguous points, and the
    borderline points.
    """
    first_centers = np.array(first_centers)
    guess = np.reshape(guess, (-1, _PER_CENTER))
    summaries, delta = [], np.zeros_like(guess)
    for batch in _split_batches(block):
        centers = update_centers(first_centers, guess + delta)
        nearest_dist, *other_dists = np.sqrt(
            np.sort(squared_distances(batch, centers), axis=0)
        )
        margins = (other_dists[0] if other_dists else np.inf) * (
            1 - _ROUNDING
        ) - nearest_dist
        min_margin = np.sort(margins)[len(margins) // _POINTS_PER_BORDERLINE]
        unambiguous_totals = _compute_totals_delta(
            batch.compress(margins >= min_margin, axis=1), centers
        )
        borderline_points = batch.compress(margins < min_margin, axis=1)
        summaries.append((centers, unambiguous_totals, min_margin, borderline_points))
        delta += unambiguous_totals + _compute_totals_delta(borderline_points, centers)
    return pickle.dumps(summaries)


def _replay(
    summary: bytes, first_centers: np.ndarray, prior_totals: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Return a part's delta to ``prior_totals`` and whether it is guaranteed to be exact."""
    delta = np.zeros_like(prior_totals)
    is_exact = True
    for (
        estimated_centers,
        unambiguous_totals,
        min_margin,
        borderline_points,
    ) in pickle.loads(summary):
        centers = update_centers(first_centers, prior_totals + delta)
        error = np.linalg.norm(centers - estimated_centers, axis=1).max()
        is_exact &= bool(error == 0 or 2 * error < min_margin)
        delta += unambiguous_totals + _compute_totals_delta(borderline_points, centers)
    return delta, is_exact


def _replay_stages(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (part.as_py() for block in blocks for part in block.to_struct_array())
    for _, site_parts in groupby(parts, itemgetter("site_id")):
        totals, is_verified = None, True
        for _, stage_parts in groupby(site_parts, itemgetter("stage")):
            rows, delta = [], 0
            for part in stage_parts:
                estimate = np.reshape(part["totals"], (-1, _PER_CENTER))
                totals = estimate if totals is None else totals
                part_delta, is_exact = _replay(
                    part.pop("summary"), np.array(part["centers"]), totals
                )
                delta = delta + part_delta
                is_verified = is_verified and (
                    is_exact or np.array_equal(estimate, totals)
                )
                rows.append(part)
            output_totals = (totals + delta if is_verified else totals).ravel().tolist()
            result = {"totals": output_totals, "proven": is_verified}
            yield pa.RecordBatch.from_pylist([part | result for part in rows])
            totals = totals + delta
