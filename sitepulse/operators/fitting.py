"""The K-Means algorithm shared by task-local and distributed fits.

A fit is a coroutine that never holds its points. It yields aggregation requests, which are
evaluated independently on each block of points and produce mergeable partial results. Group size
therefore only determines where the requests run, never what they compute.

Cold starts are initialized with k-means|| (Bahmani et al., 2012). Candidates are sampled from all
points by hash, first uniformly and then by squared distance. The initial centers come from the best
clustering of those candidates, each weighted by the number of points nearest to it.
"""

from collections.abc import Callable, Generator
from dataclasses import dataclass

import numpy as np

from sitepulse.operators.lloyd import (
    SIZE,
    KMeansParams,
    cluster_totals,
    has_converged,
    sort_centers,
    update_centers,
    build_model_row,
    silhouette_sum,
    squared_distances,
    find_farthest_point,
)
from sitepulse.schema import MEASURES

_INIT_STEPS = 2
_CANDIDATES_PER_CENTER = 8
_INIT_ATTEMPTS = 4
_POINT_SLICE = slice(1, 1 + len(MEASURES))


@dataclass(frozen=True)
class AggregationRequest:
    """A per-block aggregation, where ``ask(points, draws)`` returns ``n_rows`` rows.

    Partial results are merged by summing, or by taking the maximum if ``greatest`` is set.
    """

    ask: Callable[[np.ndarray, np.ndarray], np.ndarray]
    n_rows: int
    greatest: bool = False

    def answer(self, points: np.ndarray, draws: np.ndarray) -> np.ndarray:
        return np.reshape(self.ask(points, draws), (self.n_rows, -1))


FitSteps = Generator[AggregationRequest, np.ndarray, np.ndarray]
FitCoroutine = Generator[AggregationRequest, np.ndarray, dict]


def build_fit_coroutine(
    params: KMeansParams, initial_centers: list | None = None, silhouette: bool = False
) -> FitCoroutine:
    """Yield the aggregation requests for one fit, then return a model matching ``MODEL_SCHEMA``.

    A warm start keeps the indices of ``initial_centers``, even for empty clusters. A cold start
    reseeds empty clusters with the farthest point and keeps its centers in lexicographic order.
    """
    cold_start = initial_centers is None
    centers = (
        (yield from _init_centers(params))
        if cold_start
        else np.array(initial_centers, np.float64)
    )
    totals = yield _request_totals(centers)
    for n_rounds in range(1, params.max_iterations + 1):
        previous_centers, centers = centers, update_centers(centers, totals)
        converged = has_converged(previous_centers, centers, params)
        if cold_start:
            converged &= totals[:, SIZE].all()
            centers = yield from _fill_missing_centers(
                centers[totals[:, SIZE] > 0], len(centers)
            )
        if not np.array_equal(previous_centers, centers):
            totals = yield _request_totals(centers)
        if converged:
            break
    score_sum = None
    if silhouette:
        score_sum = (
            yield AggregationRequest(lambda x, _: silhouette_sum(x, centers, totals), 1)
        )[0, 0]
    return build_model_row(centers, totals, score_sum, n_rounds)


def run_local_fit(fit: FitCoroutine, points: np.ndarray, draws: np.ndarray) -> dict:
    """Fit a model on in-memory points, each with a random draw between 0 and 1."""
    result = None
    try:
        while True:
            result = fit.send(result).answer(points, draws)
    except StopIteration as stop:
        return stop.value


def _request_totals(centers: np.ndarray) -> AggregationRequest:
    return AggregationRequest(
        lambda points, _: cluster_totals(points, centers), len(centers)
    )


def _fill_missing_centers(centers: np.ndarray, k: int) -> FitSteps:
    """Add the farthest point as a center until there are k centers or no distinct points remain."""
    while len(centers) < k:
        (farthest,) = yield AggregationRequest(
            lambda x, _, c=centers: find_farthest_point(x, c), 1, greatest=True
        )
        if farthest[0] == 0:
            break
        centers = np.vstack([centers, farthest[_POINT_SLICE]])
    return sort_centers(centers)


def _init_centers(params: KMeansParams) -> FitSteps:
    rng = np.random.default_rng(params.seed % 2**64)
    candidates = np.empty((0, len(MEASURES)))
    for multiplier in rng.integers(2**64, size=_INIT_STEPS, dtype=np.uint64):
        samples = yield _request_candidates(
            candidates, _CANDIDATES_PER_CENTER * params.k, multiplier
        )
        candidates = np.vstack([candidates, samples[samples[:, 0] > 0, _POINT_SLICE]])
    candidates = yield from _fill_missing_centers(
        np.unique(candidates, axis=0), params.k
    )
    weights = (yield _request_totals(candidates))[:, SIZE]
    candidates, weights = candidates[weights > 0], weights[weights > 0]
    attempts = [
        _cluster_candidates(candidates, weights, params, rng)
        for _ in range(_INIT_ATTEMPTS)
    ]
    return sort_centers(min(attempts, key=lambda attempt: attempt[0])[1])


def _request_candidates(
    candidates: np.ndarray, n_buckets: int, multiplier: np.uint64
) -> AggregationRequest:
    """Request one sample per hash bucket of draws: the highest priority, followed by its point."""

    def sample_candidates(points: np.ndarray, draws: np.ndarray) -> np.ndarray:
        hashes = (draws * 2.0**53).astype(np.uint64) * (multiplier | np.uint64(1))
        uniform, bucket = np.modf((hashes >> np.uint64(20)) / 2.0**44 * n_buckets)
        weights = (
            squared_distances(points, candidates).min(axis=0)
            if len(candidates)
            else 1.0
        )
        priority = weights / (1 - uniform)
        bucket = bucket.astype(np.int64)
        samples = np.zeros((n_buckets, _POINT_SLICE.stop))
        np.maximum.at(samples[:, 0], bucket, priority)
        is_selected = priority == samples[bucket, 0]
        samples[bucket[is_selected], _POINT_SLICE] = points.T[is_selected]
        return samples

    return AggregationRequest(sample_candidates, n_buckets, greatest=True)


def _cluster_candidates(
    candidates: np.ndarray,
    weights: np.ndarray,
    params: KMeansParams,
    rng: np.random.Generator,
) -> tuple[float, np.ndarray]:
    """Run weighted K-Means with greedy k-means++ initialization and return the cost and centers."""
    pairwise_dist = squared_distances(candidates.T, candidates)
    selected = [np.argmax(weights / rng.exponential(size=len(weights)))]
    while len(selected) < min(params.k, len(weights)):
        min_dist = pairwise_dist[selected].min(axis=0)
        trials = np.argmax(
            weights * min_dist / rng.exponential(size=(3, len(weights))), axis=1
        )
        selected.append(
            trials[(np.minimum(min_dist, pairwise_dist[trials]) @ weights).argmin()]
        )
    centers = candidates[selected]
    distances = pairwise_dist[selected]
    labels = None
    for _ in range(params.max_iterations):
        if np.array_equal(labels, labels := distances.argmin(axis=0)):
            break
        member_weights = (labels == np.arange(len(centers))[:, None]) * weights
        sizes = member_weights.sum(axis=1, keepdims=True)
        np.divide(member_weights @ candidates, sizes, out=centers, where=sizes > 0)
        distances = squared_distances(candidates.T, centers)
    return distances.min(axis=0) @ weights, centers
