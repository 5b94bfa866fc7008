"""Brute-force reference implementations for computations that cannot be expressed in SQL."""

import numpy as np
import pandas as pd
import pytest

from sitepulse.plans import common_sql
from sitepulse.schema import MEASURES
from tests.support import run_sql

FEATURE_COLUMNS = list(MEASURES)


def select(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` against the typed readings, routes, models and stored points in ``data_dir``."""
    ctes = (
        common_sql.typed(),
        common_sql.ROUTES,
        common_sql.MODELS,
        common_sql.STORED_POINTS,
    )
    return run_sql(common_sql.build_query(*ctes, sql), data_dir).to_pandas()


def to_feature_matrix(df: pd.DataFrame) -> np.ndarray:
    return df[FEATURE_COLUMNS].to_numpy(np.float64)


def find_nearest_centers(
    points: np.ndarray, centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    distances = ((points[:, None] - centers) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def means(points: np.ndarray, labels: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else c
            for i, c in enumerate(centers)
        ]
    )


def run_lloyd(points: np.ndarray, centers: np.ndarray) -> tuple[np.ndarray, int]:
    for iteration in range(1, 21):
        prev_centers = centers
        centers = means(points, find_nearest_centers(points, centers)[0], centers)
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= 1e-4:
            break
    return centers, iteration


def run_online_kmeans(
    batches: list[np.ndarray], centers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    seen = np.empty((0, len(FEATURE_COLUMNS)))
    labels = np.empty(0, int)
    for batch in batches:
        seen = np.vstack([seen, batch])
        labels = np.append(labels, find_nearest_centers(batch, centers)[0])
        centers = means(seen, labels, centers)
    return centers, np.bincount(labels, minlength=len(centers))


def silhouette(
    points: np.ndarray, labels: np.ndarray, power: float = 2
) -> float | None:
    """Return the mean silhouette score over all pairs, or None for fewer than two clusters."""
    _, labels, sizes = np.unique(labels, return_inverse=True, return_counts=True)
    if len(sizes) < 2:
        return None
    columns = np.ascontiguousarray(points.T)
    total = 0.0
    for point, label in zip(points, labels):
        sums = np.bincount(
            labels, ((columns - point[:, None]) ** 2).sum(axis=0) ** (power / 2)
        )
        a = sums[label] / max(sizes[label] - 1, 1)
        b = np.delete(sums / sizes, label).min()
        total += (b - a) / max(a, b) if sizes[label] > 1 and a != b else 0
    return total / len(points)


def batches(
    times: list[int], size: int, span: int
) -> list[tuple[int, int, str | None]]:
    """Return ``(batch_no, pos, close_reason)`` for each timestamp of a single key."""
    labels, batch_start = [], times[0]
    while remaining := times[len(labels) :]:
        timeout_positions = [
            count
            for count, time in enumerate(remaining[:size], 1)
            if time - batch_start >= span
        ]
        length = min([*timeout_positions, size, len(remaining)])
        reason = "count" if length == size else "time" if timeout_positions else "final"
        batch_no = labels[-1][0] + 1 if labels else 1
        labels += [(batch_no, pos, None) for pos in range(1, length)] + [
            (batch_no, length, reason)
        ]
        batch_start = remaining[length - 1]
    return labels


def check_model(
    clusters: pd.DataFrame,
    points: np.ndarray,
    k: int = 3,
    check_silhouette: bool = True,
) -> float:
    """Validate a newly trained model and return the relative cost reduction of one more iteration."""
    clusters = clusters.sort_values("cluster_no")
    centers = to_feature_matrix(clusters)
    assert list(clusters.cluster_no) == list(
        range(min(k, len(np.unique(points + 0.0, axis=0))))
    )
    assert centers.tolist() == sorted(centers.tolist())

    labels, costs = find_nearest_centers(points, centers)
    assert list(clusters.n_points) == list(np.bincount(labels))
    assert set(clusters.n_total) == {len(points)}
    if "cost" in clusters:
        assert list(clusters.cost) == pytest.approx(
            np.bincount(labels, costs), rel=1e-6
        )
    if "silhouette" in clusters and check_silhouette:
        expected = silhouette(points, labels)
        for actual in clusters.silhouette:
            assert (
                pd.isna(actual)
                if expected is None
                else actual == pytest.approx(expected)
            )
    next_cost = ((points - means(points, labels, centers)[labels]) ** 2).sum()
    return 1 - next_cost / costs.sum() if costs.any() else 0.0
