"""NumPy K-Means routines that each task runs on a bounded subset of the points.

Points have shape (n_measures, n_points) and centers have shape (n_centers, n_measures).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from sitepulse.schema import MEASURES

# Maximum number of points fitted in a single task (about 4 MB).
TASK_ROWS = 100_000

MODEL_SCHEMA = (
    "centers array<array<double>>, sizes array<bigint>, costs array<double>, silhouette double, "
    "n_rounds int"
)

# Column indices of cluster totals: point count, per-measure sums, sum of squared distances.
SIZE = 0
SUMS = slice(1, 1 + len(MEASURES))
COST = 1 + len(MEASURES)


@dataclass(frozen=True)
class KMeansParams:
    """K-Means hyperparameters.

    A fit stops once no center moves more than ``tolerance``, or after ``max_iterations``.
    """

    k: int = 3
    seed: int = 1
    max_iterations: int = 20
    tolerance: float = 1e-4

    def __post_init__(self) -> None:
        if self.k < 1 or self.max_iterations < 1:
            raise ValueError("k and max_iterations must be at least 1")


def to_point_matrix(block: pa.RecordBatch) -> np.ndarray:
    return np.array([block[measure].to_numpy() for measure in MEASURES], np.float64)


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances with shape (n_centers, n_points).

    Subtracting before squaring ensures that identical points have a distance of exactly 0.
    """
    distances = np.zeros((len(centers), points.shape[1]))
    for values, coordinates in zip(points, centers.T):
        diffs = values - coordinates[:, None]
        distances += np.square(diffs, out=diffs)
    return distances


def cluster_totals(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Aggregate points by nearest center. The totals are additive across blocks."""
    distances = squared_distances(points, centers)
    membership = (distances.argmin(axis=0) == np.arange(len(centers))[:, None]).astype(
        np.float64
    )
    costs = membership @ distances.min(axis=0)
    return np.column_stack([membership.sum(axis=1), membership @ points.T, costs])


def update_centers(centers: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Return the mean of each cluster. Empty clusters keep their existing center."""
    sizes = totals[:, [SIZE]]
    return np.divide(totals[:, SUMS], sizes, out=centers.copy(), where=sizes > 0)


def find_farthest_point(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return ``[squared_distance, *point]`` for the point farthest from its nearest center."""
    costs = squared_distances(points, centers).min(axis=0)
    return np.append(costs.max(), points[:, costs.argmax()])


def silhouette_sum(
    points: np.ndarray, centers: np.ndarray, totals: np.ndarray
) -> float:
    """Sum the ``operators.silhouette`` scores of a subset of points, given the global totals."""
    sizes = totals[:, SIZE]
    means = update_centers(centers, totals)
    variances = totals[:, COST] / np.maximum(sizes, 1) - np.square(means - centers).sum(
        axis=1
    )
    distances = squared_distances(points, means)
    distances += np.where(sizes > 0, variances.clip(0), np.inf)[:, None]

    labels = squared_distances(points, centers).argmin(axis=0)
    assigned_idx = labels, np.arange(len(labels))
    intra_dist = distances[assigned_idx] * (sizes / np.maximum(sizes - 1, 1))[labels]
    distances[assigned_idx] = np.inf
    inter_dist = distances.min(axis=0)
    has_score = (
        (sizes[labels] > 1) & (intra_dist != inter_dist) & np.isfinite(inter_dist)
    )
    return (
        (inter_dist - intra_dist)[has_score]
        / np.maximum(intra_dist, inter_dist)[has_score]
    ).sum()


def has_converged(
    old_centers: np.ndarray, new_centers: np.ndarray, params: KMeansParams
) -> bool:
    return np.square(new_centers - old_centers).sum(axis=1).max() <= params.tolerance**2


def sort_centers(centers: np.ndarray) -> np.ndarray:
    return centers[np.lexsort(centers.T[::-1])]


def build_model_row(
    centers: np.ndarray, totals: np.ndarray, score_sum: float | None, n_rounds: int
) -> dict:
    """Build a row matching ``MODEL_SCHEMA``. The silhouette is null for a single cluster."""
    sizes = totals[:, SIZE]
    has_silhouette = score_sum is not None and np.count_nonzero(sizes) > 1
    return {
        "centers": centers.tolist(),
        "sizes": sizes.astype(np.int64).tolist(),
        "costs": totals[:, COST].tolist(),
        "silhouette": score_sum / sizes.sum() if has_silhouette else None,
        "n_rounds": n_rounds,
    }
