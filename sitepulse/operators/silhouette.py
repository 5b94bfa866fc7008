"""Silhouette scores (Rousseeuw, 1987) computed for many result sets at once.

The mean squared distance from a point to a cluster is its squared distance to the cluster's mean
plus the cluster's variance. The squared Euclidean silhouette can therefore be computed exactly with
one aggregation and one join, without pairwise comparisons. Unsquared Euclidean distance has no such
decomposition, so that silhouette is estimated by sampling.

All functions expect scored points with finite measures and a ``prediction`` column.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitepulse.functions.geometry import (
    SQUARED_DISTANCE,
    distances_to_centers,
    array_argmin,
    silhouette_score,
    squared_distance,
)
from sitepulse.functions.numbers import sum_of, variance
from sitepulse.operators.blocks import block_udf, pack_small_groups
from sitepulse.operators.columns import with_materialized_columns
from sitepulse.operators.lloyd import to_point_matrix, squared_distances
from sitepulse.operators.models import get_max_cluster_count
from sitepulse.operators.sampling import uniform_draw
from sitepulse.schema import MEASURES
from sitepulse.workspace import checkpoint, lookup, apply_join_hint

# Sample sizes: query points per result set (probes) and reference points per cluster (anchors).
# These keep the standard error of a result set's mean near 0.007 even when its clusters overlap.
PROBES = 8192
ANCHORS = 4096

_DISTANCE_BATCH_SIZE = 16_384

# A cluster's moments array holds its five means followed by its variance.
_MEAN_SQUARED_DISTANCE = f"{SQUARED_DISTANCE} + {{center}}[{len(MEASURES)}]"


def with_silhouette(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``n_clusters``, the per-row ``silhouette`` and ``neighbor``, the nearest other cluster.

    ``silhouette`` and ``neighbor`` are null for result sets with a single cluster.
    """
    moments = F.array(*map(F.avg, MEASURES), sum_of(map(variance, MEASURES)))
    cluster_stats = scored.groupBy(*keys, "prediction").agg(
        F.count("*").alias("size"), moments.alias("moments")
    )
    sorted_clusters = F.array_sort(
        F.collect_list(F.struct("prediction", "size", "moments"))
    )
    set_stats = checkpoint(
        cluster_stats.groupBy(*keys).agg(
            sorted_clusters["prediction"].alias("_labels"),
            sorted_clusters["size"].alias("_sizes"),
            sorted_clusters["moments"].alias("_moments"),
        )
    )
    mean_distances = distances_to_centers(
        "_moments", get_max_cluster_count(set_stats, "_moments"), _MEAN_SQUARED_DISTANCE
    )
    cluster_index = (F.array_position("_labels", F.col("prediction")) - 1).cast("int")
    joined = scored.join(apply_join_hint(set_stats), list(keys))
    with_distances = joined.withColumns(
        {"_means": mean_distances, "_slot": cluster_index}
    )

    means = F.col("_means")
    index = F.col("_slot")
    other_means = F.col("_others")
    masked_means = F.concat(
        F.slice(means, 1, index),
        F.array(F.lit(None)),
        F.slice(means, index + 2, F.size(means)),
    )
    size = F.col("_sizes")[index]
    n_clusters = F.size("_labels").cast("bigint")
    score = silhouette_score(
        F.try_divide(means[index] * size, size - 1), F.array_min(other_means)
    )
    output_cols = {
        "n_clusters": n_clusters,
        "neighbor": F.col("_labels")[array_argmin(other_means)],
        "silhouette": F.when(n_clusters > 1, score),
    }
    with_scores = with_materialized_columns(
        with_distances.withColumn("_others", masked_means), output_cols
    )
    return with_scores.select(*scored.columns, *output_cols)


def mean_silhouette(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``n_points``, ``n_clusters`` and the mean squared Euclidean ``silhouette`` per set."""
    return (
        with_silhouette(scored, keys)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_points"),
            F.max("n_clusters").alias("n_clusters"),
            F.avg("silhouette").alias("silhouette"),
        )
    )


def estimate_euclidean_silhouette(
    scored: DataFrame,
    keys: Sequence[str],
    id_col: str,
    n_probes: int = PROBES,
    n_anchors: int = ANCHORS,
    seed: int = 1,
) -> DataFrame:
    """Return ``n_points``, ``n_clusters`` and the Euclidean ``est_silhouette`` per result set.

    Distances are computed from a uniform sample (probes) to a weighted sample of each cluster
    (anchors). A row's probability of being an anchor grows with its distance from the cluster mean,
    so outliers, which dominate mean distances, are not missed (Altieri, Pietracaprina, Pucci and
    Vandin, 2021). Regardless of result set size, a task receives about ``n_probes`` rows plus at
    most ``2 * n_anchors`` per cluster.
    """
    cluster_key = [*keys, "prediction"]
    centers = scored.groupBy(*cluster_key).agg(
        F.array(*map(F.avg, MEASURES)).alias("center")
    )
    with_distances = scored.join(lookup(centers), cluster_key).withColumn(
        "offset", F.sqrt(squared_distance("center"))
    )
    set_window = Window.partitionBy(*keys)
    cluster_stats = (
        with_distances.groupBy(*cluster_key)
        .agg(F.count("*").alias("size"), F.avg("offset").alias("mean_offset"))
        .withColumn("n_points", F.sum("size").over(set_window))
        .withColumn("n_clusters", F.count("*").over(set_window))
    )
    importance = F.greatest(F.lit(1.0), F.try_divide("offset", "mean_offset"))
    anchor_prob = F.least(F.lit(1.0), n_anchors * importance / F.col("size"))
    group_cols = [*keys, "n_points", "n_clusters"]
    candidates = with_distances.join(lookup(cluster_stats), cluster_key).select(
        *group_cols,
        "prediction",
        *MEASURES,
        (uniform_draw([id_col], seed) < n_probes / F.col("n_points")).alias("is_probe"),
        F.when(uniform_draw([id_col], seed + 1) < anchor_prob, 1 / anchor_prob).alias(
            "weight"
        ),
    )
    sample = candidates.filter(F.col("is_probe") | F.col("weight").isNotNull())
    blocks = pack_small_groups(sample, group_cols, candidates.drop(*group_cols).columns)
    estimate = block_udf(_mean_probe_score, "double")("block", "n_clusters")
    return blocks.select(*group_cols, estimate.alias("est_silhouette"))


def _mean_probe_score(sample: pa.RecordBatch, n_clusters: int) -> float | None:
    if n_clusters < 2:
        return None
    points = to_point_matrix(sample)
    _, labels = np.unique(sample["prediction"].to_numpy(), return_inverse=True)
    weights = (
        np.eye(labels.max() + 1)[labels]
        * sample["weight"].fill_null(0).to_numpy()[:, None]
    )
    is_anchor = weights.any(axis=1)
    probe_indices = np.flatnonzero(sample["is_probe"])
    anchors = points.compress(is_anchor, axis=1)
    anchor_weights = weights[is_anchor]

    batch_size = max(1, _DISTANCE_BATCH_SIZE // len(anchor_weights))
    batches = np.split(
        points.T[probe_indices], range(batch_size, len(probe_indices), batch_size)
    )
    sums = np.vstack(
        [np.sqrt(squared_distances(anchors, b)) @ anchor_weights for b in batches]
    )
    counts = weights.sum(axis=0) - weights[probe_indices]
    means = np.divide(sums, counts, out=np.full_like(sums, np.inf), where=counts > 0)

    intra_index = np.arange(len(probe_indices)), labels[probe_indices]
    intra_dist = means[intra_index]
    means[intra_index] = np.inf
    inter_dist = means.min(axis=1)
    mask = np.isfinite(intra_dist) & (intra_dist != inter_dist)
    return float(
        (
            (inter_dist - intra_dist)[mask] / np.maximum(intra_dist, inter_dist)[mask]
        ).sum()
        / len(probe_indices)
    )
