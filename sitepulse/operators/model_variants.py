"""Variants of the default three-cluster fit: standardization, selection of k, and sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitepulse.functions.numbers import variance
from sitepulse.operators.kmeans import fit_clusters, fit_each_k, total_size
from sitepulse.operators.lloyd import KMeansParams
from sitepulse.operators.scoring import score_with_model
from sitepulse.schema import MEASURES


def fit_standardized(
    points: DataFrame, params: KMeansParams = KMeansParams()
) -> DataFrame:
    """Fit a model on standardized measures and include their ``means`` and ``deviations``.

    Centers are returned and sorted in the original units; costs remain in standardized units.
    """
    means, stddevs = points.agg(
        F.array(*map(F.avg, MEASURES)),
        F.array(*(F.sqrt(variance(name)) for name in MEASURES)),
    ).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(MEASURES, means, stddevs)
    }

    def to_original_units(center: Column) -> Column:
        return F.transform(
            center, lambda z, i: z * F.col("deviations")[i] + F.col("means")[i]
        )

    clusters = F.array_sort(F.arrays_zip("centers", "sizes", "costs"))
    return (
        fit_clusters(points.withColumns(z_scores), params)
        .withColumn("means", F.lit(means).cast("array<double>"))
        .withColumn("deviations", F.lit(stddevs).cast("array<double>"))
        .withColumn("centers", F.transform("centers", to_original_units))
        .withColumns({name: clusters[name] for name in ("centers", "sizes", "costs")})
    )


def compare_cluster_counts(
    points: DataFrame,
    ks: Sequence[int] = range(2, 7),
    params: KMeansParams = KMeansParams(),
) -> DataFrame:
    """Fit one model per ``k`` and flag the one with the highest silhouette as ``chosen``.

    Ties are broken by the smallest ``k``.
    """
    models = fit_each_k(points, ks, params)
    best_model = models.orderBy(F.desc("silhouette"), "k").first()
    return models.withColumn(
        "chosen", F.col("k") == (best_model.k if best_model else None)
    )


def fit_on_sample(
    points: DataFrame, sample: DataFrame, params: KMeansParams = KMeansParams()
) -> DataFrame:
    """Fit on a sample of ``n_sampled`` points, then compute sizes and costs on all points."""
    model_df = fit_clusters(sample, params).withColumn("n_sampled", total_size())
    model_cols = ["centers", "n_rounds", "n_sampled"]
    clusters = (
        score_with_model(points, model_df.select(model_cols))
        .groupBy(*model_cols, "prediction")
        .agg(F.count("*").alias("size"), F.sum("sq_distance").alias("cost"))
    )
    stats = F.array_sort(F.collect_list(F.struct("prediction", "size", "cost")))
    return clusters.groupBy(model_cols).agg(
        stats["size"].alias("sizes"), stats["cost"].alias("costs")
    )
