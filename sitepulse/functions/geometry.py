"""Distances between a row's five measures and cluster centers.

Each distance is a SQL template with a ``{center}`` placeholder for an array of five coordinates.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sitepulse.schema import MEASURES

_AXIS_DIFFS = [
    f"({measure} - {{center}}[{axis}])" for axis, measure in enumerate(MEASURES)
]

# Squared Euclidean distance in double precision, over all measures or only the non-null ones.
SQUARED_DISTANCE = " + ".join(f"{diff} * {diff}" for diff in _AXIS_DIFFS)
SQUARED_DISTANCE_IGNORE_NULLS = " + ".join(
    f"if({measure} IS NULL, 0, pow({diff}, 2))"
    for measure, diff in zip(MEASURES, _AXIS_DIFFS)
)

_MAX_UNROLLED_CENTERS = 12


def squared_distance(center: str) -> Column:
    return F.expr(SQUARED_DISTANCE.format(center=center))


def distances_to_centers(
    centers_col: str,
    max_clusters: int | None = None,
    distance_sql: str = SQUARED_DISTANCE,
) -> Column:
    """Return the row's distance to each center in ``centers_col``, possibly padded with nulls.

    Spark interprets ``transform`` element by element. If ``max_clusters`` is known and small,
    the expression is unrolled instead so that it uses codegen, which is many times faster.
    """
    if not max_clusters or max_clusters > _MAX_UNROLLED_CENTERS:
        return F.expr(
            f"transform({centers_col}, _center -> {distance_sql.format(center='_center')})"
        )
    exprs = (
        distance_sql.format(center=f"get({centers_col}, {index})")
        for index in range(max_clusters)
    )
    return F.expr(f"array({', '.join(exprs)})")


def array_argmin(values: Column) -> Column:
    """Return the zero-based index of an array's minimum, taking the first on ties."""
    return (F.array_position(values, F.array_min(values)) - 1).cast("int")


def center_to_columns(center: Column, prefix: str = "") -> list[Column]:
    """Expand a center into five columns named after the measures."""
    return [
        center[axis].alias(prefix + measure) for axis, measure in enumerate(MEASURES)
    ]


def silhouette_score(intra_dist: Column, inter_dist: Column) -> Column:
    """Compute a row's silhouette score from its mean intra-cluster and nearest-cluster distances.

    ``intra_dist`` is null for a row in a singleton cluster, which scores 0.
    """
    return F.when(
        intra_dist != inter_dist,
        (inter_dist - intra_dist) / F.greatest(intra_dist, inter_dist),
    ).otherwise(0.0)
