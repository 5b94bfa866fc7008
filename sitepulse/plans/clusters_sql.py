"""DuckDB reference SQL for the queries on stored clusters."""

from sitepulse.plans.common_sql import STORED_POINTS, expand_template, build_query
from sitepulse.schema import MEASURES

_ROW_SILHOUETTES = f"""
mean_distances AS (
    SELECT x.result_id, site_id, generation, x.prediction, y.prediction AS target,
        avg({expand_template("pow(x.{name}::DOUBLE - y.{name}, 2)", joint=" + ")})
            FILTER (x.result_id <> y.result_id) AS distance
    FROM stored_points x JOIN stored_points y USING (site_id, generation) GROUP BY ALL),
row_silhouettes AS (
    SELECT result_id, site_id, generation, prediction, count(*) AS n_clusters,
        min(distance) FILTER (target = prediction) AS a,
        min(distance) FILTER (target <> prediction) AS b,
        first(target ORDER BY distance, target) FILTER (target <> prediction) AS neighbor,
        CASE WHEN b IS NULL THEN NULL WHEN a <> b THEN (b - a) / greatest(a, b) ELSE 0 END
            AS silhouette
    FROM mean_distances GROUP BY result_id, site_id, generation, prediction)"""

RENUMBER_CLUSTERS = build_query(
    STORED_POINTS,
    f"""
numbers AS (
    SELECT site_id, generation, prediction, row_number() OVER (
        PARTITION BY site_id, generation ORDER BY {expand_template("avg({name})")}, prediction) AS place
    FROM stored_points GROUP BY site_id, generation, prediction)""",
    """
SELECT result_id, site_id, generation, prediction AS old_prediction,
    (place - 1)::INT AS new_prediction
FROM scored_readings LEFT JOIN numbers USING (site_id, generation, prediction)""",
)

SILHOUETTE_BY_GENERATION = build_query(
    STORED_POINTS,
    _ROW_SILHOUETTES,
    """
SELECT site_id, generation, count(*) AS n_points, n_clusters, avg(silhouette) AS silhouette
FROM row_silhouettes GROUP BY ALL""",
)

BORDERLINE_READINGS = build_query(
    STORED_POINTS,
    _ROW_SILHOUETTES,
    """
SELECT result_id, site_id, generation, prediction, neighbor, silhouette
FROM row_silhouettes WHERE silhouette < 0.5""",
)

CLUSTER_PROFILES = build_query(
    STORED_POINTS,
    f"""
SELECT site_id, generation, prediction, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY site_id, generation) AS point_share,
    count(DISTINCT device) AS n_devices, {expand_template("avg({name}) AS {name}")},
    min(temp) AS min_temp, max(temp) AS max_temp,
    min(humidity) AS min_humidity, max(humidity) AS max_humidity,
    avg((light = 1)::INT) AS light_share, avg((motion = 1)::INT) AS motion_share
FROM stored_points GROUP BY site_id, generation, prediction""",
)

DEVICE_CLUSTER_MEMBERSHIP = build_query(
    """
cells AS (
    SELECT site_id, generation, device, prediction, count(*) AS n
    FROM scored_readings WHERE device IS NOT NULL GROUP BY ALL)""",
    """
SELECT site_id, generation, device, (sum(n) OVER place)::BIGINT AS n_readings,
    count(*) OVER place AS n_clusters, prediction AS main_cluster, n / n_readings AS main_share,
    n / sum(n) OVER (PARTITION BY site_id, generation, prediction) AS share_of_cluster
FROM cells WINDOW place AS (PARTITION BY site_id, generation, device)
QUALIFY row_number() OVER (place ORDER BY n DESC, prediction) = 1""",
)

FEATURE_INFLUENCE = build_query(
    STORED_POINTS,
    f"""
long_form AS (
    SELECT *, avg(x) OVER (PARTITION BY site_id, generation, measure, prediction) AS cluster_mean
    FROM (
        SELECT site_id, generation, prediction, unnest({list(MEASURES)}) AS measure,
            unnest([{expand_template("{name}::DOUBLE")}]) AS x
        FROM stored_points)),
variances AS (
    SELECT site_id, generation, measure, var_pop(cluster_mean) AS between_clusters,
        CASE WHEN min(x) = max(x) THEN 0 ELSE var_pop(x) END AS measure_variance
    FROM long_form GROUP BY ALL)""",
    """
SELECT site_id, generation, measure, measure_variance,
    measure_variance / nullif(sum(measure_variance) OVER (PARTITION BY site_id, generation), 0)
        AS variance_share,
    between_clusters / nullif(measure_variance, 0) AS explained_share
FROM variances""",
)
