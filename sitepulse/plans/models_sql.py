"""DuckDB reference SQL for the saved-model queries."""

from sitepulse.plans.common_sql import (
    MODELS,
    expand_template,
    is_json_type,
    nearest_center_cte,
    build_query,
    typed,
)

_CENTER_COLUMNS = expand_template("center[{no}] AS {name}")
_UNNEST_CENTERS = "(generate_subscripts(centers, 1) - 1)::INT AS cluster_no, unnest(centers) AS center"


def _param_expr(key: str, sql_type: str) -> str:
    value_expr = (
        f"coalesce(meta ->> '$.paramMap.{key}', meta ->> '$.defaultParamMap.{key}')"
    )
    return f"try_cast({value_expr} AS {sql_type})"


STORE_CURRENT_MODELS = build_query(
    MODELS,
    f"""
SELECT site_id, generation, cluster_no, model_id, saved_at, {_CENTER_COLUMNS}
FROM (SELECT *, {_UNNEST_CENTERS} FROM set_models)""",
)

EXCHANGE_MODEL_FOLDERS = build_query(
    MODELS,
    f"""
SELECT model_id, cluster_no, site_id, generation, {_CENTER_COLUMNS},
    coalesce({_param_expr("k", "INT")}, 3) AS k, coalesce({_param_expr("seed", "BIGINT")}, 1) AS seed,
    coalesce({_param_expr("maxIter", "INT")}, 20) AS max_iter,
    coalesce({_param_expr("tol", "DOUBLE")}, 1e-4) AS tol
FROM (
    SELECT *, {_UNNEST_CENTERS},
        CASE WHEN {is_json_type("metadata_json", "OBJECT")} THEN metadata_json END AS meta
    FROM checked_models WHERE usable)""",
)

MODEL_CATALOG = build_query(
    MODELS,
    f"""
SELECT model_id, site_id, generation, meta IS NOT NULL AS readable, meta ->> 'uid' AS uid,
    epoch_ms(try_cast(meta ->> 'timestamp' AS BIGINT)) AS written_at,
    {_param_expr("k", "INT")} AS k, {_param_expr("seed", "BIGINT")} AS seed,
    {_param_expr("maxIter", "INT")} AS max_iter, {_param_expr("tol", "DOUBLE")} AS tol,
    {_param_expr("initMode", "VARCHAR")} AS init_mode,
    {_param_expr("distanceMeasure", "VARCHAR")} AS distance_measure,
    coalesce(len(centers), 0)::INT AS n_centers, usable
FROM (
    SELECT *, CASE WHEN {is_json_type("metadata_json", "OBJECT")} THEN metadata_json END AS meta
    FROM checked_models)""",
)

CENTER_DRIFT = build_query(
    MODELS,
    f"""
successions AS (
    SELECT *, lag(model_id) OVER site AS previous_model_id, lag(centers) OVER site AS earlier
    FROM models WINDOW site AS (PARTITION BY site_id ORDER BY saved_at, model_id)),
moved AS (
    SELECT * REPLACE (earlier AS centers), {_CENTER_COLUMNS}
    FROM (SELECT *, {_UNNEST_CENTERS} FROM successions WHERE earlier IS NOT NULL))""",
    nearest_center_cte("moved"),
    """
SELECT model_id, cluster_no, site_id, generation, previous_model_id,
    prediction AS previous_cluster_no, sqrt(sq_distance) AS distance
FROM scored""",
)

ASSIGN_CLUSTERS = build_query(
    typed(),
    MODELS,
    nearest_center_cte("points, newest_model"),
    "SELECT reading_id, site_id, device, model_id, prediction, sq_distance FROM scored",
)

FILL_FROM_NEAREST_CENTER = build_query(
    typed(),
    MODELS,
    f"""
present AS (
    SELECT reading_id, site_id, {expand_template("CASE WHEN isfinite({name}) THEN {name} END AS {name}")}
    FROM typed)""",
    nearest_center_cte("present JOIN site_models USING (site_id)"),
    f"""
SELECT reading_id, model_id, prediction,
    {expand_template("coalesce({name}::DOUBLE, centers[prediction + 1][{no}]) AS {name}")},
    {expand_template("(scored.{name} IS NULL)::INT", joint=" + ")} AS n_filled
FROM scored WHERE n_filled BETWEEN 1 AND 4""",
)

FARTHEST_READINGS = build_query(
    typed(),
    MODELS,
    nearest_center_cte("points JOIN site_models USING (site_id)"),
    """
SELECT site_id,
    (row_number() OVER (PARTITION BY site_id ORDER BY distance DESC, reading_id))::INT AS rank_no,
    reading_id, ts, device, humidity, temp, prediction, distance
FROM (SELECT *, sqrt(sq_distance) AS distance FROM scored) QUALIFY rank_no <= 20""",
)

CLUSTER_TRANSITIONS = build_query(
    typed(),
    MODELS,
    nearest_center_cte("device_points, newest_model"),
    """
steps AS (
    SELECT device, prediction AS to_cluster,
        lag(prediction) OVER (PARTITION BY device ORDER BY sec, reading_id) AS from_cluster
    FROM scored)""",
    """
SELECT device, from_cluster, to_cluster, count(*) AS n_steps,
    count(*) / sum(count(*)) OVER (PARTITION BY device, from_cluster) AS step_share
FROM steps WHERE from_cluster IS NOT NULL GROUP BY device, from_cluster, to_cluster""",
)

GENERATION_AGREEMENT = build_query(
    typed(),
    MODELS,
    nearest_center_cte("points JOIN set_models USING (site_id)"),
    """
cells AS (
    SELECT a.site_id, a.generation AS generation_a, b.generation AS generation_b,
        a.prediction AS in_a, b.prediction AS in_b, count(*) AS n
    FROM scored a JOIN scored b ON a.reading_id = b.reading_id AND a.generation < b.generation
    GROUP BY ALL),
agreeing AS (
    SELECT site_id, generation_a, generation_b, sum(x.n * y.n) AS ordered_pairs
    FROM cells x JOIN cells y USING (site_id, generation_a, generation_b)
    WHERE (x.in_a = y.in_a) = (x.in_b = y.in_b) GROUP BY ALL)""",
    """
SELECT site_id, generation_a, generation_b, sum(n)::BIGINT AS n_points,
    (ordered_pairs - sum(n)) / (sum(n) * (sum(n) - 1)) AS rand_index,
    sum(n * (in_a = in_b)::INT) / sum(n) AS same_number_share
FROM cells JOIN agreeing USING (site_id, generation_a, generation_b)
GROUP BY site_id, generation_a, generation_b, ordered_pairs HAVING sum(n) > 1""",
)

BACKTEST_SAVED_MODELS = build_query(
    typed(),
    MODELS,
    nearest_center_cte(
        "points JOIN models USING (site_id) WHERE landed_at >= saved_at"
    ),
    """
SELECT model_id, ((epoch_us(landed_at) - epoch_us(saved_at)) // 86400000000)::INT AS age_days,
    site_id, generation, count(*) AS n_points, avg(sq_distance) AS mean_error,
    max(sq_distance) AS max_error
FROM scored GROUP BY ALL""",
)
