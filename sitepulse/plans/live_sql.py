"""DuckDB reference SQL for the final output of the scoring and monitoring streams."""

from sitepulse.plans.common_sql import (
    MEASURE_COLUMNS_SQL,
    TARGET_WEATHER_PREDICATE,
    MESSAGES,
    MODELS,
    WIRE_COLUMNS_SQL,
    expand_template,
    epoch_to_timestamp,
    nearest_center_cte,
    build_query,
    typed,
)

SCORE_LIVE_READINGS = build_query(
    typed(),
    MODELS,
    """
paired AS (
    SELECT p.*, model_id, generation, centers
    FROM points p LEFT JOIN models m ON p.site_id = m.site_id AND saved_at <= landed_at
    QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY age) = 1)""",
    nearest_center_cte("paired"),
    "SELECT reading_id, site_id, device, model_id, generation, prediction FROM scored",
)

STREAM_CLUSTER_OCCUPANCY = build_query(
    MESSAGES,
    typed("messages"),
    MODELS,
    nearest_center_cte("points JOIN site_models USING (site_id)"),
    f"""
SELECT site_id, {epoch_to_timestamp("floor(epoch(received_at) / 300) * 300 - back")} AS window_start,
    prediction, count(*) AS n_points, avg(sq_distance) AS mean_sq_distance
FROM (SELECT *, unnest([0, 300]) AS back FROM scored) GROUP BY ALL""",
)

STREAM_CLUSTER_STAYS = build_query(
    typed(),
    MODELS,
    nearest_center_cte("device_points JOIN site_models USING (site_id)"),
    """
steps AS (
    SELECT site_id, device, prediction, sec,
        sec - lag(sec) OVER (PARTITION BY site_id, device, prediction ORDER BY sec) AS gap
    FROM scored),
numbered AS (
    SELECT *, count(*) FILTER (gap > 300) OVER (
        PARTITION BY site_id, device, prediction ORDER BY sec) AS stay
    FROM steps)""",
    f"""
SELECT site_id, device, prediction, {epoch_to_timestamp("min(sec)")} AS first_at,
    {epoch_to_timestamp("max(sec)")} AS last_at, count(*) AS n_points
FROM numbered GROUP BY site_id, device, prediction, stay""",
)

STREAM_DEVICE_WINDOWS = build_query(
    typed(),
    f"""
SELECT site_id, device, {epoch_to_timestamp("sec // 300 * 300")} AS window_start, count(*) AS n_points,
    {expand_template("avg({name}) AS {name}")}
FROM device_points GROUP BY ALL""",
)

STREAM_LATEST_CONDITIONS = build_query(
    typed(),
    f"""
SELECT site_id, device, reading_id, {epoch_to_timestamp("sec")} AS read_at, {MEASURE_COLUMNS_SQL}, light, motion,
    count(*) OVER (PARTITION BY site_id, device) AS n_points
FROM device_points
QUALIFY row_number() OVER (PARTITION BY site_id, device ORDER BY sec DESC, reading_id DESC) = 1""",
)

STREAM_DISTINCT_READINGS = build_query(
    MESSAGES,
    f"""
SELECT site_id, msg_offset, {WIRE_COLUMNS_SQL} FROM messages WHERE ts IS NOT NULL AND device IS NOT NULL
QUALIFY msg_offset = min(msg_offset) OVER (PARTITION BY site_id, device, ts)""",
)

STREAM_WEATHER_WATCH = build_query(
    typed(),
    f"""
SELECT reading_id, site_id, device, CASE WHEN inside THEN 'enter' ELSE 'leave' END AS crossing,
    ts, humidity, temp
FROM (SELECT *, {TARGET_WEATHER_PREDICATE} AS inside FROM points WHERE device IS NOT NULL)
QUALIFY inside <> lag(inside, 1, false) OVER (PARTITION BY site_id, device ORDER BY reading_id)""",
)
