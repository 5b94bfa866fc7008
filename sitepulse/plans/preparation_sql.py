"""DuckDB reference SQL for the preparation queries."""

from sitepulse.plans.common_sql import (
    WIRE_COLUMNS_SQL,
    ROUTES,
    expand_template,
    epoch_to_timestamp,
    number,
    build_query,
    typed,
)
from sitepulse.schema import GENERATIONS, MEASURES

TYPE_READINGS = build_query(
    typed(), f"SELECT reading_id, {WIRE_COLUMNS_SQL} FROM typed"
)

PREPARE_READINGS = build_query(
    typed(),
    f"""
SELECT reading_id, site_id, batch_no, ts, device, light, motion,
    {", ".join(f"{name}::DOUBLE AS feature_{i}" for i, name in enumerate(MEASURES))}
FROM typed WHERE valid""",
)

FILL_MISSING_MEASURES = build_query(
    typed(),
    f"""
SELECT reading_id, {expand_template("CASE WHEN NOT isnan({name}) THEN {name} ELSE 0 END AS {name}")},
    {expand_template("coalesce(isnan(typed.{name}), true)::INT", joint=" + ")} AS n_filled
FROM typed""",
)

QUARANTINE_READINGS = build_query(
    f"""
texts AS (
    SELECT reading_id, unnest({list(MEASURES)}) AS measure, site_id, batch_no, device,
        unnest([{expand_template("{name}")}]) AS raw_text
    FROM sensor_readings)""",
    rf"""
SELECT *,
    CASE
        WHEN raw_text IS NULL THEN 'missing'
        WHEN regexp_full_match(raw_text, '[ \t\n\v\f\r]*') THEN 'blank'
        WHEN {number("raw_text")} IS NULL THEN 'not_number'
        WHEN isnan({number("raw_text")}) THEN 'nan'
        WHEN isinf({number("raw_text")}) THEN 'infinite'
    END AS reason
FROM texts WHERE reason IS NOT NULL""",
)

DROP_REPLAYED_READINGS = f"""
SELECT min(reading_id) AS reading_id, site_id, arg_min(batch_no, reading_id) AS batch_no,
    ts, device, count(*) AS n_copies, count(DISTINCT batch_no) AS n_batches
FROM sensor_readings GROUP BY site_id, {WIRE_COLUMNS_SQL}"""

DEVICE_DATA_QUALITY = build_query(
    """
flagged AS (
    SELECT *, light IN ('true', 'false') AND motion IN ('true', 'false') AS plain_flags
    FROM sensor_readings)""",
    typed("flagged"),
    """
SELECT device, count(*) AS n_readings, count(DISTINCT site_id) AS n_sites,
    count(*) FILTER (NOT valid) AS n_dropped, count(*) FILTER (valid AND NOT finite) AS n_infinite,
    count(*) FILTER (plain_flags IS NOT true) AS n_odd_flags,
    count(*) FILTER (sec IS NULL) AS n_bad_times, n_dropped / n_readings AS dropped_share
FROM typed GROUP BY device""",
)

INGEST_LAG = build_query(
    typed(),
    """
waits AS (
    SELECT site_id, landed_at::DATE AS landed_date, floor(epoch(landed_at))::BIGINT - sec AS wait,
        max(sec) OVER (PARTITION BY site_id ORDER BY reading_id) - sec > 300 AS late
    FROM typed WHERE sec IS NOT NULL)""",
    """
SELECT site_id, landed_date, count(*) AS n_readings,
    list(wait ORDER BY wait)[(count(*) + 1) // 2] AS median_lag, max(wait) AS max_lag,
    count(*) FILTER (late) AS n_late
FROM waits GROUP BY site_id, landed_date""",
)

DEVICE_SILENCES = build_query(
    typed(),
    """
gaps AS (
    SELECT site_id, device, sec AS until,
        lag(sec) OVER (PARTITION BY site_id, device ORDER BY sec) AS since
    FROM typed WHERE valid AND device IS NOT NULL AND sec IS NOT NULL)""",
    f"""
SELECT site_id, device, {epoch_to_timestamp("since")} AS silent_from, {epoch_to_timestamp("until")} AS silent_to,
    until - since AS silent_seconds,
    (SELECT count(*) FROM typed t
     WHERE t.site_id = g.site_id AND t.device = g.device AND sec > since AND sec < until
    ) AS n_invalid
FROM gaps g WHERE until - since > 300""",
)

ROUTE_GENERATIONS = build_query(
    typed(),
    ROUTES,
    "SELECT site_id, batch_no, n_rows, total_rows, generation FROM routes",
)

ROUTE_GENERATIONS_FLEET = build_query(
    typed(),
    """
batches AS (
    SELECT site_id, batch_no, min(landed_at) AS landed_at, count(*) AS n_rows
    FROM typed WHERE valid GROUP BY ALL)""",
    """
SELECT *, (sum(n_rows) OVER (ORDER BY landed_at, site_id, batch_no))::BIGINT AS total_rows,
    CASE
        WHEN 3 * total_rows <= sum(n_rows) OVER () THEN 'model_1'
        WHEN 3 * total_rows <= 2 * sum(n_rows) OVER () THEN 'model_2'
        ELSE 'model_3'
    END AS generation
FROM batches""",
)

CUMULATIVE_TRAINING_SETS = build_query(
    typed(),
    ROUTES,
    f"""
SELECT target AS generation, reading_id, site_id, batch_no, target <> r.generation AS inherited
FROM typed JOIN routes r USING (site_id, batch_no)
JOIN (SELECT unnest({list(GENERATIONS)}) AS target) ON target >= r.generation
WHERE valid AND fittable""",
)

SITE_TRAINING_COVERAGE = build_query(
    typed(),
    ROUTES,
    """
SELECT site_id, count(*) AS n_valid,
    count(generation) FILTER (fittable) AS n_trained,
    count(generation) FILTER (NOT fittable) AS n_failed,
    count(*) FILTER (generation IS NULL) AS n_past_limit,
    count(DISTINCT generation) FILTER (fittable) AS n_generations,
    greatest(15000 - count(*), 0) AS n_room_left
FROM typed JOIN routes USING (site_id, batch_no) WHERE valid GROUP BY site_id""",
)
