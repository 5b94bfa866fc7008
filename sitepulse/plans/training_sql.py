"""Reference DuckDB SQL for the end-to-end runs. Model fitting has no reference query."""

from sitepulse.plans.common_sql import (
    CSV_READINGS,
    TARGET_WEATHER_PREDICATE,
    ROUTES,
    SITE_BATCHES,
    build_query,
    typed,
)

CSV_TO_RECOMMENDATIONS = build_query(
    CSV_READINGS,
    """
thousands AS (
    SELECT *, (row_number() OVER (PARTITION BY site_id ORDER BY line_no) - 1) // 1000 AS batch_no
    FROM csv_readings)""",
    typed("thousands"),
    ROUTES,
    f"""
SELECT site_id, generation, device, humidity, temp
FROM typed JOIN routes USING (site_id, batch_no)
WHERE valid AND fittable AND generation IS NOT NULL AND {TARGET_WEATHER_PREDICATE}""",
)

TRACE_MESSAGES_TO_RESULTS = build_query(
    SITE_BATCHES,
    typed("batched"),
    ROUTES,
    """
SELECT site_id, msg_offset, batch_no,
    CASE
        WHEN batch_no IS NULL THEN 'undecodable' WHEN NOT valid THEN 'invalid'
        WHEN total_rows > 15000 THEN 'past_limit' WHEN NOT fittable THEN 'failed_batch'
        ELSE 'stored'
    END AS fate,
    CASE WHEN fate = 'stored' THEN routes.generation END AS generation
FROM messages
LEFT JOIN typed USING (site_id, msg_offset)
LEFT JOIN routes USING (site_id, batch_no)""",
)
