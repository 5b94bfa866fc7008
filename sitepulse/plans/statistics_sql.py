"""Reference DuckDB SQL for the exact statistics."""

from itertools import combinations

from sitepulse.plans.common_sql import epoch_to_timestamp, build_query, typed
from sitepulse.schema import MEASURES

DAILY_CONDITIONS_ROLLUP = build_query(
    typed(),
    f"""
SELECT CASE grouping(site_id, device) WHEN 0 THEN 'device' WHEN 1 THEN 'site' ELSE 'fleet' END
        AS grain,
    {epoch_to_timestamp("sec")}::DATE AS reading_date, site_id, device, count(*) AS n_points,
    min(temp) AS min_temp, avg(temp) AS mean_temp, max(temp) AS max_temp,
    avg(humidity) AS mean_humidity, max(co) AS max_co, max(lpg) AS max_lpg, max(smoke) AS max_smoke,
    sum(light)::BIGINT AS n_light, sum(motion)::BIGINT AS n_motion
FROM device_points GROUP BY reading_date, ROLLUP (site_id, device)""",
)

MEASURE_CORRELATIONS = build_query(
    typed(),
    " UNION ALL ".join(f"""
SELECT site_id, '{a}' AS measure_a, '{b}' AS measure_b, count(*) AS n_points,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM points GROUP BY site_id""" for a, b in combinations(MEASURES, 2)),
)
