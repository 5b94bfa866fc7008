"""Reference DuckDB SQL for the queries over stored results."""

from sitepulse.plans.common_sql import (
    TARGET_WEATHER_PREDICATE,
    KNOWN_GENERATIONS,
    WIRE_COLUMNS_SQL,
    expand_template,
    is_json_type,
    build_query,
)
from sitepulse.schema import MEASURES, WIRE_FIELDS

_NUMERIC_JSON_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"
_INTEGER_FIELDS = ("light", "motion", "prediction")


def _json_field_expr(name: str) -> str:
    if name in MEASURES:
        sql_type = "DOUBLE"
        json_types = _NUMERIC_JSON_TYPES
    elif name in _INTEGER_FIELDS:
        sql_type = "INT"
        json_types = "('BIGINT', 'UBIGINT')"
    else:
        sql_type, json_types = "VARCHAR", "('VARCHAR')"
    value = f"try_cast(body ->> '{name}' AS {sql_type})"
    return f"CASE WHEN json_type(body, '$.{name}') IN {json_types} THEN {value} END AS {name}"


def _feature_expr(axis: int) -> str:
    sparse = f"coalesce(entries[list_position(indices, {axis})], 0)"
    return f"CASE kind WHEN 1 THEN entries[{axis + 1}] WHEN 0 THEN {sparse} END AS feature_{axis}"


def _range_predicate(value: str, low: str, high: str) -> str:
    return f"""CASE WHEN {value} IS NULL THEN {high} IS NULL ELSE NOT isnan({value})
        AND coalesce({value} >= {low}, true) AND coalesce({value} <= {high}, true) END"""


def _requests_cte(endpoint: str) -> str:
    return f"""
requests AS (
    SELECT DISTINCT request_id, site_id, model_name,
        CASE WHEN {is_json_type("request_body", "OBJECT")} THEN request_body ELSE '{{}}' END AS body
    FROM api_requests WHERE endpoint = '{endpoint}')"""


_RESULT_FILES = f"""
lines AS (
    SELECT *, CASE WHEN {is_json_type("line_text", "OBJECT")} THEN line_text END AS body
    FROM result_lines),
files AS (
    SELECT site_id, folder, file_name, count(*) AS n_lines, count(*) FILTER (body IS NULL) AS n_bad,
        min(line_no) FILTER (body IS NULL) AS first_bad_line,
        CASE
            WHEN folder NOT IN {KNOWN_GENERATIONS} THEN 'unknown_folder'
            WHEN file_name LIKE '.%' OR file_name NOT LIKE '%.json' THEN 'ignored_name'
            WHEN n_bad > 0 THEN 'damaged'
            ELSE 'used'
        END AS status
    FROM lines GROUP BY site_id, folder, file_name),
records AS (
    SELECT site_id, folder AS generation, file_name, line_no, n_lines, body,
        {", ".join(map(_json_field_expr, [*WIRE_FIELDS, "prediction"]))}
    FROM lines JOIN files USING (site_id, folder, file_name) WHERE status = 'used')"""

PREDICTIONS_IN_RANGE = build_query(
    _RESULT_FILES,
    """
SELECT site_id, prediction FROM records
WHERE generation = 'model_1' AND temp BETWEEN 20 AND 25 AND co <= 0.005""",
)

RESULTS_BY_FILE = build_query(
    _RESULT_FILES,
    f"""
SELECT site_id, file_name[:-6] AS file_stem, line_no, n_lines AS file_rows, {WIRE_COLUMNS_SQL}, prediction
FROM records WHERE generation = 'model_1'""",
)

WEATHER_RECOMMENDATIONS = build_query(
    _RESULT_FILES,
    """
SELECT site_id, device, humidity, temp FROM records
WHERE temp <= 22.3 AND humidity BETWEEN 50 AND 76""",
)

LOAD_RESULT_FILES = build_query(
    _RESULT_FILES,
    f"""
SELECT site_id, generation, file_name, line_no, {WIRE_COLUMNS_SQL}, prediction,
    {", ".join(map(_feature_expr, range(len(MEASURES))))}
FROM (
    SELECT *, try_cast(body ->> '$.features.type' AS INT) AS kind,
        try_cast(body ->> '$.features.indices' AS INT[]) AS indices,
        try_cast(body ->> '$.features.values' AS DOUBLE[]) AS entries
    FROM records)""",
)

AUDIT_RESULT_FILES = build_query(_RESULT_FILES, "SELECT * FROM files")

REPLACE_GENERATION_RESULTS = build_query(
    _RESULT_FILES,
    """
store AS (
    SELECT site_id, generation, 'replaced' AS outcome, device, prediction, temp
    FROM records SEMI JOIN scored_readings USING (site_id, generation)
    UNION ALL
    SELECT site_id, generation, 'added', device, prediction, temp
    FROM records ANTI JOIN scored_readings USING (site_id, generation)
    UNION ALL
    SELECT site_id, generation, 'kept', device, prediction, temp
    FROM scored_readings ANTI JOIN records USING (site_id, generation))""",
    """
SELECT site_id, generation, outcome, count(*) AS n_rows, count(DISTINCT device) AS n_devices,
    count(DISTINCT prediction) AS n_clusters, avg(narrow) FILTER (isfinite(narrow)) AS mean_temp
FROM (SELECT *, try_cast(temp AS FLOAT) AS narrow FROM store) GROUP BY ALL""",
)

RANGE_FILTER_SPECS = " UNION ALL ".join(
    f"""
SELECT '{name}' AS spec_name, result_id, site_id, generation, prediction
FROM scored_readings WHERE {condition}"""
    for name, condition in {
        "band": "temp BETWEEN 22 AND 22.1::FLOAT",
        "mild": "temp BETWEEN 20 AND 25 AND co <= 0.005::FLOAT",
        "humid": "humidity IS NULL OR humidity >= 76 AND NOT isnan(humidity)",
        "lit": "light >= 1 AND prediction <= 1",
        "unknown_min": "motion >= 1",
    }.items()
)

PREVIEW_RESULTS = f"""
SELECT site_id, generation,
    (row_number() OVER (PARTITION BY site_id, generation ORDER BY result_id))::INT AS pos,
    result_id, {WIRE_COLUMNS_SQL}, prediction
FROM scored_readings QUALIFY pos <= 20"""

ANSWER_RANGE_REQUESTS = build_query(
    _requests_cte("filter"),
    f"""
ranges AS (
    SELECT request_id, e.key AS name, e.value ->> 'min' AS low, e.value ->> 'max' AS high,
        e.type = 'OBJECT' AND CASE WHEN name IN ('ts', 'device')
            THEN json_type(e.value, '$.min') = 'VARCHAR' AND json_type(e.value, '$.max') = 'VARCHAR'
            ELSE coalesce(json_type(e.value, '$.min') IN {_NUMERIC_JSON_TYPES}, true)
                AND coalesce(json_type(e.value, '$.max') IN {_NUMERIC_JSON_TYPES}, true)
        END AS sound
    FROM requests, json_each(body) e),
judged AS (
    SELECT request_id, site_id, model_name AS generation,
        CASE
            WHEN (model_name IN {KNOWN_GENERATIONS}) IS NOT true THEN 'unknown_model'
            WHEN NOT bool_and(sound IS true) THEN 'bad_request'
        END AS verdict
    FROM requests LEFT JOIN ranges USING (request_id) GROUP BY request_id, site_id, model_name),
tests AS (
    SELECT request_id, result_id, prediction,
        CASE name {expand_template("WHEN '{name}' THEN {name}", joint=" ")} END AS measure,
        CASE name {expand_template("WHEN '{name}' THEN {name}", _INTEGER_FIELDS, " ")} END AS other,
        CASE
            WHEN name = 'ts' THEN ts BETWEEN low AND high
            WHEN name = 'device' THEN device BETWEEN low AND high
            WHEN name IN {MEASURES}
                THEN {_range_predicate("measure", "try_cast(low AS FLOAT)", "try_cast(high AS FLOAT)")}
            ELSE {_range_predicate("other", "try_cast(low AS DOUBLE)", "try_cast(high AS DOUBLE)")}
        END AS passes
    FROM judged JOIN ranges USING (request_id) JOIN scored_readings USING (site_id, generation)
    WHERE verdict IS NULL),
matches AS (
    SELECT request_id, result_id, prediction FROM tests
    GROUP BY ALL HAVING bool_and(passes IS true))""",
    f"""
SELECT request_id,
    coalesce(verdict, CASE WHEN count(result_id) > 0 THEN 'ok' ELSE 'no_match' END) AS status,
    count(result_id) AS n_matches,
    {expand_template("count(*) FILTER (prediction = {name}) AS n_{name}", "012")}
FROM judged LEFT JOIN matches USING (request_id) GROUP BY request_id, verdict""",
)

_WEATHER_KEYS = ("temperature_min", "temperature_max", "humidity_min", "humidity_max")
_ABSENT_OR_NUMERIC = (
    f"coalesce(json_type(body, '$.{{name}}') IN {_NUMERIC_JSON_TYPES}, true)"
)

ANSWER_WEATHER_REQUESTS = build_query(
    _requests_cte("weather"),
    f"""
boxes AS (
    SELECT request_id, site_id,
        {expand_template("try_cast(body ->> '{name}' AS FLOAT) AS {name}", _WEATHER_KEYS)},
        len(json_keys(body)) > 0 AND {expand_template(_ABSENT_OR_NUMERIC, _WEATHER_KEYS, " AND ")} AS sound
    FROM requests),
matches AS (
    SELECT request_id, device, count(*) AS n
    FROM boxes JOIN scored_readings USING (site_id)
    WHERE sound AND generation IN {KNOWN_GENERATIONS}
        AND {_range_predicate("temp", "temperature_min", "temperature_max")}
        AND {_range_predicate("humidity", "humidity_min", "humidity_max")}
    GROUP BY ALL)""",
    """
SELECT request_id, device,
    CASE WHEN NOT sound THEN 'bad_request' WHEN n IS NULL THEN 'no_match' ELSE 'ok' END AS status,
    coalesce(n, 0) AS n_matches
FROM boxes LEFT JOIN matches USING (request_id)""",
)

ANSWER_LISTING_REQUESTS = build_query(
    _requests_cte("listing"),
    f"""
SELECT request_id,
    CASE WHEN NOT known THEN 'unknown_model' WHEN count(result_id) = 0 THEN 'no_match' ELSE 'ok' END
        AS status,
    count(result_id) AS n_matches
FROM (SELECT *, (model_name IN {KNOWN_GENERATIONS}) IS true AS known FROM requests) q
LEFT JOIN scored_readings r ON known AND q.site_id = r.site_id AND model_name = generation
GROUP BY request_id, known""",
)

RANK_PLACES_BY_WEATHER = build_query(
    f"""
places AS (
    SELECT site_id, device, count(*) AS n_readings, count(*) FILTER (inside) AS n_matches,
        n_matches / n_readings AS match_share, avg(temp) FILTER (inside) AS mean_temp,
        avg(humidity) FILTER (inside) AS mean_humidity
    FROM (SELECT *, {TARGET_WEATHER_PREDICATE} AS inside FROM scored_readings)
    WHERE generation IN {KNOWN_GENERATIONS} AND isfinite(temp) AND isfinite(humidity)
        AND device IS NOT NULL
    GROUP BY site_id, device)""",
    """
SELECT *, row_number() OVER (ORDER BY match_share DESC, n_matches DESC, site_id, device) AS rank_no
FROM places WHERE n_matches > 0""",
)
