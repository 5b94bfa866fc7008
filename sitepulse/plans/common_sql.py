"""Common table expressions (CTEs) shared by the DuckDB reference queries.

The queries favor obvious correctness over performance: they use pairwise comparisons, row-by-row
recursion and windows over entire partitions wherever the definition calls for them.
"""

from collections.abc import Sequence

from sitepulse.schema import MEASURES, WIRE_FIELDS

MEASURE_COLUMNS_SQL = ", ".join(MEASURES)
WIRE_COLUMNS_SQL = ", ".join(WIRE_FIELDS)
KNOWN_GENERATIONS = "('model_1', 'model_2', 'model_3')"
TARGET_WEATHER_PREDICATE = "(temp <= 22.3::FLOAT AND humidity BETWEEN 50 AND 76)"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"
_NUMBER_PATTERN = rf"(?i){_WHITESPACE_PATTERN}([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan){_WHITESPACE_PATTERN}"


def build_query(*parts: str) -> str:
    """Build a query from CTEs and a final SELECT."""
    *ctes, select = parts
    return f"WITH RECURSIVE {','.join(ctes)} {select}"


def expand_template(
    template: str, names: Sequence[str] = MEASURES, joint: str = ", "
) -> str:
    """Render ``template`` for each ``{name}`` and its 1-based index ``{no}``, joined by ``joint``."""
    return joint.join(
        template.format(name=name, no=index) for index, name in enumerate(names, 1)
    )


def number(expr: str, sql_type: str = "FLOAT") -> str:
    return f"try_cast(regexp_extract({expr}, '^{_NUMBER_PATTERN}$', 1) AS {sql_type})"


def is_json_type(expr: str, json_type: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN json_type({expr}) = '{json_type}' ELSE false END"


def epoch_to_timestamp(seconds: str) -> str:
    return f"make_timestamp(({seconds})::BIGINT * 1000000)"


def generation_case_expr(total_rows: str) -> str:
    return (
        f"CASE WHEN {total_rows} <= 5000 THEN 'model_1' WHEN {total_rows} <= 10000 THEN 'model_2' "
        f"WHEN {total_rows} <= 15000 THEN 'model_3' END"
    )


def typed(source: str = "sensor_readings") -> str:
    """Build the ``typed``, ``points`` and ``device_points`` CTEs.

    ``typed`` casts the readings and adds the ``sec``, ``valid`` and ``finite`` columns.
    """
    measures = ", ".join(f"{number(name)} AS {name}" for name in MEASURES)
    flags = expand_template(
        "coalesce({name} = 'true', false)::INT AS {name}", ["light", "motion"]
    )
    seconds = number("ts", "DOUBLE")
    return f"""
typed AS (
    SELECT *,
        coalesce({expand_template("NOT isnan({name})", joint=" AND ")}, false) AS valid,
        coalesce({expand_template("isfinite({name})", joint=" AND ")}, false) AS finite
    FROM (
        SELECT * REPLACE ({measures}, {flags}),
            CASE WHEN {seconds} >= 1e9 AND {seconds} < 4e9 THEN floor({seconds})::BIGINT END AS sec
        FROM {source})),
points AS (SELECT * FROM typed WHERE finite),
device_points AS (SELECT * FROM points WHERE device IS NOT NULL AND sec IS NOT NULL)"""


def nearest_center_cte(source: str, cte_name: str = "scored") -> str:
    """Build a CTE adding ``prediction`` and ``sq_distance`` from the measures and ``centers``."""
    distance = expand_template(
        "coalesce(pow({name}::DOUBLE - c[{no}], 2), 0)", joint=" + "
    )
    return f"""
{cte_name} AS (
    SELECT *, list_min(distances) AS sq_distance,
        list_position(distances, list_min(distances)) - 1 AS prediction
    FROM (SELECT *, [{distance} FOR c IN centers] AS distances FROM {source}))"""


def batching_cte(source: str) -> str:
    """Build the ``batched`` CTE, which assigns rows to batches.

    ``source`` must have ``owner``, ``place`` (1-based row number) and ``micros`` columns.
    """
    return f"""
closes AS (
    SELECT owner, 0::BIGINT AS batch_no, 0::BIGINT AS after, 0::BIGINT AS upto, micros AS clock
    FROM {source} WHERE place = 1
    UNION ALL
    SELECT owner, batch_no + 1, upto, min(place), arg_min(micros, place)
    FROM closes JOIN {source} USING (owner)
    WHERE place > upto AND (place - upto >= 1000 OR micros - clock >= 300000000)
    GROUP BY owner, batch_no, upto),
batched AS (
    SELECT r.*, c.batch_no + 1 AS batch_no, (r.place - c.upto)::INT AS pos,
        CASE
            WHEN r.place - c.upto = 1000 THEN 'count'
            WHEN r.micros - c.clock >= 300000000 THEN 'time'
            WHEN r.place = max(r.place) OVER (PARTITION BY r.owner) THEN 'final'
        END AS close_reason
    FROM {source} r ASOF JOIN closes c ON r.owner = c.owner AND r.place > c.upto)"""


_BODY_FIELDS_SQL = expand_template("body ->> '{name}' AS {name}", WIRE_FIELDS)

CSV_READINGS = f"""
csv_rows AS (
    SELECT *, line_no = min(line_no) OVER (PARTITION BY site_id) AS is_header,
        [CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM csv_lines),
csv_headers AS (
    SELECT site_id, line_text AS heading, fields AS names FROM csv_rows WHERE is_header),
csv_readings AS (
    SELECT site_id, line_no,
        {expand_template("fields[len(names) + 1 - list_position(backward, '{name}')] AS {name}", WIRE_FIELDS)}
    FROM csv_rows JOIN (SELECT *, list_reverse(names) AS backward FROM csv_headers) USING (site_id)
    WHERE NOT is_header AND line_text <> '')"""

MESSAGES = f"""
payloads AS (
    SELECT DISTINCT *, try(decode(payload)) AS txt FROM topic_messages WHERE topic = 'telemetry'),
messages AS (
    SELECT site_id, msg_offset, received_at,
        CASE
            WHEN coalesce(octet_length(payload), 0) = 0 THEN 'empty'
            WHEN txt IS NULL THEN 'not_utf8'
            WHEN body IS NULL THEN 'corrupt'
            ELSE 'ok'
        END AS status,
        {_BODY_FIELDS_SQL}
    FROM (SELECT *, CASE WHEN {is_json_type("txt", "OBJECT")} THEN txt END AS body FROM payloads))"""

SITE_BATCHES = f"""{MESSAGES},
arrivals AS (
    SELECT *, site_id AS owner, epoch_us(received_at) AS micros,
        row_number() OVER (PARTITION BY site_id ORDER BY msg_offset) AS place
    FROM messages WHERE status = 'ok'),{batching_cte("arrivals")}"""

FILE_READINGS = f"""
arrays AS (
    SELECT file_id, site_id, items,
        items IS NULL OR len([1 FOR item IN items IF json_type(item) <> 'OBJECT']) > 0 AS corrupt
    FROM (
        SELECT *, CASE WHEN {is_json_type("file_text", "ARRAY")}
            THEN json_extract(file_text, '$[*]') END AS items
        FROM batch_files)),
file_readings AS (
    SELECT file_id, pos::INT AS pos, site_id, corrupt, {_BODY_FIELDS_SQL}
    FROM (
        SELECT file_id, site_id, corrupt, generate_subscripts(items, 1) AS pos,
            unnest(items) AS body
        FROM arrays WHERE NOT corrupt
        UNION ALL
        SELECT file_id, site_id, corrupt, 0, NULL FROM arrays WHERE corrupt))"""

ROUTES = f"""
routes AS (
    SELECT site_id, batch_no, count(*) AS n_rows, bool_and(finite) AS fittable,
        (sum(count(*)) OVER (PARTITION BY site_id ORDER BY batch_no))::BIGINT AS total_rows,
        {generation_case_expr("total_rows")} AS generation
    FROM typed WHERE valid GROUP BY site_id, batch_no)"""

MODELS = """
checked_models AS (
    SELECT *, coalesce(len(centers) > 0 AND len(centers) = len(
        [1 FOR c IN centers IF len(c) = 5 AND len([1 FOR x IN c IF isfinite(x)]) = 5]
    ), false) AS usable
    FROM saved_models),
models AS (
    SELECT model_id, site_id, generation, saved_at, centers,
        row_number() OVER (ORDER BY saved_at DESC, model_id DESC) AS age
    FROM checked_models WHERE usable),
newest_model AS (SELECT model_id, centers FROM models WHERE age = 1),
site_models AS (SELECT * FROM models QUALIFY age = min(age) OVER (PARTITION BY site_id)),
set_models AS (
    SELECT * FROM models QUALIFY age = min(age) OVER (PARTITION BY site_id, generation))"""

STORED_POINTS = f"""
stored_points AS (
    SELECT * FROM scored_readings WHERE {expand_template("isfinite({name})", joint=" AND ")})"""
