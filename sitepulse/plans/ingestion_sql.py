"""DuckDB reference SQL for the ingestion queries."""

from sitepulse.plans.common_sql import (
    CSV_READINGS,
    FILE_READINGS,
    MESSAGES,
    WIRE_COLUMNS_SQL,
    SITE_BATCHES,
    batching_cte,
    expand_template,
    epoch_to_timestamp,
    build_query,
    typed,
)
from sitepulse.schema import WIRE_FIELDS

VALIDATE_CSV_FILES = build_query(
    CSV_READINGS,
    f"""
SELECT site_id, len(names)::INT AS n_columns,
    array_to_string([f FOR f IN {list(WIRE_FIELDS)} IF f NOT IN names], ',') AS missing_fields,
    count(*) FILTER (NOT is_header AND NOT is_row) AS n_empty,
    count(*) FILTER (is_row) AS n_rows,
    count(*) FILTER (is_row AND len(fields) < len(names)) AS n_short,
    count(*) FILTER (is_row AND len(fields) > len(names)) AS n_long,
    count(*) FILTER (is_row AND line_text = heading) AS n_repeated_headers
FROM (SELECT *, NOT is_header AND line_text <> '' AS is_row FROM csv_rows)
JOIN csv_headers USING (site_id)
GROUP BY site_id, names""",
)

PUBLISH_CSV_READINGS = build_query(
    CSV_READINGS,
    f"""
SELECT *, json_object({expand_template("'{name}', {name}", WIRE_FIELDS)})::VARCHAR AS message
FROM csv_readings""",
)

DECODE_MESSAGES = build_query(
    MESSAGES, f"SELECT site_id, msg_offset, status, {WIRE_COLUMNS_SQL} FROM messages"
)

CONSUME_TO_BATCH_FILES = build_query(
    SITE_BATCHES,
    """
SELECT site_id, batch_no, count(*) AS n_rows, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, arg_max(received_at, pos) AS closed_at,
    max(close_reason) AS close_reason,
    'batch_' || batch_no || strftime(closed_at, '_%Y%m%d_%H%M%S') AS batch_name
FROM batched GROUP BY site_id, batch_no""",
)

BATCH_MESSAGES_GLOBALLY = build_query(
    MESSAGES,
    """
arrivals AS (
    SELECT site_id, received_at, 0 AS owner, epoch_us(received_at) AS micros,
        row_number() OVER (ORDER BY received_at, site_id, msg_offset) AS place
    FROM messages WHERE status = 'ok')""",
    batching_cte("arrivals"),
    """
SELECT batch_no, count(*) AS n_rows, count(DISTINCT site_id) AS n_sites,
    arg_min(received_at, pos) AS first_at, arg_max(received_at, pos) AS closed_at,
    max(close_reason) AS close_reason
FROM batched GROUP BY batch_no""",
)

BATCH_READINGS_BY_DEVICE = build_query(
    typed(),
    """
arrivals AS (
    SELECT reading_id, device AS owner, sec * 1000000 AS micros,
        row_number() OVER (PARTITION BY device ORDER BY sec, reading_id) AS place
    FROM typed WHERE device IS NOT NULL AND sec IS NOT NULL)""",
    batching_cte("arrivals"),
    "SELECT reading_id, owner AS device, batch_no AS device_batch_no, close_reason FROM batched",
)

AUDIT_BATCH_SEQUENCE = build_query(
    r"""
parts AS (
    SELECT file_id, site_id,
        regexp_extract(file_name, '^batch_(\d{1,9})_(\d{8}_\d{6})\.json$', ['n', 'stamp']) AS part
    FROM batch_files),
named AS (
    SELECT file_id, site_id, try_cast(part.n AS BIGINT) AS batch_no,
        try_strptime(part.stamp, '%Y%m%d_%H%M%S') AS closed_at
    FROM parts WHERE closed_at IS NOT NULL),
steps AS (
    SELECT *, batch_no - lag(batch_no) OVER (
        PARTITION BY site_id ORDER BY closed_at, batch_no, file_id) AS step
    FROM named)""",
    """
SELECT file_id, site_id, batch_no, closed_at,
    CASE
        WHEN batch_no IS NULL THEN 'bad_name' WHEN step IS NULL THEN 'first'
        WHEN step = 1 THEN 'next' WHEN step > 1 THEN 'gap' WHEN step = 0 THEN 'repeat'
        ELSE 'restart'
    END AS finding,
    CASE WHEN step > 1 THEN step - 1 ELSE 0 END AS n_missing
FROM parts LEFT JOIN steps USING (file_id, site_id)""",
)

COMPACT_BATCH_FILES = build_query(
    FILE_READINGS,
    typed("file_readings"),
    f"""
SELECT {epoch_to_timestamp("sec")}::DATE AS reading_date, site_id, count(*) AS n_rows,
    count(DISTINCT file_id) AS n_files, count(*) FILTER (valid) AS n_valid
FROM typed WHERE sec IS NOT NULL GROUP BY ALL""",
)
