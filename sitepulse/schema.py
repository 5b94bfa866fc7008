"""Column names, limits and schemas shared by all jobs."""

# Raw fields of a sensor reading, all sent as strings.
WIRE_FIELDS = (
    "ts",
    "device",
    "co",
    "humidity",
    "light",
    "lpg",
    "motion",
    "smoke",
    "temp",
)
# Feature vectors and cluster centers list the measures in this order.
MEASURES = ("co", "humidity", "lpg", "smoke", "temp")
FLAGS = ("light", "motion")

# A site's model generations, and the cumulative count of valid readings at which each one ends.
GENERATIONS = ("model_1", "model_2", "model_3")
GENERATION_LIMITS = (5000, 10000, 15000)

TOPIC = "telemetry"

# Key columns for a batch, a result set and a location (one device at one site).
BATCH_KEY = ("site_id", "batch_no")
SET_KEY = ("site_id", "generation")
PLACE_KEY = ("site_id", "device")

WIRE_SCHEMA = ", ".join(f"{field} string" for field in WIRE_FIELDS)
TYPED_SCHEMA = (
    "ts string, device string, co float, humidity float, light int, lpg float, motion int, "
    "smoke float, temp float"
)

# Schemas of the archived input tables, one per pipeline stage.
TABLE_SCHEMAS = {
    "csv_lines": "site_id bigint, line_no bigint, line_text string",
    "topic_messages": (
        "site_id bigint, topic string, msg_offset bigint, received_at timestamp_ntz, payload binary"
    ),
    "batch_files": (
        "file_id bigint, site_id bigint, file_name string, modified_at timestamp_ntz, "
        "file_text string"
    ),
    "sensor_readings": (
        "reading_id bigint, site_id bigint, batch_no bigint, landed_at timestamp_ntz, "
        f"{WIRE_SCHEMA}"
    ),
    "result_lines": (
        "site_id bigint, folder string, file_name string, line_no bigint, line_text string"
    ),
    "scored_readings": (
        f"result_id bigint, site_id bigint, generation string, {TYPED_SCHEMA}, prediction int"
    ),
    "saved_models": (
        "model_id bigint, site_id bigint, generation string, saved_at timestamp_ntz, "
        "metadata_json string, centers array<array<double>>"
    ),
    "api_requests": (
        "request_id bigint, site_id bigint, requested_at timestamp_ntz, endpoint string, "
        "model_name string, request_body string"
    ),
}
