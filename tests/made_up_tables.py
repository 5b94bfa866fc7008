"""Small edge-case test tables. All data, including the malformed text, is synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sitepulse.schema import MEASURES, TABLE_SCHEMAS, WIRE_FIELDS

# Shortly before the daylight saving time gap in the test session's time zone.
START = datetime(2025, 3, 9, 1, 50)

PROFILES = [
    [0.0023, 75.0, 0.0044, 0.0114, 19.5],
    [0.0041, 77.0, 0.0066, 0.0176, 26.3],
    [0.0049, 50.0, 0.0076, 0.0201, 22.0],
]
DEVICES = ["a", "a", "a", "A", " a", "", None, "küche", "\U0001f321", "～", "x" * 300]
NON_NUMERIC_VALUES = [None, "", " \t", "n/a", "NaN", "nan", "21,5", "\x011"]
EDGE_CASE_NUMBERS = [*NON_NUMERIC_VALUES, " 22.1\n", "+5.", ".5e1", "-0"]
EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "junk",
    "NaN",
    "inf",
    "12.5",
    "1.7415E12",
    "4e9",
    "1e9",
    " 1741485000.9 ",
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "float": pa.float32(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def as_arrow(table_name: str, rows: list) -> pa.Table:
    """Convert tuples or dicts to an Arrow table with the named archive table's schema."""
    fields = [column.split(" ") for column in TABLE_SCHEMAS[table_name].split(", ")]
    schema = pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write(output_dir: Path, tables: dict[str, list]) -> str:
    for name in TABLE_SCHEMAS:
        pq.write_table(
            as_arrow(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def reading(rng: random.Random, seconds: float = 0, **overrides) -> dict:
    """Generate a valid wire-format reading near a random profile, then apply overrides."""
    values = [center * rng.gauss(1, 0.02) for center in rng.choice(PROFILES)]
    fields = {
        "ts": f"{at(seconds).replace(tzinfo=UTC).timestamp():.12E}",
        "device": "a",
        "light": rng.choice(["true", "false"]),
        "motion": "false",
        **{name: f"{value:.3g}" for name, value in zip(MEASURES, values)},
    }
    return {name: fields[name] for name in WIRE_FIELDS} | overrides


def make_edge_case_rows() -> dict[str, list]:
    rng = random.Random(7)
    tables = {
        "sensor_readings": _make_sensor_readings(rng),
        "csv_lines": _make_csv_lines(rng),
        "topic_messages": _make_topic_messages(rng),
        "batch_files": _make_batch_files(rng),
        "result_lines": _make_result_lines(rng),
        "scored_readings": _make_scored_readings(rng),
        "saved_models": _make_saved_models(),
        "api_requests": _make_api_requests(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _make_dirty_reading(rng: random.Random, seconds: float) -> dict:
    overrides = {"device": rng.choice(DEVICES)}
    while rng.random() < 0.2:
        overrides[rng.choice(MEASURES)] = rng.choice(EDGE_CASE_NUMBERS)
    if rng.random() < 0.1:
        overrides["ts"] = rng.choice(EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.2:
        overrides[rng.choice(["light", "motion"])] = rng.choice(
            [None, "True", "1", "true"]
        )
    return reading(rng, seconds + rng.choice([0, 0, 0, 0.5, -300, -301]), **overrides)


def _make_sensor_readings(rng: random.Random) -> list[dict]:
    batches = [
        (
            site,
            batch_no,
            [_make_dirty_reading(rng, 600 * batch_no + 20 * i) for i in range(30)],
        )
        for site in (1, 2, -3)
        for batch_no in (1, 2, 4, 5, 150, 151)
    ]
    batches += [
        (1, 6, [reading(rng, 3600, device="copies")] * 300),
        (2, 3, [reading(rng, 1800), reading(rng, 1800, temp="1e50", co="-inf")]),
        (2, 6, [dict.fromkeys(WIRE_FIELDS)] * 2),
        (4, 1, [reading(rng, 0, device="alone")]),
        (5, 1, [reading(rng, 0, device="steady")] * 7),
        (
            2**40,
            2**40,
            [reading(rng, 300 * i, device="b", co="0") for i in (0, 1, 2, 4)],
        ),
    ]
    rows = [
        {
            "site_id": site,
            "batch_no": batch_no,
            "landed_at": at(600.25 * (batch_no % 1000)),
            **fields,
        }
        for site, batch_no, readings in sorted(batches, key=lambda batch: batch[1])
        for fields in readings
    ]
    return [{"reading_id": 9000 * (index - 5), **row} for index, row in enumerate(rows)]


def _make_csv_lines(rng: random.Random) -> list[tuple]:
    def make_line(columns=WIRE_FIELDS, **overrides) -> str:
        return ",".join(reading(rng, **overrides).get(name, "note") for name in columns)

    header = ",".join(WIRE_FIELDS)
    reordered_cols = ["note", *reversed(WIRE_FIELDS)]
    files = {
        1: [
            header,
            *(make_line() for _ in range(2100)),
            "",
            header,
            "1,2",
            make_line() + ",x,",
            " ",
            ",,",
        ],
        2: [
            ",".join(f'"{name}"' for name in reordered_cols),
            make_line(reordered_cols, device='"a ""b"", c\\"'),
        ],
        3: ["ts,Temp, device,temp,temp", "1,2,3,4,5", "1,2,3,4", '"","""",",",,""'],
        4: [header],
        5: [header, make_line(temp="1e50"), *(make_line() for _ in range(1010))],
    }
    return [
        (site, 3 * index + site, line)
        for site, lines in files.items()
        for index, line in enumerate(lines)
    ]


def _make_topic_messages(rng: random.Random) -> list[tuple]:
    valid = json.dumps(reading(rng)).encode()
    edge_case_payloads = [
        *(
            None,
            b"",
            b" ",
            b"null",
            b"42",
            b'"text"',
            b"{}",
            b"\xff\xfe{}",
            b'{"ts": "\xc3"}',
        ),
        *(
            valid[:-1],
            valid + b" ok",
            valid + valid,
            valid + b"," + valid,
            valid + b"]",
        ),
        *(
            b"[" + valid + b"]",
            b" \n" + valid.replace(b", ", b",\r\n") + b"\t",
            b"{'ts': '1'}",
        ),
        b'{"ts": 1741485000.125, "device": 7, "light": true, "TEMP": "1", "x": {"temp": "2"}}',
        b'{"ts": "1", "device": "\\u00fc \\"temp\\": 5, \\\\", "co": null, "lpg": [1,"a"]}',
    ]
    rows = []
    for site in (1, 2, -3):
        arrival_seconds = 0
        payloads = [
            json.dumps(_make_dirty_reading(rng, i // 2)).encode() for i in range(80)
        ]
        for offset, payload in enumerate(
            rng.sample(payloads + edge_case_payloads, 80 + 19)
        ):
            arrival_seconds += rng.choice([0, 1, 20, 20, 100, 300, -200, 0.999])
            row = (site, "telemetry", 2**32 + 3 * offset, at(arrival_seconds), payload)
            rows += [row] * rng.choice([1, 1, 1, 2])
    rows += [
        (4, "telemetry", offset, at(offset * 0.3), valid) for offset in range(2000)
    ]
    rows += [(5, "telemetry", 0, at(0), b"ping"), (1, "Telemetry", 1, at(0), valid)]
    return rows


def _make_batch_files(rng: random.Random) -> list[tuple]:
    def make_array(size: int, **overrides) -> str:
        return json.dumps(
            [_make_dirty_reading(rng, 9000 * i) | overrides for i in range(size)]
        )

    texts = [
        *(None, "", " ", "[]", " [ {} ] ", "[null]", "[1]", "[[]]", "{}", "null"),
        *(
            make_array(3)[:-1],
            make_array(2) + " ok",
            make_array(2) + make_array(2),
            make_array(2)[:-1] + ', "x"]',
        ),
        *(
            make_array(5, temp="Infinity"),
            make_array(4, co="ERR"),
            *(make_array(25) for _ in range(8)),
        ),
    ]
    file_names = [
        *(
            f"batch_{n}_20250309_02{i:02}00.json"
            for i, n in enumerate([1, 2, 5, 5, 1, 2])
        ),
        *("batch_007_20250309_030000.json", "batch_0_20240229_000000.json"),
        *("batch_1_20250229_000000.json", "batch_1_20250309_240000.json", "notes.txt"),
        *("batch_1_20250309_000060.json", "batch_1234567890_20250309_000000.json"),
        *("batch_1_20250309_000000.json\n", "BATCH_1_20250309_000000.JSON", ""),
    ]
    return [
        (
            index,
            index % 2,
            file_names[index // 2 % len(file_names)],
            at(60 * rng.randrange(6)),
            text,
        )
        for index, text in enumerate(texts + texts[::-1])
    ]


def _make_result_lines(rng: random.Random) -> list[tuple]:
    def make_line(**overrides) -> str:
        fields = reading(rng)
        values = {name: float(fields[name]) for name in MEASURES}
        vector = {"type": 1, "values": list(values.values())}
        typed_fields = {
            "light": 1,
            "motion": 0,
            "features": vector,
            "prediction": rng.randrange(3),
        }
        return json.dumps(fields | values | typed_fields | overrides)

    valid_lines = [make_line() for _ in range(12)]
    baseline = {"temp": 22.3, "humidity": 76, "co": 0.005}
    edge_case_lines = [
        *(
            f" {make_line(**baseline)}\t",
            "{}",
            make_line(temp="21"),
            make_line(temp="NaN"),
            make_line(co=None),
        ),
        *(
            make_line(**baseline, device=5, ts=True),
            make_line(**baseline, prediction="1", light=[1], lpg={"a": 1}),
        ),
        make_line(
            features={"type": 0, "size": 5, "indices": [1, 4], "values": [60.5, 21.0]}
        ),
        make_line(features={"type": 0, "size": 5, "indices": [], "values": []}),
        *(
            make_line(features=None),
            make_line(temp=1e50),
            make_line(temp=22.300001, humidity=60),
        ),
    ]
    files = {
        (1, "model_1", "part-0.json"): valid_lines + edge_case_lines,
        (1, "model_1", "a.b.json"): valid_lines,
        (1, "model_1", "_under.json"): valid_lines[:2],
        (1, "model_1", ".hidden.json"): valid_lines,
        (1, "model_1", "part-0.JSON"): valid_lines,
        (1, "model_1/sub", "part-0.json"): valid_lines + [""],
        (2, "model_1", "blank.json"): valid_lines + [" "],
        (2, "model_1", "doubled.json"): [make_line() + make_line(), *valid_lines],
        (2, "model_2", "trailing.json"): valid_lines
        + [make_line() + " done", make_line()[:-1]],
        (2, "model_2", "array.json"): valid_lines + [f"[{make_line()}]"],
        (2, "model_3", "null.json"): ["null"],
        (9, "model_3", "part-0.json"): valid_lines,
    }
    return [
        (*file_key, 2 * index + 5, text)
        for file_key, lines in files.items()
        for index, text in enumerate(lines)
    ]


def _make_scored_readings(rng: random.Random) -> list[dict]:
    def make_row(
        site: int, generation: str, prediction: int, noise: float = 0.03, **overrides
    ) -> dict:
        center = PROFILES[prediction % 3]
        values = (round(x * rng.gauss(1, noise), 4 if x < 1 else 1) for x in center)
        return {
            "site_id": site,
            "generation": generation,
            "ts": rng.choice([None, "1.5E9", "1.7E9"]),
            "device": rng.choice(DEVICES),
            "light": rng.randrange(2),
            "motion": rng.randrange(2),
            "prediction": prediction,
            **dict(zip(MEASURES, values)),
        } | overrides

    rows = [
        make_row(site, generation, rng.choice([0, 1, 2, 5]))
        for site in (1, 2)
        for generation in ("model_1", "model_2", "MODEL_1", "")
        for _ in range(50)
    ]
    for name in ("co", "humidity", "temp"):
        for value in (None, math.nan, math.inf, -math.inf, 22.1, 76.0):
            rows.append(make_row(1, "model_1", rng.randrange(3), **{name: value}))
    rows += [make_row(3, "model_1", 0), make_row(3, "model_1", 1, temp=None)]
    rows += [
        make_row(3, "model_2", prediction, noise=0)
        for prediction in (0, 0, 0, 3, 3, 3, 3)
    ]
    rows += [make_row(3, "model_3", prediction) for prediction in (-1, 1, 1)]
    return [{"result_id": 7 * index, **fields} for index, fields in enumerate(rows)]


def _make_saved_models() -> list[tuple]:
    defaults = {
        "k": 2,
        "seed": -(2**63) + 1,
        "maxIter": 20,
        "tol": 1e-4,
        "initMode": "k-means||",
    }
    valid_metadata = json.dumps(
        {
            "uid": "KMeans_1",
            "timestamp": 1741485600123,
            "paramMap": {"k": 3, "seed": None},
            "defaultParamMap": defaults,
        }
    )
    shifted_centers = [[value * 1.01 for value in center] for center in PROFILES]
    large_k_centers = [
        [value * (0.9 + step / 70) for value in PROFILES[step % 3]]
        for step in range(14)
    ]
    versions = [
        (1, "model_1", 600.25, valid_metadata, PROFILES),
        (1, "model_1", 600.25, valid_metadata[:-1], shifted_centers),
        (
            1,
            "model_2",
            2000,
            valid_metadata + " ok",
            [PROFILES[2], PROFILES[2], PROFILES[0]],
        ),
        (1, "model_3", 9000, "{}", [*PROFILES[::-1], [9.0] * 5]),
        (1, "model_3", 9999, None, None),
        (2, "model_1", 2401, "[]", PROFILES[:1]),
        (2, "Model_1", 2401.5, valid_metadata, large_k_centers),
        (2, "model_2", 9999, valid_metadata, []),
        (2, "model_2", 9999, valid_metadata, [PROFILES[0], None]),
        (2, "model_2", 9999, valid_metadata, [PROFILES[0][:4]]),
        (2, "model_2", 9999, valid_metadata, [[1.0, 2.0, None, 4.0, 5.0]]),
        (2, "model_3", 9999, valid_metadata, [[1.0, 2.0, math.nan, 4.0, math.inf]]),
        *(
            (site, name, 0, valid_metadata, shifted_centers[:2])
            for site in (4, 5, 77)
            for name in ("a", "b")
        ),
    ]
    return [
        (index, site, generation, at(seconds), metadata, centers)
        for index, (site, generation, seconds, metadata, centers) in enumerate(versions)
    ]


def _make_api_requests() -> list[tuple]:
    malformed = [
        None,
        "",
        "{}",
        " { } ",
        "[1]",
        "null",
        '"x"',
        '{"a": {}} x',
        '{"temp": {"min": 1',
    ]
    range_filters = [
        *(
            {"temp": bounds}
            for bounds in ({}, None, 5, [], {"min": "1"}, {"max": None})
        ),
        *(
            {"temp": bounds}
            for bounds in ({"min": 22.1}, {"max": 22.1}, {"min": 30, "max": 20})
        ),
        *(
            {"temp": {"min": True}},
            {"Temp": {"max": 99}},
            {"wind": {"min": 1}},
            {"wind": 1},
        ),
        *({"device": bounds} for bounds in ({}, {"min": "a"}, {"min": "", "max": "￿"})),
        {
            "ts": {"min": "1.6", "max": "2"},
            "light": {"min": 0.5},
            "co": {"max": 0.0041, "u": []},
        },
        {"prediction": {"min": 2}, "humidity": {"min": 76}, "site_id": {"min": 99}},
    ]
    weather_filters = [
        *(
            {"wind": 1},
            {"temperature_max": None},
            {"humidity_min": "5"},
            {"temperature_min": 22.1},
        ),
        {
            "temperature_max": 22.1,
            "humidity_min": 50,
            "humidity_max": 76,
            "note": {"a": []},
        },
        *({"temperature_min": 25, "temperature_max": 20}, {"humidity_min": 1e30}),
    ]
    requests = [
        (site, "filter", "model_1", body)
        for site in (1, 3, None)
        for body in malformed + [json.dumps(body) for body in range_filters]
    ]
    requests += [
        (1, "filter", name, '{"co": {}}')
        for name in (None, "MODEL_1", "model_2", "model_3")
    ]
    requests += [
        (site, "weather", None, body)
        for site in (1, 1, 8, None)
        for body in malformed + [json.dumps(body) for body in weather_filters]
    ]
    requests += [
        (1, "listing", name, None) for name in ("model_1", "model_3", "MODEL_1", None)
    ]
    rows = [
        (index, site, at(index), *rest) for index, (site, *rest) in enumerate(requests)
    ]
    return rows + rows[::5]
