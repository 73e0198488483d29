"""Generate a full set of input tables consisting mostly of edge cases.

All data is synthetic, and the malformed payloads and lines are intentional.
"""

import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests.samples import ABSENT, make_arrow_table, make_payload
from veleta.schemas import EVENT_TIME, MEASURE_COLUMNS, RECORDS_SCHEMA
from veleta.sources.datasets import INPUT_SCHEMAS, get_table_path

START = datetime(2024, 3, 10, 1, 58)
UNKNOWN_ID = 99
CITIES = [
    *["Bogota"] * 6,
    "bogota",
    "Bogota ",
    "Bogotá",
    "Bogotá",
    "Medellin",
    "Medellín",
    "",
    "null",
    'San "Jo\\sé", del Sur',
    "東京 🌧",
    "Largo" * 400,
]
TIMES = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 2, 23, 23, 59, 59, 999_999),
    datetime(2024, 2, 24),
    datetime(2024, 2, 29, 4, 59, 59),
    datetime(2024, 2, 29, 5),
    datetime(2024, 2, 29, 12, 59, 59),
    datetime(2024, 2, 29, 13),
    datetime(2024, 3, 1, 23, 59, 59, 120_000),
    datetime(2024, 3, 2),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 10, 7, 30),
    datetime(2024, 11, 3, 1, 30),
]
TEMPERATURES = [
    -40.0,
    -0.3,
    -0.04,
    0.0,
    9.99,
    10.0,
    13.995,
    18.0,
    18.25,
    18.35,
    25.0,
    30.0,
    60.0,
]
HUMIDITIES = [0.0, 4.99, 75.0, 75.01, 80.0, 100.0, None, math.nan]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "n/a",
    "NaN",
    "-Infinity",
    "12d",
    "0x1p3",
    "21,5",
    "1e999",
    "２１",
    "\t7",
    ".",
]
NUMBER_FORMATS = ["{}", "{}", " {} ", "{:+.4f}", "{:e}"]

RESPONSE_BODIES = [
    make_payload(),
    make_payload(name=ABSENT),
    make_payload(name=None, main__temp=None),
    make_payload(
        name='Ñ "x" \\ \n 🌧',
        main__temp=" +2.05e1 ",
        main__humidity="n/a",
        wind__speed=True,
    ),
    make_payload(
        main__pressure={"sea": 1},
        clouds__all=[4],
        main__temp_min=1e-7,
        main__temp_max=10**25,
    ),
    make_payload(weather=[{"description": ""}, {"description": "second"}], dt=-1),
    make_payload(weather=[{"description": None}], dt=None),
    make_payload(name="Cali", dt=1_710_037_800).replace("77", "1e999"),
    f" \n{make_payload(name='Medellin')}\t",
    make_payload(clouds=ABSENT),
    make_payload(main__feels_like=ABSENT),
    make_payload(main__temp=ABSENT, main__Temp=3),
    make_payload(dt=ABSENT),
    make_payload(main=None),
    make_payload(wind=2.5),
    make_payload(weather=[]),
    make_payload(weather=[None, {"description": "second"}]),
    make_payload(weather={"description": "no list"}),
    make_payload(main__temp=math.nan),
    make_payload()[:-9],
    make_payload()[:-1] + ",}",
    make_payload() + " junk",
    make_payload() + ", 7",
    make_payload() + "]",
    make_payload().replace('"', "'"),
    f"[{make_payload()}]",
    "<html>busy</html>",
    "null",
    "7",
    "",
    None,
]
HTTP_STATUSES = [
    *[200] * 12,
    204,
    299,
    304,
    400,
    401,
    404,
    429,
    429,
    500,
    599,
    600,
    None,
]
TRANSPORT_ERRORS = [*[None] * 12, "connection", "timeout", "redirects", ""]
TIMESTAMP_STRINGS = [
    "2024-03-10 02:30:00",
    "2024-02-29T23:59:59.5Z",
    "2024-01-01 00:10:00.123456+05:30",
    "2024-12-31T23:45:00-00:30",
    "2023-02-29 00:00:00",
    "2024-01-01 24:00:00",
    "2024-01-01 23:59:60",
    "2024-01-01 10:00:00.1234567",
    "2024-01-01 10:00:00+0500",
    "2024-01-01 10:00:00 ",
    "2024-1-1 10:00:00",
    "2024-01-01",
    "ayer",
    "",
]


def write_tables(data_dir: Path, **rows: list) -> str:
    """Write every input table to ``data_dir``. Tables missing from ``rows`` are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), get_table_path(data_dir, name)
        )
    return str(data_dir)


def generate_tables(seed: int = 0) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    pool = [_generate_observation(rng) for _ in range(150)]
    pool += [{**row, "ciudad": "Constante", "temperatura": 0.1} for row in pool[:12]]
    pool += [{**row, "ciudad": "Igual", "humedad": 33.3} for row in pool[:12]]
    pool += [{**row, "ciudad": "Seca", "humedad": None} for row in pool[:8]]

    def sample_stored_rows(
        count: int, first_id: int, batch_ids: list[int]
    ) -> list[dict]:
        rows = rng.choices(pool, k=count) + [{**pool[0], "ciudad": f"Sola {first_id}"}]
        return [
            {
                **row,
                "obs_id": obs_id,
                "batch_id": rng.choice(batch_ids),
                "nota_especial": rng.choice([None, None, None, "", "dos\nlíneas"]),
                "timestamp_insercion": rng.choice(TIMES[1:]),
                "timestamp_ingestion": rng.choice(TIMES[2:]),
            }
            for obs_id, row in zip(
                rng.sample(range(first_id, first_id + 999), len(rows)), rows
            )
        ]

    raw_rows = [
        _to_raw_row(rng, row) for row in sample_stored_rows(400, 2000, [31, 33, 35])
    ]
    raw_rows += [
        {**raw_rows[0], "obs_id": 3000 + b, "batch_id": b, "ciudad": None}
        for b in (30, 34, 36)
    ]
    return {
        "raw_observations": raw_rows,
        "weather_history": sample_stored_rows(400, -20, [-1, 2, 10]),
        "weather_snapshot": sample_stored_rows(60, 1000, [21, 22]),
        "monitor_log": [
            _to_reading_row(rng, row)
            for row in sample_stored_rows(300, 4000, [*range(9)])
        ],
        "record_lines": [(i, *line) for i, line in enumerate(_generate_record_lines())],
        **_generate_fetch_tables(rng),
        **_generate_monitor_tables(rng),
    }


def _generate_observation(rng: random.Random) -> dict:
    def sample_measure(edge_values: list) -> float | None:
        return (
            rng.choice(edge_values)
            if rng.random() < 0.3
            else round(rng.uniform(1, 40), 2)
        )

    return {
        **{
            name: sample_measure([40.0, 0.0, None, math.nan])
            for name in MEASURE_COLUMNS
        },
        "ciudad": rng.choice(CITIES),
        "temperatura": sample_measure(TEMPERATURES),
        "humedad": sample_measure(HUMIDITIES),
        "descripcion_clima": rng.choice(["nubes", "Nubes", "", "12.5"]),
        EVENT_TIME: rng.choice(TIMES),
    }


def _to_raw_row(rng: random.Random, row: dict) -> dict:
    def format_measure(value: float | None) -> str | None:
        is_invalid = value is None or math.isnan(value) or rng.random() < 0.03
        return (
            rng.choice(INVALID_NUMBERS)
            if is_invalid
            else rng.choice(NUMBER_FORMATS).format(value)
        )

    raw_measures = {name: format_measure(row[name]) for name in MEASURE_COLUMNS}
    null_column = rng.choice(
        [*["unused"] * 20, "ciudad", "temperatura", "descripcion_clima"]
    )
    return {**row, **raw_measures, null_column: None}


def _to_reading_row(rng: random.Random, row: dict) -> dict:
    null_columns = [
        name
        for name in MEASURE_COLUMNS
        if row[name] is not None and math.isnan(row[name])
    ]
    null_columns += [name for name in ("ciudad", "temperatura") if rng.random() < 0.1]
    return {**row, **dict.fromkeys(null_columns)}


def _generate_fetch_tables(rng: random.Random) -> dict[str, list]:
    responses = [
        (i, 1, 200, None, body, START) for i, body in enumerate(RESPONSE_BODIES)
    ]
    responses += [
        (
            i,
            attempt,
            rng.choice(HTTP_STATUSES),
            rng.choice(TRANSPORT_ERRORS),
            rng.choice(RESPONSE_BODIES[:12]),
            START,
        )
        for i in range(len(RESPONSE_BODIES), 205)
        for attempt in (1, 2, 3, 4)
        if rng.random() < 0.6
    ]
    city_ids = [0, 0, 1, 7, 12, UNKNOWN_ID]
    return {
        "cities": list(enumerate(CITIES)),
        "fetch_requests": [
            (i, 40 + i % 3, rng.choice(city_ids), START) for i in range(200)
        ],
        "api_replies": responses + rng.choices(responses, k=40),
    }


def _generate_monitor_tables(rng: random.Random) -> dict[str, list]:
    settings = [
        (40, 60),
        (None, None),
        (1, 20),
        (1, 25),
        (1, 120),
        (5, None),
        (None, 600),
    ]
    settings += [(0, 60), (10, 0), (-5, -60), (2**31 - 1, 2**31 - 1), (2, 60)]
    tick_times = {tick: START + timedelta(minutes=tick) for tick in range(-1, 17)}
    polls = [(0, tick, START, 200, body) for tick, body in enumerate(RESPONSE_BODIES)]
    polls += [
        (
            session_id,
            tick,
            timestamp,
            rng.choice(HTTP_STATUSES),
            rng.choice(RESPONSE_BODIES[:14]),
        )
        for session_id in (*range(1, len(settings) - 1), UNKNOWN_ID)
        for tick, timestamp in tick_times.items()
        if rng.random() < 0.8
    ]
    sessions = [
        (i, rng.choice([0, 8, UNKNOWN_ID]), START, *s) for i, s in enumerate(settings)
    ]
    return {
        "monitor_sessions": sessions,
        "monitor_polls": polls + rng.choices(polls, k=40),
    }


def _generate_record_lines() -> list[tuple[str, str, str]]:
    valid_line = "1,Cali,20.5,20,19,22,70,1011,nubes,2.5,40,2024-01-01 13:00:00"
    csv_lines = [
        f"{i}, Cali ,20.5, 2e1 ,12d,,NaN,1e999,#,+2.5,.5,{t}"
        for i, t in enumerate(TIMESTAMP_STRINGS)
    ]
    csv_lines += [
        valid_line,
        valid_line,
        valid_line + ",extra",
        valid_line.replace("Cali,", ""),
        valid_line[:20],
    ]
    csv_lines += ["," * 11, "", "  ", "\t"]
    cities = ['"San ""José"", Sur"', '""', '""""', '"a\\"', "a\\", "null"]
    cities += ['"open', 'mid"dle', '"a"b']
    csv_lines += [valid_line.replace("Cali", city) for city in cities]
    csv_lines += [
        ",".join(RECORDS_SCHEMA.names),
        '"obs_id",x',
        "obs_id",
        valid_line.replace("20.5", '"21,5"'),
    ]

    record = {
        "obs_id": 1,
        "ciudad": "Cali",
        "temperatura": 2.5,
        "humedad": " 7e1 ",
        "presion": "x",
    }
    json_values = [
        {**record, EVENT_TIME: timestamp}
        for timestamp in (*TIMESTAMP_STRINGS, None, 1_704_114_000, False)
    ]
    json_values += [
        {},
        {"Ciudad": "Cali", "other": [1]},
        {"ciudad": "", "temperatura": [1]},
        [record],
    ]
    json_values += [
        record,
        record,
        {"temperatura": math.nan},
        {"temperatura": True},
        None,
        7,
        "text",
    ]
    json_lines = [json.dumps(value) for value in json_values]
    json_lines += [
        f"  {json_lines[0]} ",
        json_lines[0][:-1],
        json_lines[0] * 2,
        "{'obs_id': 1}",
    ]
    json_lines += ["", "   ", "\t", "obs_id"]
    return [(f"{i % 2}.csv", "csv", line) for i, line in enumerate(csv_lines)] + [
        (f"dump {i % 2}/ñ", "json", line) for i, line in enumerate(json_lines)
    ]
