"""Job tests on small datasets with hand-computed results for ties, nulls and boundary values."""

import math
from datetime import date, datetime

import pytest

from tests import odd_tables
from tests.comparing import assert_same_rows
from tests.samples import MONDAY_1PM, OBSERVATION, make_payload, rows_of
from veleta.jobs import get_all_jobs
from veleta.schemas import EVENT_TIME, FETCHED_AT

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name: str, **tables: list) -> list[tuple]:
        return rows_of(
            get_all_jobs()[name](spark, odd_tables.write_tables(tmp_path, **tables))
        )

    return run_job


def at(day_and_time: str) -> datetime:
    return datetime.fromisoformat(f"2024-01-{day_and_time}")


def observed(columns: str, *rows: tuple) -> list[dict]:
    """Build default observations with IDs from 1, overriding the given columns.

    ``time`` is an alias for the event time column.
    """
    names = [EVENT_TIME if name == "time" else name for name in columns.split()]
    return [
        OBSERVATION | {"obs_id": i} | dict(zip(names, row))
        for i, row in enumerate(rows, 1)
    ]


def test_fetch_health_by_city(run):
    requests = [(i, 1, city, MONDAY_1PM) for i, city in enumerate([1, 1, 1, 2, 99], 1)]
    responses = [
        (1, 1, 429, None, ""),
        *[(1, 2, 200, None, make_payload())] * 2,
        (2, 1, 200, None, "{"),
        (3, 4, 200, None, make_payload()),
        (4, 1, 404, None, ""),
        (4, 2, 200, None, make_payload()),
    ]
    cities = [(1, "Cali"), (2, "Cali"), (3, "Lima")]
    actual = run(
        "fetch_health_by_city",
        cities=cities,
        fetch_requests=requests,
        api_replies=responses,
    )
    assert actual == [
        (1, "Cali", 3, 2, 0, 1, 1, 6, 20),
        (2, "Cali", 1, 0, 1, 0, 0, 1, 0),
        (3, "Lima", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_record_file_audit(run):
    fields = '1,"Cali, Sur",,,,,,,,,,'
    lines_by_format = {
        "csv": [
            "obs_id,ciudad",
            " ",
            "1,Cali",
            f"{fields}2024-02-30 00:00:00",
            fields,
            fields,
        ],
        "json": [
            "",
            "[]",
            "{",
            f'{{"{EVENT_TIME}": "2024-02-29T23:59:59.5-05:00"}}',
            "{}",
        ],
    }
    rows = [
        (0, f"a.{fmt}", fmt, line)
        for fmt, lines in lines_by_format.items()
        for line in lines
    ]
    assert run("record_file_audit", record_lines=rows) == [
        ("a.csv", "csv", 6, 2, 1, 1, 2),
        ("a.json", "json", 5, 1, 2, 0, 2),
    ]


def test_daily_city_summary(run):
    columns = "temperatura humedad time"
    day_end = at("02 04:59:59")
    history = observed(
        columns,
        (10, math.nan, day_end),
        (20, 60, day_end),
        (30, None, at("02 05:00:00")),
    )
    log = observed(columns, (10, None, day_end), (None, 5, day_end), (99, 5, None))
    assert run("daily_city_summary", weather_history=history, monitor_log=log) == [
        ("Bogota", MONDAY, 2, 15, 10, 20, 60, 2.5, 1026),
        ("Bogota", TUESDAY, 1, 30, 30, 30, None, 2.5, 1026),
    ]


def test_daily_top_temperatures(run):
    noon = at("01 17:00:00")
    history = observed(
        "batch_id ciudad temperatura time",
        (2, "Cali", 30, noon),
        (1, "Cali", 30, noon),
        (1, "Cali", 30, at("02 04:59:59")),
        *[(3 - i, f"Tied {i}", 20, noon) for i in range(4)],
        (1, "Lima", -1, at("02 05:00:00")),
        (1, "Lima", 50, None),
    )
    actual = [row[:3] for row in run("daily_top_temperatures", weather_history=history)]
    monday_rows = [
        (MONDAY, rank, obs_id) for rank, obs_id in enumerate([2, 3, 7, 6, 5], 1)
    ]
    assert actual == [*monday_rows, (TUESDAY, 1, 8)]


def test_day_night_contrast(run):
    history = observed(
        "ciudad temperatura humedad time",
        ("Cali", 10, 90, at("01 12:59:59")),
        ("Cali", 20, math.nan, at("01 13:00:00")),
        ("Cali", 30, 40, at("01 23:59:59")),
        ("Cali", 12, 70, at("02 00:00:00")),
        ("Lima", 15, None, at("02 03:00:00")),
        ("Untimed", 1, 1, None),
    )
    assert run("day_night_contrast", weather_history=history) == [
        ("Cali", 2, 2, 25, 11, 40, 80),
        ("Lima", 0, 1, None, 15, None, None),
    ]


def test_weekday_category_counts(run):
    sunday = at("07 23:59:59")
    rows = [(9.99, sunday), *[(10, sunday)] * 3, (30, at("08 00:00:00")), (30, None)]
    assert run(
        "weekday_category_counts", weather_history=observed("temperatura time", *rows)
    ) == [
        ("Domingo", "Frío", 3, 0.75),
        ("Domingo", "Frío Extremo", 1, 0.25),
        ("Lunes", "Calor Extremo", 1, 1),
    ]


def test_city_hourly_profile(run):
    log = observed(
        "ciudad temperatura time",
        *[("Cali", 10, at("02 04:00:00"))] * 2,
        ("Cali", 40, at("03 04:59:59")),
        ("Cali", None, at("03 05:00:00")),
        ("Cali", 5, None),
        (None, 5, MONDAY_1PM),
    )
    assert run("city_hourly_profile", monitor_log=log) == [
        ("Cali", 0, 1, 1, None, 77, 2.5),
        ("Cali", 23, 3, 2, 20, 77, 2.5),
    ]


def test_monitor_staleness(run):
    log = observed(
        f"ciudad time {FETCHED_AT}",
        ("Cali", at("01 23:58:00"), at("01 23:58:30")),
        ("Cali", at("01 23:59:00"), at("01 23:59:10")),
        ("Cali", at("01 23:59:00"), at("02 00:00:00.5")),
        ("Cali", at("02 00:04:00"), at("02 00:03:59.5")),
        ("Lima", at("01 10:00:02"), at("01 10:00:00")),
        ("Lima", None, MONDAY_1PM),
    )
    assert run("monitor_staleness", monitor_log=log) == [
        ("Cali", 4, 3, 25, 60.5, 300),
        ("Lima", 1, 1, -2, -2, None),
    ]


def test_monitor_session_coverage(run):
    sessions = [
        (1, 1, MONDAY_1PM, 1, 13),
        (2, 1, MONDAY_1PM, None, None),
        (3, 1, MONDAY_1PM, 5, 0),
    ]
    attempts = [(1, 0, 299), (1, 0, 299), (1, 1, 300), (1, 2, None)]
    attempts += [(1, 4, 200), (3, 0, 200), (9, 0, 200)]
    polls = [
        (session, tick, MONDAY_1PM, status, "") for session, tick, status in attempts
    ]
    assert run(
        "monitor_session_coverage", monitor_sessions=sessions, monitor_polls=polls
    ) == [
        (1, 4, 1, 2, 1, 1),
        (2, 15, 0, 0, 15, 0),
        (3, 0, 0, 0, 0, 1),
    ]


def test_hourly_measurements(run):
    log = observed(
        "batch_id ciudad temperatura time",
        (2, "Cali", 1, MONDAY_1PM),
        (1, "Cali", None, at("01 13:59:59")),
        (2, "Cali", 1, MONDAY_1PM),
        (1, "Cali", 2, at("01 14:00:00")),
        (1, None, 3, None),
    )
    actual = run("hourly_measurements", monitor_log=log)
    assert [
        (*row[:4], [reading["temperatura"] for reading in row[4]]) for row in actual
    ] == [
        (None, None, None, 1, [3]),
        ("Cali", MONDAY, 13, 3, [None, 1, 1]),
        ("Cali", MONDAY, 14, 1, [2]),
    ]


def test_scatter_grid(run):
    history = observed(
        "ciudad temperatura humedad",
        ("Cali", -0.3, 4.99),
        ("Cali", -1, 0),
        ("cali", -0.01, 0),
        ("Cali", 0, 5),
        ("Cali", 0, math.nan),
        ("Cali", 0, None),
    )
    assert run("scatter_grid", weather_history=history) == [(-1, 0, 3, 2), (0, 5, 1, 1)]


def test_city_records(run):
    history = observed(
        "batch_id temperatura humedad presion viento_velocidad time",
        (2, 30, 50, math.nan, 1, MONDAY_1PM),
        (1, 30, math.nan, None, 1, None),
        (1, -4, 90, None, 0.5, MONDAY_1PM),
    )
    assert run("city_records", weather_history=history) == [
        ("Bogota", "coldest", 3, -4, MONDAY_1PM),
        ("Bogota", "hottest", 2, 30, None),
        ("Bogota", "least_humid", 1, 50, MONDAY_1PM),
        ("Bogota", "most_humid", 3, 90, MONDAY_1PM),
        ("Bogota", "windiest", 2, 1, None),
    ]


def test_humidity_temperature_fit(run):
    points_by_city = {
        "Sloped": [(0, 1), (1, 3), (2, 2), (9, None)],
        "Level": [(1, 50), (2, 50)],
        "Upright": [(0.1, 10), (0.1, 20), (7, math.nan)],
        "Dry": [(1, None)],
    }
    rows = [
        (city, *point) for city, points in points_by_city.items() for point in points
    ]
    history = observed("ciudad temperatura humedad", *rows)
    actual = run("humidity_temperature_fit", weather_history=history)
    expected = [
        ("Level", 2, 0.0, 50.0, None),
        ("Sloped", 3, 0.5, 1.5, 0.25),
        ("Upright", 2, None, None, None),
    ]
    assert_same_rows(actual, expected)
