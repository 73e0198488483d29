"""Tests that streaming results match batch results regardless of arrival order, restarts and replays."""

import random
from dataclasses import replace
from datetime import timedelta
from functools import partial
from operator import add
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tests.fake_service import make_counting_service
from tests.samples import (
    MONDAY_1PM,
    make_arrow_table,
    collect_obs_ids,
    make_payload,
    rows_of,
    table,
)
from veleta import schemas
from veleta.functions.times import utc_now
from veleta.jobs import sql
from veleta.operators import polling
from veleta.operators.hourly import hourly_details
from veleta.plans import storage
from veleta.sources import tables
from veleta.sources.datasets import (
    INPUT_SCHEMAS,
    read_table,
    read_table_stream,
    get_table_path,
)
from veleta.sources.store import Store
from veleta.streaming import live_tables, monitor
from veleta.streaming.runner import SMALL_STATE_SETTINGS, start_stream

STREAM_SOURCES = {
    "monitor_cities_stream": "monitor_polls",
    "clean_observations_stream": "raw_observations",
    "hourly_profile_stream": "monitor_log",
    "city_summary_stream": "monitor_log",
    "latest_reading_stream": "monitor_log",
    "humidity_alerts_stream": "monitor_log",
    "city_hour_series_stream": "monitor_log",
    "running_extremes_stream": "monitor_log",
}


def add_input_file(data_dir: Path, table_name: str, rows: list) -> None:
    """Atomically add a Parquet file to an input table by writing a hidden file and renaming it."""
    table_dir = Path(get_table_path(data_dir, table_name))
    table_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(INPUT_SCHEMAS[table_name], rows), table_dir / ".incoming"
    )
    (table_dir / ".incoming").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


@pytest.fixture(autouse=True)
def few_partitions(with_settings):
    with_settings({"spark.sql.shuffle.partitions": "2"})


def test_stream_updates_output_as_files_arrive(spark, store, tmp_path):
    reading = {"obs_id": 1, "batch_id": 1, schemas.EVENT_TIME: MONDAY_1PM}
    add_input_file(tmp_path, "monitor_log", [])
    readings_df = read_table_stream(spark, tmp_path, "monitor_log")
    query = live_tables.hourly_profile_stream(store, readings_df, every_s=0.1)
    try:
        for temperature, expected in ((10.0, (10.0, 1)), (20.0, (15.0, 2))):
            add_input_file(
                tmp_path, "monitor_log", [{**reading, "temperatura": temperature}]
            )
            query.processAllAvailable()
            profile_df = store.read(live_tables.HOURLY_PROFILE_TABLE)
            assert rows_of(profile_df, "temperatura_promedio", "conteo") == [expected]
    finally:
        query.stop()


def test_failed_polls_are_recorded_without_blocking_valid_polls(
    spark, store, as_if_large
):
    sessions_df = table(
        spark,
        schemas.SESSIONS_SCHEMA,
        [(1, 1, MONDAY_1PM, 1, 12), (2, 1, MONDAY_1PM, 1, 0)],
    )
    responses = [
        (200, make_payload()),
        (500, ""),
        (None, None),
        (200, "{"),
        *[(200, make_payload())] * 2,
    ]
    polls_df = table(
        spark,
        schemas.POLLS_SCHEMA,
        [(1, tick, MONDAY_1PM, *resp) for tick, resp in enumerate(responses)] * 2,
    )
    assert [
        monitor.append_monitor_log(store, polls_df, sessions_df) for _ in range(2)
    ] == [2, 0]
    assert [monitor.record_rejected_sessions(store, sessions_df) for _ in range(2)] == [
        1,
        0,
    ]
    assert rows_of(store.read(tables.FAILED_POLLS_TABLE), "tick", "reason") == [
        (1, "http_error"),
        (2, "no_answer"),
        (3, "invalid_json"),
        (5, "not_due"),
    ]


def test_appended_readings_get_ids_above_existing_log_ids(spark, store, sample_dir):
    store.adopt(tables.MONITOR_LOG_TABLE, get_table_path(sample_dir, "monitor_log"))
    polls_df, sessions_df = (
        read_table(spark, sample_dir, f"monitor_{suffix}")
        for suffix in ("polls", "sessions")
    )
    monitor.append_monitor_log(store, polls_df.filter("tick < 3"), sessions_df)
    rows_before = rows_of(
        store.read(tables.MONITOR_LOG_TABLE), "obs_id", *monitor.POLL_KEY
    )
    assert monitor.append_monitor_log(Store(spark, store.root), polls_df, sessions_df)
    rows_after = rows_of(
        store.read(tables.MONITOR_LOG_TABLE), "obs_id", *monitor.POLL_KEY
    )
    assert set(rows_before) < set(rows_after) and len(
        {row[0] for row in rows_after}
    ) == len(rows_after)
    assert collect_obs_ids(hourly_details(store.read(tables.MONITOR_LOG_TABLE))) == [
        row[0] for row in rows_after
    ]


def test_micro_batches_do_not_read_or_rewrite_unaffected_partitions(
    spark, store, tmp_path
):
    def process_reading(temperature, event_time):
        reading = {
            "ciudad": "Cali",
            "temperatura": temperature,
            schemas.EVENT_TIME: event_time,
        }
        add_input_file(tmp_path, "monitor_log", [reading])
        query.processAllAvailable()

    tuesday = MONDAY_1PM + timedelta(days=1)
    n_batches = storage.MAX_WRITES_PER_DATE + 2
    add_input_file(tmp_path, "monitor_log", [])
    readings_df = read_table_stream(spark, tmp_path, "monitor_log")
    query = live_tables.city_hour_series_stream(store, readings_df, every_s=0.05)
    try:
        process_reading(30.0, MONDAY_1PM)
        # Rename Monday's partition directories so that any attempt to read them fails the stream.
        monday_dirs = sorted(Path(store.root).rglob("event_date=2024-01-01"))
        hidden_dirs = [path.rename(path.with_name("_hidden")) for path in monday_dirs]
        for batch_index in range(n_batches):
            process_reading(float(batch_index), tuesday)
    finally:
        query.stop()
    for hidden_dir, original_dir in zip(hidden_dirs, monday_dirs, strict=True):
        hidden_dir.rename(original_dir)
    assert (
        len(monday_dirs) == 2
        and sorted(Path(store.root).rglob("event_date=2024-01-01")) == monday_dirs
    )
    series = rows_of(
        store.read(live_tables.CITY_HOUR_SERIES_TABLE), "hour_start", "n_readings"
    )
    assert series == [(MONDAY_1PM, 1), (tuesday, n_batches)]
    distinct_table = live_tables.DISTINCT_TEMPERATURES_TABLE
    assert store.writes_per_date(distinct_table) == {"2024-01-01": 1, "2024-01-02": 2}
    assert len(store.obsolete_folders(distinct_table)) == storage.MAX_WRITES_PER_DATE


def test_stream_settings_do_not_leak_into_shared_session(
    spark, store, tmp_path, monkeypatch
):
    def record_shuffle_partitions(batch_df):
        recorded_values.append(
            batch_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )

    add_input_file(tmp_path, "monitor_log", [{"obs_id": 1}])
    recorded_values = []
    readings_df = read_table_stream(spark, tmp_path, "monitor_log")
    with monkeypatch.context() as patch:
        patch.setattr(type(spark.conf), "set", pytest.fail)
        start_stream(
            store,
            "own",
            readings_df,
            record_shuffle_partitions,
            settings=SMALL_STATE_SETTINGS,
        ).awaitTermination()
    assert (
        recorded_values == ["4"]
        and spark.conf.get("spark.sql.shuffle.partitions") == "2"
    )


def test_poll_schedule_has_one_tick_per_full_interval(spark):
    settings = [(30, 120), (1, 20), (1, 25), (1, 120), (None, None), (-1, -1), (400, 1)]
    rows = [(i, 1, MONDAY_1PM, *setting) for i, setting in enumerate(settings)]
    sessions_df = table(spark, schemas.SESSIONS_SCHEMA, rows)
    schedule_df = polling.poll_schedule(
        sessions_df, table(spark, schemas.CITIES_SCHEMA, [])
    )
    expected = [
        (i, tick)
        for i, n_polls in enumerate([15, 3, 2, 0, 15, 0, 24_000])
        for tick in range(n_polls)
    ]
    assert rows_of(schedule_df, "session_id", "tick") == expected
    with pytest.raises(ValueError, match="positive"):
        polling.create_sessions(sessions_df, interval_s=0)


def test_live_monitor_polls_each_tick_once_across_restarts(spark, store):
    service, call_count = make_counting_service(spark)
    cities_df = table(spark, schemas.CITIES_SCHEMA, [(1, "Bogota"), (2, "500")])
    sessions_df = polling.create_sessions(
        cities_df, minutes=1, interval_s=20, start=MONDAY_1PM
    )
    for elapsed_s, expected_calls, expected_finished in (
        (-1, 0, False),
        (0, 2, False),
        (19, 2, False),
        (45, 6, True),
    ):
        live_monitor = monitor.LiveMonitor(
            store, service, sessions_df, cities_df, catch_up=True
        )
        live_monitor.poll_due(MONDAY_1PM + timedelta(seconds=elapsed_s))
        assert (call_count.value, live_monitor.finished) == (
            expected_calls,
            expected_finished,
        )
    log_rows = rows_of(store.read(tables.MONITOR_LOG_TABLE), "ciudad", "tick", "obs_id")
    assert log_rows == [("Bogota", tick, tick + 1) for tick in range(3)]
    assert rows_of(store.read(tables.FAILED_POLLS_TABLE), "http_status") == [(500,)] * 3


def test_resumed_monitor_preserves_interval_and_timestamps_each_response(spark, store):
    def time_after(seconds):
        return MONDAY_1PM + timedelta(seconds=seconds)

    service, call_count = make_counting_service(spark)
    cities_df = table(spark, schemas.CITIES_SCHEMA, [(1, "Bogota")])
    sessions_df = polling.create_sessions(
        cities_df, minutes=1, interval_s=20, start=MONDAY_1PM
    )
    for elapsed_s, expected_calls in ((0, 1), (500, 2), (519, 2), (520, 3), (900, 3)):
        fixed_clock_service = replace(
            service, clock=partial(add, time_after(elapsed_s), timedelta(seconds=1))
        )
        live_monitor = monitor.LiveMonitor(
            store, fixed_clock_service, sessions_df, cities_df
        )
        live_monitor.poll_due(time_after(elapsed_s))
        assert (call_count.value, live_monitor.finished) == (
            expected_calls,
            expected_calls == 3,
        )
    log_rows = rows_of(store.read(tables.MONITOR_LOG_TABLE), "tick", schemas.FETCHED_AT)
    assert log_rows == [(0, time_after(1)), (1, time_after(501)), (2, time_after(521))]


def test_live_monitor_waits_for_each_tick_and_stops_at_deadline(spark, store):
    service, call_count = make_counting_service(spark)
    cities_df = table(spark, schemas.CITIES_SCHEMA, [(1, "Bogota")])
    start = utc_now() + timedelta(seconds=3)
    sessions_df = polling.create_sessions(
        cities_df, minutes=600, interval_s=3600, start=start
    )
    live_monitor = monitor.LiveMonitor(store, service, sessions_df, cities_df)
    live_monitor.run(every_s=0.5, stop_at=start)
    assert (call_count.value, live_monitor.finished) == (1, False)
    assert store.read(tables.MONITOR_LOG_TABLE).first()[schemas.FETCHED_AT] >= start
