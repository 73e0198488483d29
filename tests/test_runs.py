"""End-to-end pipeline tests using the library API and the CLI."""

import json
from datetime import datetime

import pytest

from tests import odd_tables
from tests.fake_service import FAKE_API_KEY, make_counting_service, make_fake_service
from tests.samples import MONDAY_1PM, collect_obs_ids, raw_observations, rows_of, table
from veleta import cli, schemas
from veleta.conventions import Conventions
from veleta.functions.times import utc_now
from veleta.jobs import get_all_jobs, sql
from veleta.operators.charts import bar_chart
from veleta.operators.cleaning import clean_observations
from veleta.plans import inventory, runs, storage
from veleta.plans.reports import read_report
from veleta.session import clone_session
from veleta.sources.http_service import API_KEY_CONF, SERVICE_URL_CONF, HttpService
from veleta.sources.records import load_observations
from veleta.sources.service import make_batch_id, build_requests
from veleta.sources.tables import (
    CLEANED_OBSERVATIONS_TABLE,
    HISTORY_TABLE,
    MONITOR_LOG_TABLE,
    SNAPSHOT_TABLE,
)

# Expected row count per report table after one run that fetched identical weather for two cities.
REPORT_ROW_COUNTS = {
    "profile": dict(statistics=11, preview=2, columns=11),
    "cleaning": dict(null_counts=11, audit=1),
    "climate": dict(
        humidity=1, city_counts=2, category_counts=1, extremes=3, preview=2
    ),
    "charts": dict(
        bars=2, box_stats=1, box_outliers=0, histogram=5, density=0, scatter=2
    ),
    "snapshot": dict(hottest=2, city=1, humid=2, annotated=1, counts=1),
    "wind": dict(bars=4, city_summary=2, extremes=2, history_sample=2),
    "daytime": dict(
        bars=4, city_stats=2, correlation=4, extremes=4, hours=2, preview=2, scatter=2
    ),
    "hourly": dict(readings=1, profile=1, series=1, time_range=1),
}


@pytest.fixture
def calls(spark, monkeypatch):
    """Patch the CLI to use a fake service and return its call counter."""
    service, call_count = make_counting_service(spark)
    monkeypatch.setattr(HttpService, "from_settings", lambda _: service)
    return call_count


def test_collect_writes_all_tables_and_reports(spark, store, calls, capsys):
    monitor_args = ["--monitor", "Cali", "--minutes", "1", "--interval", "60"]
    cli.main(
        ["collect", "Bogota", "Medellin", "404", *monitor_args, "--store", store.root]
    )
    assert "Medellin" in capsys.readouterr().out and calls.value == 4
    assert rows_of(
        inventory.rows_per_city(store), "table_name", "ciudad", "n_noted"
    ) == [
        ("history", "Bogota", 0),
        ("history", "Medellin", 0),
        ("monitor_log", "Cali", 0),
        ("snapshot", "Bogota", 1),
        ("snapshot", "Medellin", 0),
    ]
    assert rows_of(read_report(store, "snapshot", "counts")) == [(0, 2, 1)]
    for report, row_counts in REPORT_ROW_COUNTS.items():
        assert {
            name: read_report(store, report, name).count() for name in row_counts
        } == row_counts

    cli.main(["report", "wind", "extremes", "--store", store.root])
    assert "highest_pressure" in capsys.readouterr().out
    with pytest.raises(LookupError, match="no table"):
        read_report(store, "wind", "rain")

    cli.main(
        [
            "run",
            "city_records",
            "--store",
            store.root,
            "--output",
            f"{store.root}-records",
        ]
    )
    records_df = spark.read.parquet(f"{store.root}-records").filter(
        "extreme = 'most_humid'"
    )
    assert rows_of(records_df, "ciudad", "measure_value") == [
        ("Bogota", 77),
        ("Medellin", 77),
    ]
    with pytest.raises(SystemExit, match="either"):
        cli.main(["run", "city_records", "--store", store.root, "--data", store.root])


def test_failed_snapshot_write_skips_history_and_monitor_log(spark, store, monkeypatch):
    def raise_os_error(*_):
        raise OSError("made-up failure")

    monkeypatch.setattr(runs, "run_together", lambda *_: None)
    monkeypatch.setattr(storage, "replace_snapshot", raise_os_error)
    requests_df = build_requests(
        table(spark, schemas.CITIES_SCHEMA, [(1, "Bogota")]), MONDAY_1PM
    )
    with pytest.raises(OSError, match="made-up"):
        runs.run_weather(
            store, make_fake_service(), requests_df, "monday", monitor=pytest.fail
        )
    assert store.is_written(CLEANED_OBSERVATIONS_TABLE) and not any(
        map(store.is_written, [HISTORY_TABLE, MONITOR_LOG_TABLE])
    )


def test_repeated_snapshot_refresh_returns_same_counts(store, week):
    storage.replace_snapshot(store, week.filter("obs_id > 5"))
    counts = [runs.store_snapshot(store, week, "monday") for _ in range(2)]
    assert counts == [{"deleted": 4, "inserted": 9, "modified": 1}] * 2


def test_live_fetch_derives_batch_id_from_current_time(spark, tmp_path):
    data_dir = odd_tables.write_tables(tmp_path, cities=[(1, "Cali")])
    started_at = utc_now()
    fetched_df = get_all_jobs()["fetch_live_weather"](
        spark, data_dir, live=make_fake_service()
    )
    assert (
        make_batch_id(started_at)
        <= fetched_df.first().batch_id
        <= make_batch_id(utc_now())
    )


def test_live_run_fetches_stores_and_polls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(runs, "run_together", lambda *_: None)
    sessions = [(1, 1, MONDAY_1PM, 1, 60)]
    data_dir = odd_tables.write_tables(
        tmp_path, cities=[(1, "Cali")], monitor_sessions=sessions
    )
    inventory_df = get_all_jobs()["live_weather_run"](
        spark, data_dir, live=make_fake_service()
    )
    expected = [(name, "Cali", 1) for name in ("history", "monitor_log", "snapshot")]
    assert rows_of(inventory_df, "table_name", "ciudad", "n_rows") == expected


def test_load_cleans_records_and_appends_to_history(spark, store, tmp_path):
    base_record = {"ciudad": "Cali", "temperatura": "26", "descripcion_clima": "sol"}
    records = [
        base_record | {"obs_id": 1},
        base_record | {"obs_id": 2},
        {"obs_id": 3, "ciudad": "Lima"},
    ]
    assert collect_obs_ids(clean_observations(load_observations(spark, records))) == [1]
    (tmp_path / "dump.json").write_text("\n".join(map(json.dumps, records)))
    options = [
        "--format",
        "json",
        "--to-history",
        "--label",
        "dump",
        "--store",
        store.root,
    ]
    for _ in range(2):
        cli.main(["load", str(tmp_path / "dump.json"), *options])
    assert rows_of(store.read(HISTORY_TABLE), "obs_id", schemas.CATEGORY) == [
        (1, "Cálido")
    ]


def test_imperial_units_apply_to_service_categories_and_labels(spark):
    service_spark = clone_session(
        spark, {SERVICE_URL_CONF: "https://weather.invalid", API_KEY_CONF: FAKE_API_KEY}
    )
    imperial_spark = Conventions("imperial", "en").session(service_spark)
    assert Conventions.of(spark) == Conventions()
    service = HttpService.from_settings(imperial_spark)
    assert (service.units, service.lang) == ("imperial", "en")
    cleaned_df = clean_observations(
        raw_observations(imperial_spark, [{"temperatura": "64.4"}])
    )
    assert rows_of(cleaned_df, schemas.WEEKDAY, schemas.CATEGORY) == [
        ("Monday", "Templado")
    ]
    bars_df = bar_chart(cleaned_df, [schemas.TEMPERATURE, schemas.WIND])
    assert rows_of(bars_df, "label") == [("2.5 mph",), ("64.4°F",)]


def test_monitor_appends_new_sessions_and_skips_finished_ones(store, calls):
    for start in ("2024-01-01T13:00:00", "2024-01-01T13:00:00", "2024-01-01T14:00:00"):
        schedule_args = [
            "--minutes",
            "1",
            "--interval",
            "20",
            "--start",
            start,
            "--catch-up",
        ]
        cli.main(["monitor", "Bogota", *schedule_args, "--store", store.root])
    assert calls.value == store.read(MONITOR_LOG_TABLE).count() == 6
    assert rows_of(read_report(store, "hourly", "series")) == [(13, 14.5, "14.5°C")]


def test_cli_lists_and_runs_jobs(spark, sample_dir, tmp_path, capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_all_jobs()
    )
    for job, expected_count in (("top_temperatures", 5), ("store_inventory", 3)):
        cli.main(["run", job, "--data", sample_dir, "--output", str(tmp_path / job)])
        assert spark.read.parquet(str(tmp_path / job)).count() == expected_count


def test_run_interrupted_between_writes_resumes_idempotently(spark, store, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    raw_df = raw_observations(spark, [{"ciudad": "Cali"}, {"ciudad": "Lima"}])
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(storage, "append_history", raise_interrupt)
        runs.store_run(store, raw_df, "monday")
    assert (store.read(SNAPSHOT_TABLE).count(), store.read(HISTORY_TABLE).count()) == (
        2,
        0,
    )
    for _ in range(2):
        runs.store_run(store, raw_df, "monday")
        assert rows_of(inventory.rows_per_batch(store), "n_rows", "n_ids") == [
            (2, 2),
            (2, 2),
        ]


def test_replay_is_idempotent_and_snapshots_last_non_empty_batch(spark, store, week):
    rows = [(5, "Cali"), (5, "Lima"), (6, "Cali"), (6, "Cali"), (7, None)]
    raw_df = raw_observations(
        spark, [{"batch_id": batch_id, "ciudad": city} for batch_id, city in rows]
    )
    storage.replace_snapshot(store, week)
    for _ in range(2):
        batch_stats_df = runs.replay_runs(
            store, raw_df, "backlog", datetime(2024, 4, 1)
        )
        assert rows_of(batch_stats_df) == [
            (5, 2, 2, 9, 2, 2),
            (6, 2, 1, 2, 1, 3),
            (7, 1, 0, 0, 1, 3),
        ]
    assert rows_of(store.read(SNAPSHOT_TABLE), "batch_id", "ciudad") == [(6, "Cali")]
    assert rows_of(store.read(HISTORY_TABLE), "batch_id", "ciudad") == rows[:3]


def test_inventory_treats_missing_table_as_empty_but_raises_on_missing_directory(
    spark, tmp_path
):
    inventory_job = get_all_jobs()["store_inventory"]
    assert rows_of(inventory_job(spark, str(tmp_path)), "n_rows") == [(0,)] * 3
    with pytest.raises(FileNotFoundError):
        inventory_job(spark, str(tmp_path / "misspelt"))
