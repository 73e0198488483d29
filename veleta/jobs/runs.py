"""Jobs that run the pipeline end to end against a store."""

from pyspark.sql import DataFrame, SparkSession

from veleta.functions.times import utc_now
from veleta.jobs.context import Run, open_store, read_input
from veleta.operators.extremes import compare_extremes
from veleta.plans import inventory, reports, runs
from veleta.plans.ingestion import ingest
from veleta.sources.datasets import (
    read_requests,
    load_recorded_service,
    read_table_stream,
)
from veleta.sources.http_service import HttpService
from veleta.sources.service import build_requests
from veleta.sources.store import Store
from veleta.sources.tables import HISTORY_TABLE, MONITOR_LOG_TABLE, SNAPSHOT_TABLE
from veleta.streaming.monitor import LiveMonitor, start_monitor_stream


def full_weather_run(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Run every stage from fetch to hourly report, and summarise the final store per city.

    Replays recorded responses and polls instead of calling the service.
    """
    run = run or Run()
    store = open_store(
        spark, data_dir, run, SNAPSHOT_TABLE, HISTORY_TABLE, MONITOR_LOG_TABLE
    )
    sessions = read_input(spark, data_dir, "monitor_sessions")
    polls = read_table_stream(spark, data_dir, "monitor_polls")
    runs.run_weather(
        store,
        load_recorded_service(spark, data_dir),
        read_requests(spark, data_dir),
        run.label,
        run.stamp,
        monitor=lambda: start_monitor_stream(store, polls, sessions).awaitTermination(),
    )
    return inventory.rows_per_city(store)


def live_weather_run(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    live: HttpService | None = None,
) -> DataFrame:
    """Run every stage against the live service in real time, polling until all sessions end.

    ``live`` defaults to the endpoint configured in the Spark session.
    """
    run = run or Run()
    live = live or HttpService.from_settings(spark)
    store = open_store(spark, data_dir, run)
    now = run.now or utc_now()
    cities = read_input(spark, data_dir, "cities")
    monitor = LiveMonitor(
        store, live, read_input(spark, data_dir, "monitor_sessions"), cities
    )
    runs.run_weather(
        store, live, build_requests(cities, now), run.label, now, monitor.run
    )
    return inventory.rows_per_city(store)


def collect_and_analyse_store(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Ingest a run, analyse the store and compare the extreme values before and after the run.

    Replays recorded responses instead of calling the service. The analysis is written as the
    ``store`` report.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run, SNAPSHOT_TABLE, HISTORY_TABLE)
    requests = read_requests(spark, data_dir)
    service = load_recorded_service(spark, data_dir)
    raw_df = ingest(store, requests, service, run.label)
    runs.store_run(store, raw_df, run.label, run.stamp)
    reports.write_store_report(Store(spark, store.root))
    return compare_extremes(
        store.read_before(HISTORY_TABLE, run.label),
        store.read(HISTORY_TABLE, run.label),
    )


def replay_scheduled_runs(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Replay a backlog of runs, one per raw batch, and return each run's table changes."""
    run = run or Run()
    store = open_store(spark, data_dir, run, SNAPSHOT_TABLE, HISTORY_TABLE)
    raw_df = read_input(spark, data_dir, "raw_observations")
    return runs.replay_runs(store, raw_df, run.label, run.stamp)
