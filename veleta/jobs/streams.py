"""Streaming jobs. Each processes the available input files and returns its output table.

When rerun on the same store, a job processes only new files. To run one continuously, start its
stream from :mod:`veleta.streaming` with ``every_s``.
"""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from veleta.jobs.context import Run, open_store, read_input
from veleta.schemas import FETCHED_AT, READING_COLUMNS
from veleta.sources.datasets import read_table_stream
from veleta.sources.http_service import HttpService
from veleta.sources.store import Store, Table
from veleta.sources.tables import MONITOR_LOG_TABLE
from veleta.streaming import live_tables, monitor

_LOGGED_COLUMNS = (*monitor.POLL_KEY, *READING_COLUMNS, FETCHED_AT)


def monitor_cities_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Log one reading per successful scheduled poll as polls arrive, and record failed polls."""
    store = open_store(spark, data_dir, run)
    polls = read_table_stream(spark, data_dir, "monitor_polls")
    sessions = read_input(spark, data_dir, "monitor_sessions")
    monitor.start_monitor_stream(store, polls, sessions).awaitTermination()
    return store.read(MONITOR_LOG_TABLE).select(*_LOGGED_COLUMNS)


def poll_live_weather_stream(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    live: HttpService | None = None,
    stop_at: datetime | None = None,
    catch_up: bool = False,
) -> DataFrame:
    """Poll the live service on schedule until all sessions end, and return the monitor log.

    ``live`` defaults to the endpoint configured in the Spark session. With ``stop_at``, polling
    pauses at that UTC time and resumes when the job is rerun on the same store. Overdue polls keep
    their normal interval unless ``catch_up`` is set, in which case they run immediately.
    """
    store = open_store(spark, data_dir, run)
    live = live or HttpService.from_settings(spark)
    sessions = read_input(spark, data_dir, "monitor_sessions")
    cities = read_input(spark, data_dir, "cities")
    monitor.LiveMonitor(store, live, sessions, cities, catch_up=catch_up).run(
        stop_at=stop_at
    )
    return store.read(MONITOR_LOG_TABLE).select(*_LOGGED_COLUMNS)


def clean_observations_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean, deduplicate and store raw observations as they arrive."""
    start_query = live_tables.clean_observations_stream
    table = live_tables.DISTINCT_OBSERVATIONS_TABLE
    return _catch_up(
        spark, data_dir, run, start_query, table, source="raw_observations"
    )


def hourly_profile_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Update the means and counts per hour of day as readings arrive."""
    start_query = live_tables.hourly_profile_stream
    table = live_tables.HOURLY_PROFILE_TABLE
    return _catch_up(spark, data_dir, run, start_query, table)


def city_summary_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain running temperature, humidity, wind and pressure statistics per monitored city."""
    start_query = live_tables.city_summary_stream
    table = live_tables.CITY_SUMMARY_TABLE
    return _catch_up(spark, data_dir, run, start_query, table)


def latest_reading_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain each monitored city's latest reading, by event time rather than arrival time."""
    start_query = live_tables.latest_reading_stream
    table = live_tables.LATEST_READINGS_TABLE
    return _catch_up(spark, data_dir, run, start_query, table).drop("batch_id")


def humidity_alerts_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Emit one alert per reading above 75% humidity, deduplicated across polls."""
    start_query = live_tables.humidity_alerts_stream
    table = live_tables.HUMIDITY_ALERTS_TABLE
    return _catch_up(spark, data_dir, run, start_query, table)


def city_hour_series_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain each city's temperature per calendar hour; late readings update their own hour."""
    start_query = live_tables.city_hour_series_stream
    table = live_tables.CITY_HOUR_SERIES_TABLE
    return _catch_up(spark, data_dir, run, start_query, table)


def running_extremes_stream(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Maintain the readings with the six extreme values across all monitored cities."""
    start_query = live_tables.running_extremes_stream
    table = live_tables.RUNNING_EXTREMES_TABLE
    return _catch_up(spark, data_dir, run, start_query, table)


def _catch_up(
    spark: SparkSession,
    data_dir: str,
    run: Run | None,
    start_query: Callable[[Store, DataFrame], StreamingQuery],
    table: Table,
    source: str = "monitor_log",
) -> DataFrame:
    store = open_store(spark, data_dir, run)
    start_query(store, read_table_stream(spark, data_dir, source)).awaitTermination()
    return store.read(table).select(table.schema.names)
