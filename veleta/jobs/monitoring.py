"""Batch jobs on the monitor's sessions, polls and logged readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.jobs.context import Run, open_store, read_input
from veleta.operators import hourly, polling
from veleta.sources import payloads
from veleta.streaming.monitor import POLL_KEY, validate_polls, record_rejected_sessions


def monitor_poll_schedule(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return every scheduled poll with its time, and record invalid sessions as rejects."""
    sessions = read_input(spark, data_dir, "monitor_sessions")
    record_rejected_sessions(open_store(spark, data_dir, run), sessions)
    return polling.poll_schedule(sessions, read_input(spark, data_dir, "cities"))


def monitor_session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each session's polls with its schedule: successful, failed, missed, unscheduled."""
    sessions = read_input(spark, data_dir, "monitor_sessions")
    return polling.session_coverage(
        sessions, read_input(spark, data_dir, "monitor_polls")
    )


def parse_monitor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse one reading from every successful poll, including unscheduled polls."""
    readings = payloads.parse_monitor_readings(
        read_input(spark, data_dir, "monitor_polls")
    )
    return readings.dropDuplicates(list(POLL_KEY))


def failed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polls that produced no logged reading, with the failure reason."""
    polls = read_input(spark, data_dir, "monitor_polls")
    validated_df = validate_polls(
        polls, read_input(spark, data_dir, "monitor_sessions")
    )
    failed_df = validated_df.filter(F.isnotnull("reason"))
    return failed_df.select(*POLL_KEY, "polled_at", "http_status", "reason").distinct()


def monitor_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each city's rate of new readings and their age, to help tune the poll interval."""
    return polling.monitor_staleness(read_input(spark, data_dir, "monitor_log"))


def hourly_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the monitor log into one document per city, UTC date and hour, with nested readings."""
    return hourly.hourly_measurements(read_input(spark, data_dir, "monitor_log"))


def hourly_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings for each hour of the hourly profile, numbered in insertion order."""
    return hourly.hourly_details(read_input(spark, data_dir, "monitor_log"))


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean temperature per UTC hour of day, with its chart label."""
    profile = hourly.hourly_profile(read_input(spark, data_dir, "monitor_log"))
    return hourly.hourly_temperature_series(profile)


def city_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate temperature, humidity and wind by monitored city and local hour of day."""
    return hourly.city_hourly_profile(read_input(spark, data_dir, "monitor_log"))
