"""Jobs that aggregate stored observations by city, temperature category, weekday and date."""

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import Run, open_store, read_input
from veleta.operators import standings, summaries
from veleta.sources.tables import DAILY_SUMMARY_TABLE


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rounded temperature and humidity statistics per city in the stored snapshot."""
    return summaries.city_summary(read_input(spark, data_dir, "weather_snapshot"))


def wind_pressure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's rounded all-time mean wind speed and pressure."""
    return summaries.wind_pressure_summary(
        read_input(spark, data_dir, "weather_history")
    )


def city_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities in the history by row count."""
    return summaries.city_counts(read_input(spark, data_dir, "weather_history"))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the temperature categories in the history by row count."""
    return summaries.category_counts(read_input(spark, data_dir, "weather_history"))


def weekday_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows by weekday and temperature category."""
    return summaries.weekday_category_counts(
        read_input(spark, data_dir, "weather_history")
    )


def daily_city_summary(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write one row per city and local date from deduplicated history and monitor readings."""
    history = read_input(spark, data_dir, "weather_history")
    monitor_log = read_input(spark, data_dir, "monitor_log")
    store = open_store(spark, data_dir, run)
    store.replace(
        DAILY_SUMMARY_TABLE, summaries.daily_city_summary(history, monitor_log)
    )
    return store.read(DAILY_SUMMARY_TABLE)


def snapshot_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each current temperature against its city's history and flag new highs and lows."""
    snapshot = read_input(spark, data_dir, "weather_snapshot")
    history = read_input(spark, data_dir, "weather_history")
    return standings.snapshot_against_history(snapshot, history)
