"""Jobs that query stored observations by city, threshold, rank or extreme value."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.jobs.context import read_input
from veleta.operators import extremes, lookups
from veleta.plans.storage import MONITORED_CITY
from veleta.schemas import CITY, HUMIDITY


def city_lookup(
    spark: SparkSession, data_dir: str, city: str = lookups.FEATURED_CITY
) -> DataFrame:
    """Return the snapshot rows whose city name matches ``city`` exactly."""
    return lookups.filter_city(read_input(spark, data_dir, "weather_snapshot"), city)


def find_first(
    spark: SparkSession, data_dir: str, city: str = MONITORED_CITY
) -> DataFrame:
    """Return a city's first snapshot row, which is the row that an annotation would update."""
    return lookups.find_first(
        read_input(spark, data_dir, "weather_snapshot"), F.col(CITY) == city
    )


def humid_observations(
    spark: SparkSession, data_dir: str, above: float = lookups.HUMIDITY_THRESHOLD
) -> DataFrame:
    """Return the snapshot rows whose humidity is strictly above a threshold."""
    snapshot = read_input(spark, data_dir, "weather_snapshot", keep_nan=True)
    return lookups.filter_humid(snapshot, above).select("obs_id", CITY, HUMIDITY)


def top_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five snapshot rows with the highest temperature."""
    return lookups.top_temperatures(read_input(spark, data_dir, "weather_snapshot"))


def daily_top_temperatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest distinct readings per local date in the history."""
    return lookups.daily_top_temperatures(
        read_input(spark, data_dir, "weather_history")
    )


def history_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wind, pressure and insertion time of the first three stored rows, as a spot check."""
    return lookups.history_sample(read_input(spark, data_dir, "weather_history"))


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all history rows by event time, so that late-arriving rows are ordered correctly."""
    return lookups.ordered_history(read_input(spark, data_dir, "weather_history"))


def snapshot_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest, coldest and most humid observations in the snapshot."""
    return extremes.snapshot_extremes(read_input(spark, data_dir, "weather_snapshot"))


def wind_pressure_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum wind speed and pressure in the history."""
    return extremes.wind_pressure_extremes(
        read_input(spark, data_dir, "weather_history")
    )


def city_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's temperature, humidity, wind and pressure extremes, with timestamps."""
    return extremes.city_records(read_input(spark, data_dir, "weather_history"))
