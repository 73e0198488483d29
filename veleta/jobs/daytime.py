"""Jobs that analyze the history table by local time of day.

Daytime is 08:00 to 18:59 at UTC-5. If there are no daytime rows, the full history is used instead.
"""

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import read_input
from veleta.operators import daytime, extremes
from veleta.operators.correlation import correlation_matrix


def daytime_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daytime history rows with their local time, UTC hour and local hour."""
    return _read_refined_history(spark, data_dir).drop("batch_id", "used_fallback")


def daytime_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hottest, coldest, most humid and least humid daytime observations."""
    return extremes.daytime_extremes(_read_refined_history(spark, data_dir))


def daytime_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daytime correlation between temperature and humidity across all cities."""
    return correlation_matrix(_read_refined_history(spark, data_dir))


def hour_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count history rows per UTC hour and local hour to show what the daytime filter excludes."""
    return daytime.hour_distribution(read_input(spark, data_dir, "weather_history"))


def day_night_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's mean temperature and humidity between day and night."""
    return daytime.day_night_contrast(read_input(spark, data_dir, "weather_history"))


def _read_refined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return daytime.select_daytime_history(
        read_input(spark, data_dir, "weather_history")
    )
