"""Jobs that profile the tables with exact statistics or approximate sketches."""

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import read_input
from veleta.operators import profiling, quantiles, sketches
from veleta.operators.correlation import correlation_matrix
from veleta.operators.stacking import union_with_label
from veleta.schemas import HUMIDITY, MEASURE_COLUMNS

_OBSERVATION_TABLES = (
    "raw_observations",
    "weather_snapshot",
    "weather_history",
    "monitor_log",
)


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each observation table's columns with their data types and non-null counts."""
    profiles = {
        name: profiling.schema_profile(read_input(spark, data_dir, name))
        for name in _OBSERVATION_TABLES
    }
    return union_with_label("table_name", profiles)


def describe_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles of humidity in the history."""
    return quantiles.describe_column(
        read_input(spark, data_dir, "weather_history"), HUMIDITY
    )


def city_measure_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, mean, stddev, range and exact quartiles per city and measure."""
    return quantiles.describe_measures(read_input(spark, data_dir, "weather_history"))


def measure_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrounded pairwise correlations of all measures over the full history."""
    return correlation_matrix(
        read_input(spark, data_dir, "weather_history"), MEASURE_COLUMNS, digits=None
    )


def approx_column_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each measure and of the event time in one scan of the history."""
    return sketches.approx_quartiles(read_input(spark, data_dir, "weather_history"))


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct city and observation counts in the history, per run and overall."""
    return sketches.approx_coverage(read_input(spark, data_dir, "weather_history"))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities and weather descriptions that make up at least 1% of the raw feed."""
    return sketches.approx_frequent_values(
        read_input(spark, data_dir, "raw_observations")
    )
