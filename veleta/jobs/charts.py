"""Jobs that compute chart data from the history table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import read_input
from veleta.operators import bootstrap, charts, daytime, distributions
from veleta.operators.stacking import union_with_label
from veleta.schemas import (
    CITY,
    EVENT_ORDER_COLUMNS,
    HUMIDITY,
    PRESSURE,
    TEMPERATURE,
    WIND,
)
from veleta.session import run_together

_OVERALL_BAR_MEASURES = (TEMPERATURE, WIND, PRESSURE)
_DAYTIME_BAR_MEASURES = (TEMPERATURE, HUMIDITY)


def city_bar_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-city means for the bar charts.

    Covers overall temperature, wind and pressure, and daytime temperature and humidity.
    """
    history = read_input(spark, data_dir, "weather_history")
    daytime_history = daytime.select_daytime_history(history)
    overall_means, daytime_means = run_together(
        spark,
        partial(charts.bar_means, history, _OVERALL_BAR_MEASURES),
        partial(
            charts.bar_means,
            daytime_history,
            _DAYTIME_BAR_MEASURES,
            order_by=EVENT_ORDER_COLUMNS,
        ),
    )
    return union_with_label("period", {"all": overall_means, "daytime": daytime_means})


def city_mean_confidence(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Compute each city's mean temperature and 95% bootstrap confidence interval for error bars."""
    history = read_input(spark, data_dir, "weather_history")
    return bootstrap.bootstrap_mean_ci(history, TEMPERATURE, seed=seed)


def city_bar_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for all non-empty bars in the five city charts."""
    history = read_input(spark, data_dir, "weather_history")
    overall_ci, daytime_ci = run_together(
        spark,
        partial(bootstrap.measure_confidence, history, _OVERALL_BAR_MEASURES),
        partial(
            bootstrap.measure_confidence,
            daytime.select_daytime_history(history),
            _DAYTIME_BAR_MEASURES,
        ),
    )
    return union_with_label("period", {"all": overall_ci, "daytime": daytime_ci})


def scatter_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all labeled temperature-humidity points, flagging those in the daytime chart."""
    history = read_input(spark, data_dir, "weather_history")
    flagged = daytime.with_daytime_flags(daytime.with_hours_of_day(history))
    points = flagged.select("obs_id", CITY, TEMPERATURE, HUMIDITY, "in_daytime")
    return charts.scatter_points(points)


def scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin scatter points by 1 degree and 5 humidity points so the plot scales to any data size."""
    return charts.scatter_grid(read_input(spark, data_dir, "weather_history"))


def scatter_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample 20 points per city uniformly, so high-volume cities do not dominate the plot."""
    return charts.scatter_sample(
        read_input(spark, data_dir, "weather_history"), seed=seed
    )


def temperature_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of historical temperatures with five equal-width bins."""
    return distributions.histogram(read_input(spark, data_dir, "weather_history"))


def temperature_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 200-point density curve that overlays the temperature histogram."""
    return distributions.density_curve(read_input(spark, data_dir, "weather_history"))


def temperature_box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers beyond the box plot whiskers of each temperature band."""
    history = read_input(spark, data_dir, "weather_history")
    return distributions.box_outliers(history.select("obs_id", CITY, TEMPERATURE))
