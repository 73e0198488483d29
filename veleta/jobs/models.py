"""Jobs that fit models to the history: outlier trimming, climate clustering and regression."""

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import read_input
from veleta.operators import clustering, regression, trimming
from veleta.schemas import CITY, HUMIDITY


def trim_temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each city's temperatures after iteratively removing outliers with the IQR rule."""
    return trimming.trim_temperature_outliers(
        read_input(spark, data_dir, "weather_history")
    )


def city_climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign cities to five clusters by mean temperature, humidity, pressure and wind."""
    return clustering.climate_clusters(read_input(spark, data_dir, "weather_history"))


def humidity_temperature_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of humidity on temperature per city, with goodness of fit."""
    return regression.fit_city_regressions(
        read_input(spark, data_dir, "weather_history")
    )


def fill_monitor_feels_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each monitor reading's feels-like temperature, which the monitor does not store."""
    readings = read_input(spark, data_dir, "monitor_log")
    imputed_df = regression.fill_feels_like(
        readings, read_input(spark, data_dir, "weather_history")
    )
    return imputed_df.select("obs_id", CITY, "sensacion_termica_estimada")


def estimate_missing_humidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate humidity for each snapshot row and use the estimate to impute missing values."""
    snapshot = read_input(spark, data_dir, "weather_snapshot")
    imputed_df = regression.estimate_humidity(
        snapshot, read_input(spark, data_dir, "weather_history")
    )
    return imputed_df.select(
        "obs_id", CITY, HUMIDITY, "humedad_estimada", "humedad_completa"
    )
