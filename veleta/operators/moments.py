"""Mergeable per-city aggregates for updating a summary incrementally without rescanning old rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veleta.schemas import (
    BIGINT,
    CITY,
    DOUBLE,
    HUMIDITY,
    TEMPERATURE,
    TEXT,
    build_schema,
)

MOMENTS_SCHEMA = build_schema(
    ciudad=TEXT,
    n_rows=BIGINT,
    temperature_sum=DOUBLE,
    temperature_min=DOUBLE,
    temperature_max=DOUBLE,
    humidity_count=BIGINT,
    humidity_sum=DOUBLE,
    humidity_squares=DOUBLE,
    humidity_min=DOUBLE,
    humidity_max=DOUBLE,
)


def city_moments(cleaned: DataFrame) -> DataFrame:
    """Aggregate cleaned observations into per-city moments.

    ``humidity_squares`` is the sum of squared deviations from the city's mean.
    """
    return cleaned.groupBy(CITY).agg(
        F.count("*").alias("n_rows"),
        F.sum(TEMPERATURE).alias("temperature_sum"),
        F.min(TEMPERATURE).alias("temperature_min"),
        F.max(TEMPERATURE).alias("temperature_max"),
        F.count(HUMIDITY).alias("humidity_count"),
        F.sum(HUMIDITY).alias("humidity_sum"),
        (F.var_pop(HUMIDITY) * F.count(HUMIDITY)).alias("humidity_squares"),
        F.min(HUMIDITY).alias("humidity_min"),
        F.max(HUMIDITY).alias("humidity_max"),
    )


def merge_moments(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two sets of moments using the parallel variance algorithm of Chan, Golub and LeVeque."""
    city_window = Window.partitionBy(CITY)
    combined_mean = F.sum("humidity_sum").over(city_window) / F.sum(
        "humidity_count"
    ).over(city_window)
    delta = F.col("humidity_sum") / F.col("humidity_count") - combined_mean
    recentred_squares = (
        F.col("humidity_squares") + F.col("humidity_count") * delta * delta
    )
    agg_by_suffix = {"min": F.min, "max": F.max}
    aggregates = [
        agg_by_suffix.get(name[-3:], F.sum)(name).alias(name)
        for name in MOMENTS_SCHEMA.names[1:]
    ]
    combined = left.unionByName(right).withColumn("humidity_squares", recentred_squares)
    return combined.groupBy(CITY).agg(*aggregates)


def summarise_moments(moments: DataFrame) -> DataFrame:
    """Derive the unrounded city summary from the moments."""
    n = F.col("humidity_count")
    stddev = F.when(
        F.col("humidity_min") < F.col("humidity_max"),
        F.sqrt(F.col("humidity_squares") / (n - 1)),
    ).when(n > 1, 0.0)
    return moments.select(
        CITY,
        "n_rows",
        (F.col("temperature_sum") / F.col("n_rows")).alias("temperatura_media"),
        F.col("temperature_min").alias("temperatura_minima"),
        F.col("temperature_max").alias("temperatura_maxima"),
        (F.col("humidity_sum") / n).alias("humedad_media"),
        stddev.alias("humedad_std"),
    )
