"""Counts and summaries per city, temperature band, weekday and day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.conventions import Conventions
from veleta.functions.aggregates import (
    exact_mean,
    exact_stddev,
    first_row,
    alias_aggregates,
    sample_stddev,
)
from veleta.functions.bands import TEMPERATURE_BANDS, band_order, temperature_category
from veleta.functions.numbers import round_measure
from veleta.functions.times import local_time
from veleta.operators.cleaning import enrich
from veleta.operators.ordering import first_rows, number_rows
from veleta.schemas import (
    CATEGORY,
    CITY,
    EVENT_TIME,
    HUMIDITY,
    PRESSURE,
    STORAGE_ORDER_COLUMNS,
    TEMPERATURE,
    WEEKDAY,
    WIND,
)


def climate_statistics() -> dict[str, Column]:
    """Return temperature mean/min/max and humidity mean/stddev aggregates, to two decimals."""
    return {
        "temperatura_media": round_measure(exact_mean(TEMPERATURE)),
        "temperatura_minima": round_measure(F.min(TEMPERATURE)),
        "temperatura_maxima": round_measure(F.max(TEMPERATURE)),
        "humedad_media": round_measure(exact_mean(HUMIDITY)),
        "humedad_std": round_measure(exact_stddev(HUMIDITY)),
    }


def wind_statistics() -> dict[str, Column]:
    """Return mean wind speed and mean pressure aggregates, to two decimals."""
    return {
        "velocidad_viento_promedio": round_measure(exact_mean(WIND)),
        "presion_promedio": round_measure(exact_mean(PRESSURE)),
    }


def city_summary(df: DataFrame) -> DataFrame:
    """Compute :func:`climate_statistics` per city."""
    return df.groupBy(CITY).agg(*alias_aggregates(climate_statistics()))


def wind_pressure_summary(df: DataFrame) -> DataFrame:
    """Compute :func:`wind_statistics` per city."""
    return df.groupBy(CITY).agg(*alias_aggregates(wind_statistics()))


def _temperature_statistics() -> list[Column]:
    return [
        F.avg(TEMPERATURE).alias("temperatura_media"),
        F.min(TEMPERATURE).alias("temperatura_minima"),
        F.max(TEMPERATURE).alias("temperatura_maxima"),
    ]


def reading_summary(readings: DataFrame) -> DataFrame:
    """Compute unrounded weather statistics per non-null city, for batch or streaming input."""
    return (
        readings.filter(F.isnotnull(CITY))
        .groupBy(CITY)
        .agg(
            F.count("*").alias("n_rows"),
            *_temperature_statistics(),
            F.avg(HUMIDITY).alias("humedad_media"),
            sample_stddev(HUMIDITY).alias("humedad_std"),
            F.avg(WIND).alias("velocidad_viento_promedio"),
            F.avg(PRESSURE).alias("presion_promedio"),
        )
    )


def daily_city_summary(history: DataFrame, monitor_log: DataFrame) -> DataFrame:
    """Compute statistics per city and local date over the deduplicated readings of both tables.

    A reading that was fetched several times, by the batch runs or by the monitor, counts once.
    """
    columns = (CITY, EVENT_TIME, TEMPERATURE, HUMIDITY, PRESSURE, WIND)
    readings = history.select(*columns).union(monitor_log.select(*columns))
    is_valid = F.isnotnull(CITY) & F.isnotnull(EVENT_TIME) & F.isnotnull(TEMPERATURE)
    return (
        readings.filter(is_valid)
        .distinct()
        .groupBy(CITY, local_time(F.col(EVENT_TIME)).cast("date").alias("local_date"))
        .agg(
            F.count("*").alias("n_readings"),
            *_temperature_statistics(),
            F.avg(HUMIDITY).alias("humedad_media"),
            F.avg(WIND).alias("velocidad_viento_promedio"),
            F.avg(PRESSURE).alias("presion_promedio"),
        )
    )


def city_counts(df: DataFrame) -> DataFrame:
    """Count rows per city; ``pos`` ranks by descending count, breaking ties by storage order."""
    counts = df.groupBy(CITY).agg(
        F.count("*").alias("n_rows"), first_row(STORAGE_ORDER_COLUMNS).alias("first")
    )
    return rank_city_counts(counts.select(CITY, "n_rows", "first.*"))


def rank_city_counts(counts: DataFrame) -> DataFrame:
    """Rank cities by descending ``n_rows``, breaking ties by the ids of their first row."""
    sort_keys = [F.desc("n_rows"), *STORAGE_ORDER_COLUMNS]
    ranked = number_rows(
        counts.select(CITY, "n_rows", *STORAGE_ORDER_COLUMNS), sort_keys
    )
    return ranked.select("pos", CITY, "n_rows")


def category_counts(df: DataFrame) -> DataFrame:
    """Count rows per non-empty band; ``pos`` ranks by descending count, colder first on ties."""
    band_cuts = Conventions.of(df.sparkSession).band_cuts
    band = temperature_category(F.col(TEMPERATURE), band_cuts).alias(CATEGORY)
    counts = (
        df.filter(F.isnotnull(TEMPERATURE))
        .groupBy(band)
        .agg(F.count("*").alias("n_rows"))
    )
    return first_rows(
        counts, [-F.col("n_rows"), band_order(F.col(CATEGORY))], len(TEMPERATURE_BANDS)
    )


def weekday_category_counts(df: DataFrame) -> DataFrame:
    """Count rows per UTC weekday and temperature band, with each band's ``share`` of the day."""
    enriched = enrich(df.filter(F.isnotnull(EVENT_TIME)))
    counts = enriched.groupBy(WEEKDAY, CATEGORY).agg(F.count("*").alias("n_rows"))
    weekday_total = F.sum("n_rows").over(Window.partitionBy(WEEKDAY))
    return counts.withColumn("share", F.col("n_rows") / weekday_total)
