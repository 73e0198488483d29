"""Hourly aggregations of monitor readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.conventions import Conventions
from veleta.functions.aggregates import exact_mean
from veleta.functions.labels import value_label
from veleta.functions.numbers import round_measure
from veleta.functions.times import hour_start
from veleta.operators.daytime import LOCAL_HOUR, LOCAL_TIME, with_hours_of_day
from veleta.operators.ordering import number_rows
from veleta.schemas import (
    CITY,
    EVENT_DATE,
    EVENT_TIME,
    HUMIDITY,
    STORAGE_ORDER_COLUMNS,
    TEMPERATURE,
    WIND,
)

# Output column name for the mean of each measure.
_MEAN_ALIASES = {
    TEMPERATURE: "temperatura_promedio",
    HUMIDITY: "humedad_promedio",
    WIND: "viento_promedio",
}


def hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute mean temperature, humidity and wind, and the row count, per UTC hour of day.

    Means cover all dates and cities and are rounded to two decimals. Rows without an event time are
    grouped under a null hour. Accepts batch or streaming input.
    """
    means = [
        round_measure(exact_mean(m), exact=True).alias(name)
        for m, name in _MEAN_ALIASES.items()
    ]
    by_hour = readings.groupBy(F.hour(EVENT_TIME).alias("hora"))
    return by_hour.agg(*means, F.count("*").alias("conteo"))


def hourly_temperature_series(
    profile: DataFrame, units: str | None = None
) -> DataFrame:
    """Return labelled points for the temperature-by-hour chart from :func:`hourly_profile` output."""
    mean = F.col(_MEAN_ALIASES[TEMPERATURE])
    units = units or Conventions.of(profile.sparkSession).units
    label = value_label(mean, units=units).alias("label")
    return profile.filter(F.isnotnull("hora")).select("hora", mean, label)


def hourly_measurements(
    readings: DataFrame, order_by: Sequence[str] = STORAGE_ORDER_COLUMNS
) -> DataFrame:
    """Build one document per city, UTC date and hour, with its readings nested in ``mediciones``.

    Each document must fit in a single row, so the grouping key includes city and date. Use
    :func:`hourly_details` to list readings by hour of day across all cities and dates without
    collecting them into arrays.
    """
    reading = F.struct(TEMPERATURE, HUMIDITY, F.col(EVENT_TIME).alias("fecha_hora"))
    entries = readings.select(
        CITY,
        F.col(EVENT_TIME).cast("date").alias(EVENT_DATE),
        F.hour(EVENT_TIME).alias("hora"),
        F.struct(*order_by, reading.alias("reading")).alias("entry"),
    )
    group_keys = (CITY, EVENT_DATE, "hora")
    sorted_readings = F.sort_array(F.collect_list("entry"))["reading"]
    # Repartition first: map-side aggregation does not reduce shuffle size for collect_list.
    grouped = entries.repartition(*group_keys).groupBy(*group_keys)
    return grouped.agg(
        F.count("*").alias("conteo"), sorted_readings.alias("mediciones")
    )


def hourly_details(readings: DataFrame) -> DataFrame:
    """Return each reading with its UTC hour of day and its ``pos`` within that hour, in storage order."""
    rows = readings.select(
        F.hour(EVENT_TIME).alias("hora"),
        *STORAGE_ORDER_COLUMNS,
        TEMPERATURE,
        HUMIDITY,
        F.col(EVENT_TIME).alias("fecha_hora"),
    )
    numbered = number_rows(rows, ["hora", *STORAGE_ORDER_COLUMNS])
    # Safe to broadcast: at most 25 rows (24 hours plus the null hour).
    hour_offsets = numbered.groupBy(F.col("hora").alias("_hour")).agg(
        F.min("pos").alias("_start")
    )
    pos = (F.col("pos") - F.col("_start") + 1).alias("pos")
    return numbered.join(
        F.broadcast(hour_offsets), F.col("hora").eqNullSafe(F.col("_hour"))
    ).select("hora", pos, "obs_id", TEMPERATURE, HUMIDITY, "fecha_hora")


def city_hourly_profile(readings: DataFrame) -> DataFrame:
    """Compute the row count, distinct day count and unrounded means per city and local hour."""
    localized = with_hours_of_day(
        readings.filter(F.isnotnull(CITY) & F.isnotnull(EVENT_TIME))
    )
    return localized.groupBy(CITY, LOCAL_HOUR).agg(
        F.count("*").alias("conteo"),
        F.count_distinct(F.col(LOCAL_TIME).cast("date")).alias("n_days"),
        *[F.avg(measure).alias(name) for measure, name in _MEAN_ALIASES.items()],
    )


def city_hour_series(readings: DataFrame) -> DataFrame:
    """Compute the row count and mean, min and max temperature per city and calendar hour."""
    return readings.groupBy(
        CITY, hour_start(F.col(EVENT_TIME)).alias("hour_start")
    ).agg(
        F.count("*").alias("n_readings"),
        F.avg(TEMPERATURE).alias("temperatura_promedio"),
        F.min(TEMPERATURE).alias("temperatura_minima"),
        F.max(TEMPERATURE).alias("temperatura_maxima"),
    )
