"""Local time conversion, daytime filtering and daytime statistics.

One fixed UTC offset applies to every city, with no daylight saving time.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import exact_mean, alias_aggregates
from veleta.functions.numbers import round_measure
from veleta.functions.times import LOCAL_OFFSET_HOURS, local_time, parse_timestamp
from veleta.schemas import CITY, EVENT_TIME, HUMIDITY, ID_COLUMNS, TEMPERATURE

LOCAL_TIME = "fecha_hora_local"
UTC_HOUR = "hora_del_dia_utc"
LOCAL_HOUR = "hora_del_dia_local"

# First and last local daytime hour; both are inclusive, so 18:59:59 is daytime.
FIRST_HOUR, LAST_HOUR = 8, 18


def with_local_time(df: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Add the event time converted to local time."""
    return df.withColumn(LOCAL_TIME, local_time(F.col(EVENT_TIME), offset_hours))


def with_hours_of_day(
    df: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Add the local time and the UTC and local hour of day (0 to 23)."""
    utc_hour = F.hour(EVENT_TIME)
    hour_cols = {UTC_HOUR: utc_hour, LOCAL_HOUR: F.pmod(utc_hour + offset_hours, 24)}
    return with_local_time(df, offset_hours).withColumns(hour_cols)


def is_daytime(start: int = FIRST_HOUR, end: int = LAST_HOUR) -> Column:
    """Return whether the local hour is between ``start`` and ``end`` inclusive; false if null."""
    return F.coalesce(F.col(LOCAL_HOUR).isin(*range(start, end + 1)), F.lit(False))


def filter_daytime(
    df: DataFrame, start: int = FIRST_HOUR, end: int = LAST_HOUR
) -> DataFrame:
    """Keep the rows whose local hour is between ``start`` and ``end`` inclusive."""
    return df.filter(is_daytime(start, end))


def with_daytime_flags(
    df: DataFrame, start: int = FIRST_HOUR, end: int = LAST_HOUR
) -> DataFrame:
    """Add the non-null flags ``in_daytime`` and ``used_fallback``.

    If the table has no daytime rows, fall back to treating all rows as daytime. This is checked
    once for the whole table, by a scan that stops at the first daytime row.
    """
    in_daytime = is_daytime(start, end)
    fallback = F.lit(df.filter(in_daytime).isEmpty())
    return df.withColumns(
        {"in_daytime": fallback | in_daytime, "used_fallback": fallback}
    )


def filter_daytime_with_fallback(
    df: DataFrame, start: int = FIRST_HOUR, end: int = LAST_HOUR
) -> DataFrame:
    """Return the daytime rows, or all rows with ``used_fallback`` set if there are none."""
    return with_daytime_flags(df, start, end).filter("in_daytime").drop("in_daytime")


def select_history_with_local_time(
    history: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Select the ids, city, temperature, humidity and the UTC and local times of every row.

    A string event time is parsed, and an invalid timestamp fails the job.
    """
    rows = history.select(*ID_COLUMNS, CITY, TEMPERATURE, HUMIDITY, EVENT_TIME)
    if dict(rows.dtypes)[EVENT_TIME] == "string":
        rows = rows.withColumn(EVENT_TIME, parse_timestamp(F.col(EVENT_TIME)))
    return with_hours_of_day(rows, offset_hours)


def select_daytime_history(
    history: DataFrame,
    offset_hours: int = LOCAL_OFFSET_HOURS,
    start: int = FIRST_HOUR,
    end: int = LAST_HOUR,
) -> DataFrame:
    """Return the daytime rows of :func:`select_history_with_local_time`, or all rows if none."""
    return filter_daytime_with_fallback(
        select_history_with_local_time(history, offset_hours), start, end
    )


def hour_distribution(
    df: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Count rows per hour of day in ``utc`` and ``local`` time; hours with no rows are omitted."""
    timestamped_df = df.filter(F.isnotnull(EVENT_TIME))
    counts = timestamped_df.groupBy(F.hour(EVENT_TIME).alias("utc")).agg(
        F.count("*").alias("n_rows")
    )
    return (
        counts.withColumn("local", F.pmod(F.col("utc") + offset_hours, 24))
        .unpivot("n_rows", ["utc", "local"], "clock", "hora")
        .select("clock", "hora", "n_rows")
    )


def daytime_statistics() -> dict[str, Column]:
    """Build the mean, min and max aggregates of temperature and humidity, to two decimals."""
    agg_fns = {"promedio": exact_mean, "minima": F.min, "maxima": F.max}
    return {
        f"{measure}_{suffix}": round_measure(agg_fn(measure))
        for measure in (TEMPERATURE, HUMIDITY)
        for suffix, agg_fn in agg_fns.items()
    }


def daytime_city_stats(daytime: DataFrame) -> DataFrame:
    """Compute the :func:`daytime_statistics` for each city."""
    return daytime.groupBy(CITY).agg(*alias_aggregates(daytime_statistics()))


def daytime_city_means(daytime: DataFrame) -> DataFrame:
    """Return each city's row count, unrounded means and fallback flag from the daytime history."""
    return daytime.groupBy(CITY).agg(
        F.count("*").alias("n_rows"),
        F.avg(TEMPERATURE).alias("temperatura_promedio"),
        F.avg(HUMIDITY).alias("humedad_promedio"),
        F.bool_or("used_fallback").alias("used_fallback"),
    )


def day_night_contrast(
    df: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS
) -> DataFrame:
    """Return each city's row count, mean temperature and mean humidity for day and night."""
    timestamped_df = with_hours_of_day(df.filter(F.isnotnull(EVENT_TIME)), offset_hours)
    is_day = is_daytime()
    periods = {"day": is_day, "night": ~is_day}
    return timestamped_df.groupBy(CITY).agg(
        *[
            F.count_if(condition).alias(f"n_{period}")
            for period, condition in periods.items()
        ],
        *[
            F.avg(F.when(condition, F.col(measure))).alias(f"{measure}_{period}")
            for measure in (TEMPERATURE, HUMIDITY)
            for period, condition in periods.items()
        ],
    )
