"""Find the observations with extreme values: hottest, coldest, most humid and so on."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.schemas import (
    CITY,
    EVENT_ORDER_COLUMNS,
    EVENT_TIME,
    HUMIDITY,
    PRESSURE,
    STORAGE_ORDER_COLUMNS,
    TEMPERATURE,
    WIND,
)

# Sign applied to a measure so that its extreme is always the minimum.
_HIGHEST, _LOWEST = -1, 1
EXTREMES = {
    "hottest": (TEMPERATURE, _HIGHEST),
    "coldest": (TEMPERATURE, _LOWEST),
    "most_humid": (HUMIDITY, _HIGHEST),
    "least_humid": (HUMIDITY, _LOWEST),
    "windiest": (WIND, _HIGHEST),
    "highest_pressure": (PRESSURE, _HIGHEST),
}
CLIMATE_EXTREMES = ("hottest", "coldest", "most_humid")
WIND_EXTREMES = ("windiest", "highest_pressure")
DAYTIME_EXTREMES = (*CLIMATE_EXTREMES, "least_humid")
DAYTIME_COLUMNS = ("obs_id", CITY, TEMPERATURE, HUMIDITY, EVENT_TIME)


def find_extremes(
    df: DataFrame,
    names: Sequence[str] = tuple(EXTREMES),
    columns: Sequence[str] = ("obs_id", CITY, EVENT_TIME),
    by: Sequence[str] = (),
    order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
) -> DataFrame:
    """Return the top row per group and ``extreme``, with its ``columns`` and ``measure_value``.

    Nulls are ignored, an extreme with no values produces no row, and ties go to the first row by
    ``order_by``. This is a single aggregation, so it also works on streaming DataFrames.
    """
    aggregated_df = df.groupBy(*by).agg(*extreme_aggregates(names, columns, order_by))
    return explode_extremes(aggregated_df, names, columns, by)


def extreme_aggregates(
    names: Sequence[str], columns: Sequence[str], order_by: Sequence[str]
) -> list[Column]:
    """Build one aggregate per extreme: a struct of its top row. Merge results with ``min``."""
    struct_cols = list(dict.fromkeys([*order_by, *columns]))

    def build_aggregate(name: str) -> Column:
        measure, sign = EXTREMES[name]
        value = F.col(measure)
        candidate = F.struct(
            (value * sign).alias("_rank"), *struct_cols, value.alias("measure_value")
        )
        return F.min(F.when(value.isNotNull(), candidate)).alias(name)

    return [build_aggregate(name) for name in names]


def explode_extremes(
    aggregated_df: DataFrame,
    names: Sequence[str],
    columns: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Unpivot :func:`extreme_aggregates` results to one row per group and extreme."""
    return (
        aggregated_df.unpivot(list(by), list(names), "extreme", "winner")
        .filter(F.isnotnull("winner"))
        .select(
            *by, "extreme", *[f"winner.{name}" for name in (*columns, "measure_value")]
        )
    )


def snapshot_extremes(
    df: DataFrame, order_by: Sequence[str] = STORAGE_ORDER_COLUMNS
) -> DataFrame:
    """Return the hottest, coldest and most humid observations."""
    return find_extremes(df, CLIMATE_EXTREMES, ("obs_id", CITY), order_by=order_by)


def wind_pressure_extremes(
    df: DataFrame, order_by: Sequence[str] = STORAGE_ORDER_COLUMNS
) -> DataFrame:
    """Return the observations with the highest wind speed and the highest pressure."""
    return find_extremes(df, WIND_EXTREMES, ("obs_id", CITY), order_by=order_by)


def daytime_extremes(daytime: DataFrame) -> DataFrame:
    """Return the hottest, coldest, most and least humid daytime rows; ties go to the earliest."""
    extremes = find_extremes(
        daytime, DAYTIME_EXTREMES, DAYTIME_COLUMNS, order_by=EVENT_ORDER_COLUMNS
    )
    return extremes.drop("measure_value")


def city_records(df: DataFrame) -> DataFrame:
    """Return all six extremes for each city, with their event times."""
    extremes = find_extremes(df, columns=("obs_id", EVENT_TIME), by=[CITY])
    return extremes.select(CITY, "extreme", "obs_id", "measure_value", EVENT_TIME)


def compare_extremes(before: DataFrame, added: DataFrame) -> DataFrame:
    """Return each city's extremes over both tables, with ``previous_value`` from ``before`` alone.

    If rows tie on both value and ids, the one from ``before`` takes precedence.
    """
    columns = (
        CITY,
        *STORAGE_ORDER_COLUMNS,
        EVENT_TIME,
        TEMPERATURE,
        HUMIDITY,
        WIND,
        PRESSURE,
    )
    rows = before.select(*columns, F.lit(False).alias("is_new"))
    rows = rows.union(added.select(*columns, F.lit(True)))
    candidates = find_extremes(
        rows, columns=(*STORAGE_ORDER_COLUMNS, EVENT_TIME), by=[CITY, "is_new"]
    )
    value = F.col("measure_value")
    min_extremes = [name for name, (_, sign) in EXTREMES.items() if sign == _LOWEST]
    sort_key = F.when(F.col("extreme").isin(min_extremes), value).otherwise(-value)
    best = F.min(
        F.struct(sort_key, *STORAGE_ORDER_COLUMNS, "is_new", value, EVENT_TIME)
    ).alias("best")
    previous = F.max(F.when(~F.col("is_new"), value)).alias("previous_value")
    output_cols = [
        f"best.{name}" for name in (*STORAGE_ORDER_COLUMNS, "measure_value", EVENT_TIME)
    ]
    extremes = candidates.groupBy(CITY, "extreme").agg(best, previous)
    return extremes.select(CITY, "extreme", *output_cols, "previous_value")
