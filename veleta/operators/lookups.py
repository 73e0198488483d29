"""Filters, previews and top-k queries over stored observations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.functions.times import local_time
from veleta.operators.cleaning import (
    clean_observations,
    drop_duplicate_rows,
    with_numeric_measures,
)
from veleta.operators.ordering import first_rows, number_rows
from veleta.operators.stacking import union_with_label
from veleta.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    CITY,
    DATA_COLUMNS,
    EVENT_ORDER_COLUMNS,
    EVENT_TIME,
    HUMIDITY,
    ID_COLUMNS,
    INSERTED_AT,
    PRESSURE,
    STORAGE_ORDER_COLUMNS,
    TEMPERATURE,
    WIND,
)

FEATURED_CITY = "Medellin"
HUMIDITY_THRESHOLD = 75.0
# Raw rows to read per requested preview row before falling back to cleaning the full table.
_PREVIEW_MARGIN = 200


def filter_city(df: DataFrame, city: str = FEATURED_CITY) -> DataFrame:
    """Return the rows for the given city."""
    return df.filter(F.col(CITY) == city)


def filter_humid(df: DataFrame, threshold: float = HUMIDITY_THRESHOLD) -> DataFrame:
    """Return the rows whose humidity is strictly above ``threshold``.

    NaN is excluded explicitly because Spark orders it above every number. This makes the filter
    safe to apply directly to stored files, where it benefits from predicate pushdown.
    """
    return df.filter((F.col(HUMIDITY) > threshold) & ~F.isnan(HUMIDITY))


def _filter_leading_id_range(
    df: DataFrame, order_by: Sequence[str], n: int
) -> DataFrame:
    """Filter to the ``obs_id`` range that contains the first ``n`` rows.

    Computing the bounds scans only the sort columns. The remaining columns are then read from the
    few row groups that overlap the range.
    """
    id_bounds = (
        df.orderBy(*order_by).limit(n).agg(F.min("obs_id"), F.max("obs_id")).first()
    )
    return df.filter(F.col("obs_id").between(*id_bounds))


def preview(
    df: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS, n: int = 5
) -> DataFrame:
    """Return the first ``n`` rows with a 1-based ``pos``."""
    return first_rows(_filter_leading_id_range(df, order_by, n), order_by, n)


def preview_stages(raw: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows of each ``stage`` (``raw`` and ``cleaned``) with numeric measures.

    Whether cleaning keeps a row depends only on earlier rows, so cleaning just the earliest rows is
    exact as long as at least ``n`` remain. Otherwise, the full table is cleaned.
    """
    earliest = _filter_leading_id_range(raw, ARRIVAL_ORDER_COLUMNS, n * _PREVIEW_MARGIN)
    cleaned = clean_observations(earliest)
    if cleaned.count() < n:
        cleaned = clean_observations(raw)
    stages = {"raw": with_numeric_measures(earliest), "cleaned": cleaned}
    previews = {
        stage: first_rows(
            stage_df.select("obs_id", *DATA_COLUMNS), ARRIVAL_ORDER_COLUMNS, n
        )
        for stage, stage_df in stages.items()
    }
    return union_with_label("stage", previews)


def find_first(
    df: DataFrame, condition: Column, order_by: Sequence[str] = STORAGE_ORDER_COLUMNS
) -> DataFrame:
    """Return the first row matching ``condition``, or an empty DataFrame if none matches."""
    return (
        _filter_leading_id_range(df.filter(condition), order_by, 1)
        .orderBy(*order_by)
        .limit(1)
    )


def top_temperatures(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hottest observations, breaking ties by storage order. Cities may repeat."""
    rows = df.select(*ID_COLUMNS, CITY, TEMPERATURE).filter(F.isnotnull(TEMPERATURE))
    return first_rows(rows, [-F.col(TEMPERATURE), *STORAGE_ORDER_COLUMNS], k).drop(
        "batch_id"
    )


def daily_top_temperatures(df: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` hottest readings per local date, breaking ties by storage order.

    Rows are deduplicated on city, event time and temperature. Only rows with one of their day's
    ``k`` highest distinct temperatures can qualify, so the rest are filtered out before the shuffle.
    """
    local_date = local_time(F.col(EVENT_TIME)).cast("date").alias("local_date")
    dedup_keys = (CITY, EVENT_TIME, TEMPERATURE)
    rows = df.filter(F.isnotnull(EVENT_TIME)).select(
        *ID_COLUMNS, *dedup_keys, local_date
    )

    def select_daily_top_k(input_df: DataFrame, *tie_breakers: str) -> DataFrame:
        day_window = Window.partitionBy("local_date").orderBy(
            F.desc(TEMPERATURE), *tie_breakers
        )
        return input_df.withColumn("pos", F.row_number().over(day_window)).filter(
            F.col("pos") <= k
        )

    # Safe to broadcast: at most k rows per calendar date.
    daily_highs = F.broadcast(
        select_daily_top_k(rows.select("local_date", TEMPERATURE).distinct())
    )
    candidates = rows.join(daily_highs, ["local_date", TEMPERATURE], "left_semi")
    deduplicated = drop_duplicate_rows(candidates, STORAGE_ORDER_COLUMNS, on=dedup_keys)
    return select_daily_top_k(deduplicated, *STORAGE_ORDER_COLUMNS).select(
        "local_date", "pos", "obs_id", CITY, TEMPERATURE
    )


def history_sample(history: DataFrame, n: int = 3) -> DataFrame:
    """Return city, wind, pressure and insertion time for the first ``n`` rows in storage order."""
    columns = (CITY, WIND, PRESSURE, INSERTED_AT)
    return first_rows(
        history.select(*ID_COLUMNS, *columns), STORAGE_ORDER_COLUMNS, n
    ).select("pos", *columns)


def ordered_history(history: DataFrame) -> DataFrame:
    """Return each row's city, temperature and humidity, with its ``pos`` in event-time order."""
    rows = history.select(*ID_COLUMNS, CITY, TEMPERATURE, HUMIDITY, EVENT_TIME)
    return number_rows(rows, EVENT_ORDER_COLUMNS).drop("batch_id")
