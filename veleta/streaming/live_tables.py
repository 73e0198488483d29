"""Tables that are updated incrementally as observations and readings arrive.

Station data can arrive days late and late rows are never dropped, so there are no watermarks. Spark
keeps state only where it is bounded by the hours of the day or by the number of cities.
Deduplication checks against the date-partitioned output table instead of the state store, and each
micro-batch lists, reads and compacts only the affected partitions.

Each function starts a streaming query and returns it; see
:func:`veleta.streaming.runner.start_stream` for ``every_s`` and checkpoint recovery.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from veleta.operators.cleaning import enrich, filter_valid_observations
from veleta.operators.extremes import find_extremes
from veleta.operators.hourly import city_hour_series, hourly_profile
from veleta.operators.lookups import HUMIDITY_THRESHOLD, filter_humid
from veleta.operators.summaries import reading_summary
from veleta.plans.storage import get_affected_dates, insert_missing, latest_per_city
from veleta.schemas import (
    BIGINT,
    CITY,
    DOUBLE,
    EVENT_ORDER_COLUMNS,
    EVENT_TIME,
    ID_COLUMNS,
    INT,
    MONITOR_LOG_SCHEMA,
    OBSERVATION_KEY,
    TEXT,
    TIME,
    build_schema,
)
from veleta.session import cached
from veleta.sources.store import Store, Table
from veleta.sources.tables import CLEANED_OBSERVATIONS_TABLE
from veleta.streaming.runner import (
    SMALL_STATE_SETTINGS,
    ROCKSDB_STATE_SETTINGS,
    start_stream,
)

_CITY_TIME_SCHEMA = build_schema(ciudad=TEXT, fecha_hora_consulta_utc=TIME)
_TEMPERATURE_RANGE_FIELDS = {"temperatura_minima": DOUBLE, "temperatura_maxima": DOUBLE}

HOURLY_PROFILE_TABLE = Table(
    "hourly_profile",
    build_schema(
        hora=INT,
        temperatura_promedio=DOUBLE,
        humedad_promedio=DOUBLE,
        viento_promedio=DOUBLE,
        conteo=BIGINT,
    ),
)
RUNNING_EXTREMES_TABLE = Table(
    "running_extremes",
    build_schema(
        extreme=TEXT,
        obs_id=BIGINT,
        ciudad=TEXT,
        measure_value=DOUBLE,
        fecha_hora_consulta_utc=TIME,
    ),
)
CITY_SUMMARY_TABLE = Table(
    "city_summary",
    build_schema(
        ciudad=TEXT,
        n_rows=BIGINT,
        temperatura_media=DOUBLE,
        **_TEMPERATURE_RANGE_FIELDS,
        humedad_media=DOUBLE,
        humedad_std=DOUBLE,
        velocidad_viento_promedio=DOUBLE,
        presion_promedio=DOUBLE,
    ),
    key=(CITY,),
)
LATEST_READINGS_TABLE = Table("latest_readings", MONITOR_LOG_SCHEMA, key=(CITY,))
DISTINCT_OBSERVATIONS_TABLE = Table(
    "distinct_observations",
    StructType(
        [
            column
            for column in CLEANED_OBSERVATIONS_TABLE.schema
            if column.name not in ID_COLUMNS
        ]
    ),
    dated_by=EVENT_TIME,
)
HUMIDITY_ALERTS_TABLE = Table(
    "humidity_alerts",
    build_schema(_CITY_TIME_SCHEMA, humedad=DOUBLE),
    dated_by=EVENT_TIME,
)
DISTINCT_TEMPERATURES_TABLE = Table(
    "distinct_temperatures",
    build_schema(_CITY_TIME_SCHEMA, temperatura=DOUBLE),
    dated_by=EVENT_TIME,
)
CITY_HOUR_SERIES_TABLE = Table(
    "city_hour_series",
    build_schema(
        ciudad=TEXT,
        hour_start=TIME,
        n_readings=BIGINT,
        temperatura_promedio=DOUBLE,
        **_TEMPERATURE_RANGE_FIELDS,
    ),
    dated_by="hour_start",
)


def hourly_profile_stream(
    store: Store, readings: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Keep ``HOURLY_PROFILE_TABLE`` equal to the batch hourly profile of all readings so far."""
    overwrite_batch = partial(store.for_sole_writer().replace, HOURLY_PROFILE_TABLE)
    name = HOURLY_PROFILE_TABLE.name
    profile_df = hourly_profile(readings)
    return start_stream(
        store,
        name,
        profile_df,
        overwrite_batch,
        "complete",
        every_s,
        SMALL_STATE_SETTINGS,
    )


def running_extremes_stream(
    store: Store, readings: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Maintain the six extreme readings seen so far in ``RUNNING_EXTREMES_TABLE``."""
    overwrite_batch = partial(store.for_sole_writer().replace, RUNNING_EXTREMES_TABLE)
    extremes_df = find_extremes(readings)
    return start_stream(
        store,
        RUNNING_EXTREMES_TABLE.name,
        extremes_df,
        overwrite_batch,
        "complete",
        every_s,
    )


def city_summary_stream(
    store: Store, readings: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Upsert per-city statistics into ``CITY_SUMMARY_TABLE``, writing only cities that changed."""
    return _start_city_upsert_stream(
        store, CITY_SUMMARY_TABLE, reading_summary(readings), every_s
    )


def latest_reading_stream(
    store: Store, readings: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Upsert each city's latest reading into ``LATEST_READINGS_TABLE``, ignoring stale readings."""
    valid_df = readings.dropna(subset=[CITY, EVENT_TIME])
    return _start_city_upsert_stream(
        store,
        LATEST_READINGS_TABLE,
        latest_per_city(valid_df, EVENT_ORDER_COLUMNS),
        every_s,
    )


def _start_city_upsert_stream(
    store: Store, table: Table, per_city_df: DataFrame, every_s: float | None
) -> StreamingQuery:
    upsert_batch = partial(store.for_sole_writer().upsert, table)
    return start_stream(
        store,
        table.name,
        per_city_df,
        upsert_batch,
        "update",
        every_s,
        ROCKSDB_STATE_SETTINGS,
    )


def clean_observations_stream(
    store: Store, raw: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Clean and deduplicate raw observations and append them to ``DISTINCT_OBSERVATIONS_TABLE``."""
    store = store.for_sole_writer()
    table = DISTINCT_OBSERVATIONS_TABLE
    append_batch = partial(
        insert_missing, store, table, on=OBSERVATION_KEY, complete=enrich
    )
    valid_df = filter_valid_observations(raw).drop(*ID_COLUMNS)
    return start_stream(store, table.name, valid_df, append_batch, every_s=every_s)


def humidity_alerts_stream(
    store: Store,
    readings: DataFrame,
    above: float = HUMIDITY_THRESHOLD,
    every_s: float | None = None,
) -> StreamingQuery:
    """Append one alert per distinct high-humidity reading to ``HUMIDITY_ALERTS_TABLE``."""
    alerts_df = (
        filter_humid(readings, above)
        .select(HUMIDITY_ALERTS_TABLE.schema.names)
        .dropna()
    )
    append_batch = partial(
        insert_missing,
        store.for_sole_writer(),
        HUMIDITY_ALERTS_TABLE,
        on=alerts_df.columns,
    )
    return start_stream(
        store, HUMIDITY_ALERTS_TABLE.name, alerts_df, append_batch, every_s=every_s
    )


def city_hour_series_stream(
    store: Store, readings: DataFrame, every_s: float | None = None
) -> StreamingQuery:
    """Maintain ``CITY_HOUR_SERIES_TABLE``, deduplicating readings that are polled repeatedly.

    Each micro-batch recomputes the affected date partitions from their distinct readings, so a
    late reading corrects its own hour and no other partition is rewritten.
    """
    store, columns = store.for_sole_writer(), DISTINCT_TEMPERATURES_TABLE.schema.names

    def process_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            insert_missing(store, DISTINCT_TEMPERATURES_TABLE, batch_df, columns)
            dates = get_affected_dates(DISTINCT_TEMPERATURES_TABLE, batch_df)
        distinct_df = store.read(DISTINCT_TEMPERATURES_TABLE, dates=dates)
        store.replace_dates(CITY_HOUR_SERIES_TABLE, city_hour_series(distinct_df))

    valid_df = readings.select(columns).dropna()
    return start_stream(
        store, CITY_HOUR_SERIES_TABLE.name, valid_df, process_batch, every_s=every_s
    )
