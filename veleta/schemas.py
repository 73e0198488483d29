"""Column names and declared schemas.

An observation consists of a city, an event time, a weather description and eight measures. There
is no business key, so row order is stored explicitly: ``batch_id`` identifies the run that ingested
a row and ``obs_id`` gives its arrival order. Every timestamp is a ``TIMESTAMP_NTZ`` in UTC.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

CITY = "ciudad"
TEMPERATURE = "temperatura"
FEELS_LIKE = "sensacion_termica"
HUMIDITY = "humedad"
PRESSURE = "presion"
DESCRIPTION = "descripcion_clima"
WIND = "viento_velocidad"
CLOUDS = "nubes_porcentaje"
EVENT_TIME = "fecha_hora_consulta_utc"
EVENT_DATE = "event_date"
WEEKDAY = "dia_semana"
CATEGORY = "categoria_temperatura"
NOTE = "nota_especial"
INSERTED_AT = "timestamp_insercion"
FETCHED_AT = "timestamp_ingestion"

ID_COLUMNS = ("obs_id", "batch_id")
ARRIVAL_ORDER_COLUMNS = ("obs_id",)
STORAGE_ORDER_COLUMNS = ("batch_id", "obs_id")
EVENT_ORDER_COLUMNS = (EVENT_TIME, *STORAGE_ORDER_COLUMNS)

MEASURE_COLUMNS = (
    TEMPERATURE,
    FEELS_LIKE,
    "temp_min",
    "temp_max",
    HUMIDITY,
    PRESSURE,
    WIND,
    CLOUDS,
)
DATA_COLUMNS = (
    CITY,
    TEMPERATURE,
    FEELS_LIKE,
    "temp_min",
    "temp_max",
    HUMIDITY,
    PRESSURE,
    DESCRIPTION,
    WIND,
    CLOUDS,
    EVENT_TIME,
)
# The data columns as a grouping key. Event time comes first, as it resolves most sort comparisons.
OBSERVATION_KEY = (EVENT_TIME, *DATA_COLUMNS[:-1])
# The monitor stores a subset of the observation columns, called a reading.
READING_COLUMNS = (CITY, TEMPERATURE, HUMIDITY, PRESSURE, WIND, DESCRIPTION, EVENT_TIME)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT, TIME = StringType(), TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from ``base_schemas`` followed by ``columns``, deduplicating fields by name."""
    types = {
        field.name: field.dataType for schema in base_schemas for field in schema
    } | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def _build_observation_schema(
    columns: tuple[str, ...], measure_type: DataType
) -> StructType:
    non_measure_types = {CITY: TEXT, DESCRIPTION: TEXT, EVENT_TIME: TIME}
    types = {name: non_measure_types.get(name, measure_type) for name in columns}
    return build_schema(obs_id=BIGINT, batch_id=BIGINT, **types)


CITIES_SCHEMA = build_schema(city_id=BIGINT, city_query=TEXT)
REQUESTS_SCHEMA = build_schema(
    request_id=BIGINT, batch_id=BIGINT, city_id=BIGINT, requested_at=TIME
)
REPLIES_SCHEMA = build_schema(
    request_id=BIGINT,
    attempt=INT,
    http_status=INT,
    transport_error=TEXT,
    body=TEXT,
    received_at=TIME,
)
SESSIONS_SCHEMA = build_schema(
    session_id=BIGINT,
    city_id=BIGINT,
    started_at=TIME,
    duracion_minutos=INT,
    intervalo_segundos=INT,
)
POLLS_SCHEMA = build_schema(
    session_id=BIGINT, tick=INT, polled_at=TIME, http_status=INT, body=TEXT
)
RECORD_LINES_SCHEMA = build_schema(
    line_id=BIGINT, file_name=TEXT, file_format=TEXT, line_text=TEXT
)

# Raw measures stay strings, so that cleaning can distinguish missing values from unparseable ones.
RAW_OBSERVATIONS_SCHEMA = _build_observation_schema(DATA_COLUMNS, TEXT)
OBSERVATIONS_SCHEMA = _build_observation_schema(DATA_COLUMNS, DOUBLE)
SNAPSHOT_SCHEMA = build_schema(OBSERVATIONS_SCHEMA, **{NOTE: TEXT})
HISTORY_SCHEMA = build_schema(SNAPSHOT_SCHEMA, **{INSERTED_AT: TIME})
MONITOR_LOG_SCHEMA = build_schema(
    _build_observation_schema(READING_COLUMNS, DOUBLE), **{FETCHED_AT: TIME}
)
RECORDS_SCHEMA = StructType(
    [field for field in OBSERVATIONS_SCHEMA if field.name != "batch_id"]
)
