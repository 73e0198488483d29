"""Test helpers for building small synthetic DataFrames and API payloads."""

import json
from collections.abc import Callable, Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veleta import schemas

MONDAY_1PM = datetime(2024, 1, 1, 13)
OBSERVATION = {
    "batch_id": 1,
    "ciudad": "Bogota",
    "temperatura": 14.5,
    "sensacion_termica": 13.9,
    "temp_min": 12.0,
    "temp_max": 16.0,
    "humedad": 77.0,
    "presion": 1026.0,
    "descripcion_clima": "nubes",
    "viento_velocidad": 2.5,
    "nubes_porcentaje": 40.0,
    "fecha_hora_consulta_utc": MONDAY_1PM,
}
ABSENT = object()

# Boundary values for the temperature bands and daytime hours, with ties in the extreme values.
_WEEK_ROWS = [
    ("Bogota", 9.99, 90.0, 1027.0, 2.0, "2024-01-01 12:59:59"),
    ("Bogota", 10.0, 80.0, 1026.0, 3.0, "2024-01-01 13:00:00"),
    ("Bogota", 17.99, 76.0, 1027.0, 4.0, "2024-01-02 13:30:00"),
    ("Medellin", 18.0, 75.0, 1015.0, 1.5, "2024-01-03 18:00:00"),
    ("Medellin", 24.98, 60.0, 1013.0, 2.5, "2024-01-04 23:59:59"),
    ("Cali", 25.0, 55.0, 1011.0, 3.5, "2024-01-05 00:00:00"),
    ("Cairo", 29.98, 25.0, 1009.0, 8.0, "2024-01-06 04:59:59"),
    ("Cairo", 30.0, 20.0, 1008.0, 8.0, "2024-01-07 15:00:00"),
    ("London", -2.0, 90.0, 1002.0, 6.0, "2024-01-07 18:15:00"),
]


def make_arrow_table(schema: StructType, rows: Iterable[dict | tuple]) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, schema: StructType | str, rows: Iterable[dict | tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def observations(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Build one row per dict of overrides, using ``OBSERVATION`` defaults and IDs starting at 1."""
    rows = [
        {"obs_id": i, **OBSERVATION, **override}
        for i, override in enumerate(overrides, 1)
    ]
    return table(spark, schemas.OBSERVATIONS_SCHEMA, rows)


def raw_observations(spark: SparkSession, overrides: Iterable[dict]) -> DataFrame:
    """Like :func:`observations`, but with the measure columns as strings."""
    defaults = {
        **OBSERVATION,
        **{name: str(OBSERVATION[name]) for name in schemas.MEASURE_COLUMNS},
    }
    rows = [
        {"obs_id": i, **defaults, **override} for i, override in enumerate(overrides, 1)
    ]
    return table(spark, schemas.RAW_OBSERVATIONS_SCHEMA, rows)


def temperatures(spark: SparkSession, **temps_by_city: Iterable[float]) -> DataFrame:
    rows = [
        {"ciudad": city, "temperatura": float(t)}
        for city in temps_by_city
        for t in temps_by_city[city]
    ]
    return observations(spark, rows)


def make_week_df(spark: SparkSession) -> DataFrame:
    columns = (
        "ciudad",
        "temperatura",
        "humedad",
        "presion",
        "viento_velocidad",
        schemas.EVENT_TIME,
    )
    rows = [(*row[:-1], datetime.fromisoformat(row[-1])) for row in _WEEK_ROWS]
    return observations(spark, [dict(zip(columns, row)) for row in rows])


def make_payload(**overrides: object) -> str:
    """Build the API's JSON response for ``OBSERVATION``. ``main__temp=ABSENT`` omits that key."""
    body = {
        "name": "Bogota",
        "dt": 1_704_114_000,
        "main": {
            "temp": 14.5,
            "feels_like": 13.9,
            "temp_min": 12.0,
            "temp_max": 16.0,
            "humidity": 77,
            "pressure": 1026,
        },
        "weather": [{"description": "nubes"}],
        "wind": {"speed": 2.5},
        "clouds": {"all": 40},
    }
    for path, value in overrides.items():
        parent_key, _, key = path.rpartition("__")
        target = body[parent_key] if parent_key else body
        target[key] = value
        if value is ABSENT:
            del target[key]
    return json.dumps(body)


def evaluate_column_function(
    spark: SparkSession,
    column_fn: Callable[[Column], Column],
    data_type: str,
    values: Iterable,
) -> list:
    """Apply a column function to each of ``values`` and return the results."""
    input_df = table(spark, f"value {data_type}", [(value,) for value in values])
    return input_df.select(column_fn(F.col("value"))).toArrow().column(0).to_pylist()


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in arrow_table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_obs_ids(df: DataFrame) -> list[int]:
    return [obs_id for (obs_id,) in rows_of(df, "obs_id")]


def with_failing_row(df: DataFrame) -> DataFrame:
    """Return ``df`` modified so that evaluating the row with the highest ``obs_id`` fails its task."""
    is_last_row = F.col("obs_id") == collect_obs_ids(df)[-1]
    city_col = F.when(is_last_row, F.raise_error(F.lit("made-up failure"))).otherwise(
        F.col("ciudad")
    )
    return df.repartition(3).withColumn("ciudad", city_col)
