"""Validate the service's JSON payloads and flatten them into observations."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.numbers import to_numbers
from veleta.functions.strict_json import (
    has_path,
    is_valid_json,
    parse_json_text,
    get_string_at,
    get_integer_at,
)
from veleta.functions.times import epoch_to_utc
from veleta.schemas import (
    CITY,
    DATA_COLUMNS,
    EVENT_TIME,
    FETCHED_AT,
    MEASURE_COLUMNS,
    READING_COLUMNS,
)

# JSON path of each column. Every key except "name" is required, but its value may be null.
PAYLOAD_PATHS = {
    "ciudad": "name",
    "temperatura": "main.temp",
    "sensacion_termica": "main.feels_like",
    "temp_min": "main.temp_min",
    "temp_max": "main.temp_max",
    "humedad": "main.humidity",
    "presion": "main.pressure",
    "descripcion_clima": "weather[0].description",
    "viento_velocidad": "wind.speed",
    "nubes_porcentaje": "clouds.all",
    "fecha_hora_consulta_utc": "dt",
}


def _flatten_payload(
    df: DataFrame, columns: Sequence[str], request_error: Column
) -> DataFrame:
    """Extract ``columns`` from ``body`` and add a rejection ``reason``, null for valid rows.

    ``request_error`` is a reason known before parsing; where it is set, the body is not parsed.
    """
    payload, body = F.col("_payload"), F.col("body")
    column_exprs = {
        name: get_string_at(payload, PAYLOAD_PATHS[name]) for name in columns
    }
    column_exprs[EVENT_TIME] = epoch_to_utc(
        get_integer_at(payload, PAYLOAD_PATHS[EVENT_TIME])
    )
    # Only null values need a path lookup, to distinguish an explicit null from a missing key.
    key_checks = [
        F.isnotnull(c) | has_path(payload, PAYLOAD_PATHS[c])
        for c in columns
        if c != CITY
    ]
    payload_error = F.when(~is_valid_json(payload, body), "invalid_json").when(
        ~reduce(operator.and_, key_checks), "missing_key"
    )
    return (
        df.withColumn("_payload", parse_json_text(F.when(request_error.isNull(), body)))
        .withColumns(column_exprs)
        .withColumn("reason", F.coalesce(request_error, payload_error))
        .drop("_payload")
    )


def flatten_responses(responses_df: DataFrame) -> DataFrame:
    """Add the eleven data columns (measures as strings) and a ``reason`` for invalid responses."""
    outcome = F.col("outcome")
    return _flatten_payload(
        responses_df, DATA_COLUMNS, F.when(outcome != "ok", outcome)
    )


def get_accepted_observations(flattened_df: DataFrame) -> DataFrame:
    """Return valid flattened responses as raw observations, with ``request_id`` as ``obs_id``."""
    accepted_df = flattened_df.filter(F.isnull("reason")).withColumnRenamed(
        "request_id", "obs_id"
    )
    return accepted_df.select("obs_id", "batch_id", "city_query", *DATA_COLUMNS)


def get_rejected_responses(flattened_df: DataFrame) -> DataFrame:
    """Return the rejected flattened responses, with their last status and body."""
    return flattened_df.filter(F.isnotnull("reason")).select(
        "request_id",
        "batch_id",
        "city_query",
        "attempts",
        "http_status",
        "body",
        "reason",
    )


def parse_observations(responses_df: DataFrame) -> DataFrame:
    """Return one raw observation per successful response whose payload has every required key."""
    return get_accepted_observations(flatten_responses(responses_df))


def ingest_rejects(responses_df: DataFrame) -> DataFrame:
    """Return the responses that :func:`parse_observations` rejects, each with its ``reason``."""
    return get_rejected_responses(flatten_responses(responses_df))


def flatten_polls(polls_df: DataFrame) -> DataFrame:
    """Add the typed reading columns and a ``reason`` for polls that produce no reading.

    A reading requires fewer keys than a full observation, and is not cleaned.
    """
    status = F.col("http_status")
    request_error = F.when(status.isNull(), "no_answer").when(
        ~status.between(200, 299), "http_error"
    )
    measure_exprs = to_numbers(
        {name: F.col(name) for name in READING_COLUMNS if name in MEASURE_COLUMNS}
    )
    flattened_df = _flatten_payload(polls_df, READING_COLUMNS, request_error)
    return flattened_df.withColumns({**measure_exprs, FETCHED_AT: F.col("polled_at")})


def parse_monitor_readings(polls_df: DataFrame) -> DataFrame:
    """Return one reading per successful poll whose payload has the required reading keys."""
    readings_df = flatten_polls(polls_df).filter(F.isnull("reason"))
    return readings_df.select("session_id", "tick", *READING_COLUMNS, FETCHED_AT)
