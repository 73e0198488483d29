"""Jobs that ingest observations from the weather service or from files, and export them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.functions.times import utc_now
from veleta.jobs.context import Run, open_store, read_input
from veleta.operators.cleaning import with_numeric_measures
from veleta.plans import ingestion
from veleta.schemas import BIGINT, DATA_COLUMNS, DOUBLE, ID_COLUMNS, TEXT, build_schema
from veleta.sources import payloads, records, service, tables
from veleta.sources.datasets import read_requests, load_recorded_service
from veleta.sources.http_service import HttpService

_RESPONSE_COLUMNS = (
    "request_id",
    "attempts",
    "backoff_s",
    "http_status",
    "body",
    "outcome",
)
_EXPORT_CHECK_SCHEMA = build_schema(
    obs_id=BIGINT,
    ciudad=TEXT,
    temperatura=DOUBLE,
    humedad=DOUBLE,
    fecha_hora_consulta_utc=TEXT,
    timestamp_insercion=TEXT,
)


def ingest_city_weather(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Fetch every request with retries and return the observations parsed from valid payloads.

    Replays recorded responses instead of calling the service. Stores the responses, raw
    observations and rejects.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run)
    requests = read_requests(spark, data_dir)
    return _cast_observations(
        ingestion.ingest(
            store, requests, load_recorded_service(spark, data_dir), run.label
        )
    )


def fetch_live_weather(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    live: HttpService | None = None,
) -> DataFrame:
    """Fetch the current weather for every listed city from the live service and store the results.

    ``live`` defaults to the endpoint configured in the Spark session.
    """
    run = run or Run()
    live = live or HttpService.from_settings(spark)
    requests = service.build_requests(
        read_input(spark, data_dir, "cities"), run.now or utc_now()
    )
    return _cast_observations(
        ingestion.ingest(open_store(spark, data_dir, run), requests, live, run.label)
    )


def _cast_observations(raw_df: DataFrame) -> DataFrame:
    return with_numeric_measures(raw_df).select(
        *ID_COLUMNS, "city_query", *DATA_COLUMNS
    )


def fetch_with_retry(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Store and return each request's final outcome and backoff time under the retry policy."""
    run = run or Run()
    store = open_store(spark, data_dir, run)
    recorded_service = load_recorded_service(spark, data_dir)
    requests = read_input(spark, data_dir, "fetch_requests")
    return ingestion.land_responses(
        store, requests, recorded_service, run.label
    ).select(*_RESPONSE_COLUMNS)


def fetch_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's outcome after a single attempt, as a baseline for the retry policy."""
    requests = read_input(spark, data_dir, "fetch_requests")
    responses = service.fetch_weather(requests, load_recorded_service(spark, data_dir))
    return responses.select("request_id", "http_status", "body", "outcome")


def ingest_rejects(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Quarantine requests that produced no observation, with the reason, last status and body."""
    run = run or Run()
    store = open_store(spark, data_dir, run)
    requests = read_requests(spark, data_dir)
    responses = service.fetch_with_retry(
        requests, load_recorded_service(spark, data_dir)
    )
    store.append(
        tables.INGEST_REJECTS_TABLE, payloads.ingest_rejects(responses), run.label
    )
    rejects = store.read(tables.INGEST_REJECTS_TABLE, run.label)
    return rejects.select("request_id", "city_query", "attempts", "reason")


def fetch_health_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise outcomes, attempts and backoff time per listed city, to detect misspelt names."""
    input_names = ("cities", "fetch_requests", "api_replies")
    return ingestion.summarise_fetch_health(
        *[read_input(spark, data_dir, name) for name in input_names]
    )


def record_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load of record files, counting each file's valid lines and rejects by reason."""
    return records.count_lines_by_status(read_input(spark, data_dir, "record_lines"))


def export_json_documents(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Export the history as JSON lines to ``exports/<label>`` in the store.

    Returns each written line with its main fields as a consumer would parse them.
    """
    run = run or Run()
    export_dir = f"{open_store(spark, data_dir, run).root}/exports/{run.label}"
    export_dir = records.export_json_documents(
        read_input(spark, data_dir, "weather_history"), export_dir
    )
    lines = spark.read.schema("document string").text(export_dir)
    id_column, *other_columns = [
        f"fields.{name}" for name in _EXPORT_CHECK_SCHEMA.names
    ]
    parsed_df = lines.withColumn(
        "fields", F.from_json("document", _EXPORT_CHECK_SCHEMA)
    )
    return parsed_df.select(id_column, "document", *other_columns)
