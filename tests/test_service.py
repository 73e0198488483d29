from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.fake_service import FAKE_API_KEY, make_counting_service, make_fake_service
from tests.samples import MONDAY_1PM, rows_of, table
from veleta import schemas
from veleta.jobs import ingestion as jobs
from veleta.plans.ingestion import ingest
from veleta.sources import service, tables
from veleta.sources.http_service import HttpTransport, Reply

# Maps the fake service's response sequence to the expected (attempts, backoff seconds, outcome).
RETRY_SCENARIOS = {
    "200": (1, 0, "ok"),
    "429 200": (2, 5, "ok"),
    "connection timeout 200": (3, 15, "ok"),
    "500 503 429 200": (3, 15, "retries_exhausted"),
    "500 404": (2, 5, "not_found"),
    "401": (1, 0, "unauthorized"),
    "403": (1, 0, "client_error"),
    "304": (1, 0, "unexpected_http"),
    "redirects": (1, 0, "request_error"),
    "crash": (1, 0, "unexpected_error"),
    None: (1, 0, "request_error"),
}


def make_requests(spark, city_queries):
    return service.build_requests(
        table(spark, schemas.CITIES_SCHEMA, enumerate(city_queries)), MONDAY_1PM
    )


def test_retries_only_transient_failures(spark):
    responses_df = service.fetch_with_retry(
        make_requests(spark, RETRY_SCENARIOS), make_fake_service()
    )
    actual = rows_of(responses_df, "city_query", "attempts", "backoff_s", "outcome")
    assert {scenario: tuple(result) for scenario, *result in actual} == RETRY_SCENARIOS


def test_backoff_is_exponential_and_skipped_after_last_attempt(spark):
    total_sleep_s = spark.sparkContext.accumulator(0)
    policy = service.RetryPolicy(max_attempts=4, delay_s=1, factor=10)
    requests_df = make_requests(spark, ["500 500 500 500"])
    responses_df = service.fetch_with_retry(
        requests_df, make_fake_service(sleep=total_sleep_s.add), policy
    )
    assert rows_of(responses_df, "attempts", "backoff_s") == [(4, 111)]
    assert total_sleep_s.value == 111


def test_fetch_weather_does_not_retry(spark):
    responses_df = service.fetch_weather(
        make_requests(spark, ["429 200"]), make_fake_service()
    )
    assert rows_of(responses_df, "attempts", "http_status") == [(1, 429)]


def test_request_sets_units_language_and_timeout_and_redacts_api_key(spark):
    fake_service = make_fake_service()
    responses_df = service.fetch_with_retry(
        make_requests(spark, ["echo", "crash"]), fake_service
    )
    expected_body = '{"q": "echo", "appid": "[key]", "units": "metric", "lang": "es", "timeout": 15}'
    assert rows_of(responses_df, "body") == [(None,), (expected_body,)]
    assert FAKE_API_KEY not in repr(fake_service)


def test_concurrency_is_capped(spark):
    requests_df = make_requests(spark, ["Cali"] * 50).repartition(7)
    responses_df = make_fake_service(max_concurrency=2).replies(
        requests_df, service.DEFAULT_RETRY_POLICY
    )
    assert set(rows_of(responses_df.select(F.spark_partition_id()))) == {(0,), (1,)}


def test_ingest_fetches_each_request_once_across_reruns(spark, store):
    fake_service, call_count = make_counting_service(spark)
    for _ in range(2):
        raw_df = ingest(
            store, make_requests(spark, ["Cali", "404", "Lima"]), fake_service, "monday"
        )
    assert call_count.value == 3
    assert rows_of(raw_df, "ciudad", "temperatura") == [
        ("Cali", "14.5"),
        ("Lima", "14.5"),
    ]
    rejects_df = store.read(tables.INGEST_REJECTS_TABLE)
    assert rows_of(rejects_df, "http_status", "reason") == [(404, "not_found")]


def test_live_job_requests_every_city(spark, sample_dir):
    fake_service, call_count = make_counting_service(spark)
    actual = rows_of(
        jobs.fetch_live_weather(spark, sample_dir, live=fake_service),
        "city_query",
        "ciudad",
    )
    assert (
        call_count.value == spark.read.parquet(f"{sample_dir}/cities.parquet").count()
    )
    assert actual and all(
        requested_city == returned_city for requested_city, returned_city in actual
    )


def test_live_job_requires_service_url(spark, sample_dir):
    with pytest.raises(ValueError, match="spark.veleta.service.url"):
        jobs.fetch_live_weather(spark, sample_dir)


@pytest.mark.parametrize(
    "error, kind",
    [
        ("ConnectTimeout", "timeout"),
        ("ConnectionError", "connection"),
        ("TooManyRedirects", "redirects"),
        ("InvalidURL", "request"),
    ],
)
def test_transport_errors_report_only_error_type(error, kind):
    requests = pytest.importorskip("requests")

    def failing_get(url, params, timeout):
        raise getattr(requests.exceptions, error)(f"{url}?appid={FAKE_API_KEY}")

    transport = HttpTransport()
    transport.session = SimpleNamespace(get=failing_get)
    assert transport("https://weather.invalid", {}, 15) == Reply(transport_error=kind)


def test_response_body_is_decoded_as_utf8():
    pytest.importorskip("requests")
    response = SimpleNamespace(status_code=200, content="Bogotá".encode())
    transport = HttpTransport()
    transport.session = SimpleNamespace(get=lambda url, params, timeout: response)
    assert transport("https://weather.invalid", {}, 15) == Reply(200, body="Bogotá")
