"""HTTP client that calls a current-weather endpoint from the executors."""

import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from veleta.conventions import Conventions
from veleta.functions.times import utc_now
from veleta.schemas import REPLIES_SCHEMA
from veleta.sources.service import (
    TRANSIENT_ERRORS,
    SERVER_ERRORS,
    TOO_MANY_REQUESTS,
    RetryPolicy,
)

try:
    import requests as http
except ImportError:
    http = None

SERVICE_URL_CONF = "spark.veleta.service.url"
# Spark redacts settings with "secret" in their name from its logs.
API_KEY_CONF = "spark.veleta.service.secret"
CONCURRENCY_CONF = "spark.veleta.service.concurrency"


class Reply(NamedTuple):
    """The result of a single request attempt."""

    http_status: int | None = None
    transport_error: str | None = None
    body: str | None = None

    @property
    def retryable(self) -> bool:
        if self.transport_error is not None:
            return self.transport_error in TRANSIENT_ERRORS
        return (
            self.http_status == TOO_MANY_REQUESTS or self.http_status in SERVER_ERRORS
        )


Transport = Callable[[str, Mapping[str, str], float], Reply]


class HttpTransport:
    """Sends GET requests over a single keep-alive connection.

    Only the error type is reported, because exception messages include the URL and its API key.
    """

    def __init__(self):
        if http is None:
            raise ImportError(
                "Fetching over HTTP needs the 'requests' package on the executors"
            )
        self.session = http.Session()

    def __call__(self, url: str, params: Mapping[str, str], timeout_s: float) -> Reply:
        try:
            response = self.session.get(url, params=params, timeout=timeout_s)
        except http.Timeout:
            return Reply(transport_error="timeout")
        except http.ConnectionError:
            return Reply(transport_error="connection")
        except http.TooManyRedirects:
            return Reply(transport_error="redirects")
        except http.RequestException:
            return Reply(transport_error="request")
        return Reply(
            response.status_code, body=response.content.decode(errors="replace")
        )


@dataclass(frozen=True)
class HttpService:
    """Client for a current-weather endpoint that takes ``q``, ``appid``, ``units`` and ``lang``.

    At most ``max_concurrency`` requests are in flight at once. Every Spark action on the replies
    calls the service again, so write them to a table before reusing them.
    """

    url: str
    api_key: str = field(repr=False)
    units: str = "metric"
    lang: str = "es"
    timeout_s: float = 15
    max_concurrency: int = 8
    open_transport: Callable[[], Transport] = HttpTransport
    sleep: Callable[[float], None] = time.sleep
    clock: Callable[[], datetime] = utc_now

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "HttpService":
        """Create a client with the endpoint, units and language from the session config."""
        url, api_key = (
            spark.conf.get(name, None) for name in (SERVICE_URL_CONF, API_KEY_CONF)
        )
        if not (url and api_key):
            raise ValueError(
                f"Set {SERVICE_URL_CONF} and {API_KEY_CONF} to reach the weather service"
            )
        concurrency = spark.conf.get(CONCURRENCY_CONF, str(cls.max_concurrency))
        conventions = Conventions.of(spark)
        return cls(
            url,
            api_key,
            conventions.units,
            conventions.lang,
            max_concurrency=int(concurrency),
        )

    def replies(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            transport = self.open_transport()
            for batch in batches:
                rows = [
                    (request_id, attempt, *reply, self.clock())
                    for request_id, city in zip(
                        batch["request_id"], batch["city_query"]
                    )
                    for attempt, reply in enumerate(
                        self._attempts(transport, city, policy), 1
                    )
                ]
                yield pd.DataFrame(rows, columns=REPLIES_SCHEMA.names)

        queries_df = requests_df.select("request_id", "city_query")
        queries_df = queries_df.repartition(self.max_concurrency, "request_id")
        return queries_df.mapInPandas(fetch_partition, REPLIES_SCHEMA)

    def _attempts(
        self, transport: Transport, city: str, policy: RetryPolicy
    ) -> Iterator[Reply]:
        for delay_s in policy.pauses:
            if delay_s:
                self.sleep(delay_s)
            reply = self._ask(transport, city)
            yield reply
            if not reply.retryable:
                return

    def _ask(self, transport: Transport, city: str | None) -> Reply:
        if city is None:
            return Reply(transport_error="unlisted_city")
        params = {
            "q": city,
            "appid": self.api_key,
            "units": self.units,
            "lang": self.lang,
        }
        try:
            reply = transport(self.url, params, self.timeout_s)
        except Exception:
            # An exception for one city must not fail the task; report it as an unexpected error.
            return Reply()
        if reply.body and self.api_key:
            return reply._replace(body=reply.body.replace(self.api_key, "[key]"))
        return reply
