"""Fetch city weather from the weather service, with retries.

A service maps a DataFrame of requests to a DataFrame of replies, one per attempt.
:class:`veleta.sources.http_service.HttpService` makes the calls from the executors, and
:class:`RecordedService` replays a log of earlier calls. :func:`fetch_with_retry` then determines
each request's outcome in the same way for both.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import accumulate
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import first_row
from veleta.operators.skew import lookup_join

# Retryable failures: these transport errors, HTTP 429 and any 5xx status.
TRANSIENT_ERRORS = ("connection", "timeout")
TOO_MANY_REQUESTS = 429
SERVER_ERRORS = range(500, 600)


@dataclass(frozen=True)
class RetryPolicy:
    """The maximum number of attempts per request and the exponential backoff between them."""

    max_attempts: int = 3
    delay_s: int = 5
    factor: int = 2

    def __post_init__(self):
        if self.max_attempts < 1:
            raise ValueError("A request needs at least one attempt")

    @property
    def pauses(self) -> list[int]:
        """The backoff delay before each attempt, in seconds."""
        return [0] + [
            self.delay_s * self.factor**i for i in range(self.max_attempts - 1)
        ]


DEFAULT_RETRY_POLICY = RetryPolicy()
NO_RETRY_POLICY = RetryPolicy(max_attempts=1)


class Service(Protocol):
    def replies(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        """Return the replies to ``requests_df``, which needs ``request_id`` and ``city_query``."""


@dataclass(frozen=True)
class RecordedService:
    """Replays a log of replies. An attempt missing from the log is treated as a timeout."""

    log: DataFrame

    def replies(self, requests_df: DataFrame, policy: RetryPolicy) -> DataFrame:
        return self.log


def _is_retryable() -> Column:
    status = F.zeroifnull("http_status")
    is_retryable_status = (status == TOO_MANY_REQUESTS) | status.between(
        SERVER_ERRORS[0], SERVER_ERRORS[-1]
    )
    return F.coalesce(
        F.col("transport_error").isin(*TRANSIENT_ERRORS), is_retryable_status
    )


def _classify_outcome() -> Column:
    status = F.col("http_status")
    return (
        F.when(_is_retryable(), "retries_exhausted")
        .when(F.isnotnull("transport_error"), "request_error")
        .when(status.isNull(), "unexpected_error")
        .when(status.between(200, 299), "ok")
        .when(status == 401, "unauthorized")
        .when(status == 404, "not_found")
        .when(status.between(400, 499), "client_error")
        .otherwise("unexpected_http")
    )


def get_terminal_replies(
    replies_df: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Return the replies that are non-retryable or from the final attempt, with their ``outcome``."""
    attempt = F.col("attempt")
    is_terminal = ~_is_retryable() | (attempt == policy.max_attempts)
    return replies_df.filter(
        attempt.between(1, policy.max_attempts) & is_terminal
    ).select(
        "request_id",
        "attempt",
        "http_status",
        "body",
        *carried,
        _classify_outcome().alias("outcome"),
    )


def resolve_requests(
    requests_df: DataFrame,
    terminal_df: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Join each request to its first terminal reply; add ``attempts`` and planned ``backoff_s``."""
    reply_columns = [
        name for name in terminal_df.columns if name not in ("request_id", "attempt")
    ]
    first_reply_df = terminal_df.groupBy("request_id").agg(
        first_row(["attempt"], reply_columns).alias("reply")
    )
    attempts = F.coalesce("reply.attempt", F.lit(policy.max_attempts))
    return (
        requests_df.join(first_reply_df, "request_id", "left")
        .select(
            *requests_df.columns,
            attempts.alias("attempts"),
            F.lit(list(accumulate(policy.pauses)))[attempts - 1].alias("backoff_s"),
            *[f"reply.{name}" for name in reply_columns],
        )
        .fillna("retries_exhausted", "outcome")
    )


def fetch_with_retry(
    requests_df: DataFrame, service: Service, policy: RetryPolicy = DEFAULT_RETRY_POLICY
) -> DataFrame:
    """Return one response per request: attempts, backoff, last status and body, and ``outcome``.

    Failed requests are returned as rows and never fail the job.
    """
    replies_df = service.replies(requests_df, policy)
    return resolve_requests(
        requests_df, get_terminal_replies(replies_df, policy), policy
    )


def fetch_weather(requests_df: DataFrame, service: Service) -> DataFrame:
    """Like :func:`fetch_with_retry`, but with one attempt per request and a ``received_at`` column.

    Transient failures have the outcome ``retryable``.
    """
    replies_df = service.replies(requests_df, NO_RETRY_POLICY)
    terminal_df = get_terminal_replies(
        replies_df, NO_RETRY_POLICY, carried=["received_at"]
    )
    responses_df = resolve_requests(requests_df, terminal_df, NO_RETRY_POLICY)
    return responses_df.replace("retries_exhausted", "retryable", "outcome")


def make_batch_id(now: datetime) -> int:
    """Return the ``batch_id`` for a run that starts at ``now``; IDs sort chronologically."""
    return int(now.strftime("%Y%m%d%H%M%S"))


def build_requests(cities_df: DataFrame, now: datetime) -> DataFrame:
    """Build one request per city, all with the ``batch_id`` derived from ``now``."""
    batch_id = F.lit(make_batch_id(now)).alias("batch_id")
    return cities_df.select(
        F.col("city_id").alias("request_id"), batch_id, "city_id", "city_query"
    )


def with_city_query(requests_df: DataFrame, cities_df: DataFrame) -> DataFrame:
    """Add ``city_query`` to each request; it is null if the city is not in ``cities_df``."""
    joined_df = lookup_join(
        requests_df.select("request_id", "batch_id", "city_id"), cities_df, ["city_id"]
    )
    return joined_df.select("request_id", "batch_id", "city_id", "city_query")
