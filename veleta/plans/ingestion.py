"""Ingest observations from the service or from files, and record rejected input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.session import cached
from veleta.sources import payloads, records, tables
from veleta.sources.service import (
    DEFAULT_RETRY_POLICY,
    RetryPolicy,
    Service,
    get_terminal_replies,
    fetch_with_retry,
    resolve_requests,
)
from veleta.sources.store import Store


def land_responses(
    store: Store,
    requests: DataFrame,
    service: Service,
    run: str,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Fetch the requests and return their stored responses.

    Downstream steps read the stored rows, and a run that has already landed does not fetch again.
    """
    store.append(
        tables.RESPONSES_TABLE, fetch_with_retry(requests, service, policy), run
    )
    return store.read(tables.RESPONSES_TABLE, run)


def ingest(
    store: Store,
    requests: DataFrame,
    service: Service,
    run: str,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Store every request as a raw observation or as a reject, and return the observations."""
    responses = land_responses(store, requests, service, run, policy)
    flattened = payloads.flatten_responses(responses)
    body_if_rejected = F.when(F.isnotnull("reason"), F.col("body"))
    with cached(flattened.withColumn("body", body_if_rejected)) as rows:
        store.append(
            tables.RAW_OBSERVATIONS_TABLE, payloads.get_accepted_observations(rows), run
        )
        store.append(
            tables.INGEST_REJECTS_TABLE, payloads.get_rejected_responses(rows), run
        )
    return store.read(tables.RAW_OBSERVATIONS_TABLE, run)


def load_records(store: Store, path: str, file_format: str, run: str) -> DataFrame:
    """Store the records of the files at ``path``, quarantine bad lines, and return the records."""
    parsed = records.parse_lines(records.read_lines(store.spark, path, file_format))
    text_if_rejected = F.when(F.col("status") != "loaded", F.col("line_text"))
    with cached(parsed.withColumn("line_text", text_if_rejected)) as lines:
        store.append(tables.RECORDS_TABLE, records.get_loaded_records(lines), run)
        store.append(
            tables.RECORD_REJECTS_TABLE, records.get_rejected_lines(lines), run
        )
    return store.read(tables.RECORDS_TABLE, run)


def summarise_fetch_health(
    cities: DataFrame,
    requests: DataFrame,
    replies: DataFrame,
    policy: RetryPolicy = DEFAULT_RETRY_POLICY,
) -> DataFrame:
    """Summarise logged request outcomes for each of ``cities``; counts are 0 if it has no requests.

    Payloads are validated before the shuffle, so that response bodies are never shuffled.
    """
    validated = payloads.flatten_responses(
        get_terminal_replies(replies, policy)
    ).select("request_id", "attempt", "outcome", F.isnull("reason").alias("observed"))
    outcome = F.col("outcome")
    counts = (
        resolve_requests(requests, validated, policy)
        .groupBy("city_id")
        .agg(
            F.count("*").alias("n_requests"),
            F.count_if(outcome == "ok").alias("n_ok"),
            F.count_if(outcome == "not_found").alias("n_not_found"),
            F.count_if(outcome == "retries_exhausted").alias("n_exhausted"),
            F.count_if("observed").alias("n_observations"),
            F.sum("attempts").alias("total_attempts"),
            F.sum("backoff_s").alias("total_backoff_s"),
        )
    )
    return cities.join(counts, "city_id", "left").fillna(0, counts.columns)
