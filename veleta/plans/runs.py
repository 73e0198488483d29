"""End-to-end pipelines: a single run from fetch to reports, and replay of a backlog of runs.

Each write is tagged with its run's label, which makes runs idempotent: restarting under the same
label completes the missing writes without repeating the others.
"""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.functions.times import utc_now
from veleta.operators.cleaning import clean_observations
from veleta.operators.ordering import with_running_totals
from veleta.plans import reports, storage
from veleta.plans.ingestion import ingest
from veleta.schemas import STORAGE_ORDER_COLUMNS
from veleta.session import run_together
from veleta.sources.service import Service
from veleta.sources.store import Store
from veleta.sources.tables import (
    CLEANED_OBSERVATIONS_TABLE,
    HISTORY_TABLE,
    RUN_LEDGER_TABLE,
    SNAPSHOT_TABLE,
)

logger = logging.getLogger(__name__)


def store_cleaned(store: Store, raw: DataFrame, run: str) -> DataFrame:
    """Clean raw observations once, and return them from the cleaned table."""
    store.replace(CLEANED_OBSERVATIONS_TABLE, clean_observations(raw), run)
    return store.read(CLEANED_OBSERVATIONS_TABLE, run)


def store_snapshot(
    store: Store,
    cleaned: DataFrame,
    run: str,
    order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
) -> dict[str, int]:
    """Replace and annotate the snapshot; count rows ``deleted``, ``inserted`` and ``modified``.

    A rerun changes nothing and returns the same counts, derived from the run's earlier writes.
    """
    note_run = f"{run}.note"
    committed_runs = store.runs(SNAPSHOT_TABLE)
    if run in committed_runs:
        deleted = store.read_before(SNAPSHOT_TABLE, run).count()
        inserted = store.read(SNAPSHOT_TABLE, run).count()
    else:
        deleted, inserted = storage.replace_snapshot(store, cleaned, run)
    modified = int(note_run in committed_runs)
    if inserted and not modified:
        modified = storage.annotate_city(store, order_by=order_by, run=note_run)
    return {"deleted": deleted, "inserted": inserted, "modified": modified}


def refresh_snapshot(store: Store, cleaned: DataFrame, run: str) -> None:
    """Replace and annotate the snapshot, and write the ``snapshot`` report with the row counts."""
    reports.snapshot_report(store, **store_snapshot(store, cleaned, run))


def clean_and_report(store: Store, raw: DataFrame, run: str) -> DataFrame:
    """Store and return a run's cleaned observations, and write the reports on that run alone."""
    cleaned = store_cleaned(store, raw, run)
    run_together(
        store.spark,
        partial(reports.profile_report, store, raw.drop("city_query")),
        partial(reports.cleaning_report, store, raw, cleaned),
        partial(reports.cleaned_reports, store, cleaned),
    )
    return cleaned


def store_run(
    store: Store, raw: DataFrame, run: str, now: datetime | None = None
) -> None:
    """Clean raw observations, replace the snapshot with them and append them to the history.

    The appended rows are read back from the run's snapshot, so a restart need not clean again.
    """
    storage.replace_snapshot(store, clean_observations(raw), run)
    storage.append_history(store, store.read(SNAPSHOT_TABLE, run), now, run)


def run_weather(
    store: Store,
    service: Service,
    requests: DataFrame,
    run: str,
    now: datetime | None = None,
    monitor: Callable[[], object] | None = None,
) -> None:
    """Fetch, profile, clean, report, store, analyse daytime, monitor and analyse by hour, in order.

    The snapshot, history and monitor log are written sequentially, so a failure leaves the later
    tables unchanged. Only reports run concurrently. ``monitor`` logs the run's polls, as
    ``LiveMonitor.run`` does; without it, the hourly report covers the existing log.
    """
    now = now or utc_now()
    cleaned = clean_and_report(store, ingest(store, requests, service, run), run)
    counts = store_snapshot(store, cleaned, run)
    report_jobs = [
        partial(reports.snapshot_report, store, **counts),
        partial(reports.history_sample_report, store),
    ]
    try:
        if not storage.append_history(store, cleaned, now, run):
            storage.backfill_history(store, now)
        report_jobs.append(partial(reports.daytime_report, store, now))
    except storage.NoObservationsError as error:
        logger.warning("No daytime report: %s", error)
    run_together(store.spark, *report_jobs)
    if monitor:
        monitor()
    reports.write_hourly_report(store)


def replay_runs(
    store: Store, raw: DataFrame, run: str, now: datetime | None = None
) -> DataFrame:
    """Replay a backlog in which each ``batch_id`` is one run, and return the run ledger.

    The final state matches executing the runs sequentially in ascending order. They are cleaned in
    one pass and appended in one write. Only the last snapshot is stored, since it would overwrite
    the others.
    """
    storage.append_history(store, clean_observations(raw, per_batch=True), now, run)
    cleaned = store.read(HISTORY_TABLE, run).select(
        CLEANED_OBSERVATIONS_TABLE.schema.names
    )
    n_appended, last_batch_id = cleaned.agg(F.count("*"), F.max("batch_id")).first()
    counts_before = (
        store.read(SNAPSHOT_TABLE).count(),
        store.read(HISTORY_TABLE).count() - n_appended,
    )
    # Write the ledger before replacing the snapshot, so that a restart reports the same counts.
    store.append(RUN_LEDGER_TABLE, _build_run_ledger(raw, cleaned, *counts_before), run)
    storage.replace_snapshot(
        store, cleaned.filter(F.col("batch_id") == last_batch_id), run
    )
    return store.read(RUN_LEDGER_TABLE, run)


def _build_run_ledger(
    raw: DataFrame, cleaned: DataFrame, snapshot_rows: int, history_rows: int
) -> DataFrame:
    """Return per-run counts of raw, cleaned and deleted snapshot rows, and post-run table sizes."""
    rows = raw.select("batch_id", F.lit(False).alias("kept"))
    rows = rows.union(cleaned.select("batch_id", F.lit(True)))
    batch_counts = rows.groupBy("batch_id").agg(
        F.count_if(~F.col("kept")).alias("rows_in"),
        F.count_if("kept").alias("rows_clean"),
        F.max(F.col("kept").cast("long")).alias("snapshots"),
    )
    runs = with_running_totals(
        batch_counts, [], ["batch_id"], ["rows_clean", "snapshots"]
    )
    replaces_snapshot = F.col("rows_clean") > 0
    # A run preceded by n snapshots sees the snapshot written by the run preceded by n - 1.
    previous_snapshots = runs.filter(replaces_snapshot).select(
        (F.col("snapshots_before") + 1).alias("snapshots_before"),
        F.col("rows_clean").alias("found"),
    )
    previous_size = F.coalesce("found", F.lit(snapshot_rows))
    return runs.join(previous_snapshots, "snapshots_before", "left").select(
        "batch_id",
        "rows_in",
        "rows_clean",
        F.when(replaces_snapshot, previous_size).otherwise(0).alias("snapshot_deleted"),
        F.when(replaces_snapshot, F.col("rows_clean"))
        .otherwise(previous_size)
        .alias("snapshot_rows"),
        (F.col("rows_clean_before") + F.col("rows_clean") + history_rows).alias(
            "history_rows"
        ),
    )
