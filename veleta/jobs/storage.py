"""Jobs that maintain the stored snapshot, history and running summary."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta import schemas
from veleta.jobs.context import (
    SEED_INPUTS,
    Run,
    open_partitioned_history,
    open_store,
    read_input,
)
from veleta.operators import profiling
from veleta.operators.cleaning import clean_latest_observations, clean_observations
from veleta.operators.stacking import union_with_label
from veleta.plans import inventory, running_summary, runs, storage
from veleta.schemas import CITY, EVENT_TIME, INSERTED_AT, NOTE, PRESSURE, WIND
from veleta.sources.tables import (
    CURRENT_CONDITIONS_TABLE,
    HISTORY_TABLE,
    SNAPSHOT_TABLE,
)

logger = logging.getLogger(__name__)


def refresh_snapshot(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Overwrite the snapshot with the cleaned observations, annotate it and return it as stored.

    Row counts and the results of the predefined queries are written to the ``snapshot`` report.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run, SNAPSHOT_TABLE)
    runs.refresh_snapshot(store, _read_cleaned_observations(spark, data_dir), run.label)
    return store.read(SNAPSHOT_TABLE)


def annotate_first_match(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Annotate the monitored city's first snapshot row; return all notes with a modified flag."""
    run = run or Run()
    store = open_store(spark, data_dir, run, SNAPSHOT_TABLE)
    logger.info(
        "Modified %d snapshot rows", storage.annotate_city(store, run=run.label)
    )
    # The update wrote at most one row, so it is safe to broadcast.
    modified_df = store.read(SNAPSHOT_TABLE, run.label).select(
        "obs_id", F.lit(True).alias("modified")
    )
    notes_df = store.read(SNAPSHOT_TABLE).select("obs_id", CITY, NOTE)
    return notes_df.join(F.broadcast(modified_df), "obs_id", "left").fillna(
        False, "modified"
    )


def append_history(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Append the cleaned observations to the history and return its growth per event date."""
    run = run or Run()
    store = open_partitioned_history(spark, data_dir, run)
    storage.append_history(
        store, _read_cleaned_observations(spark, data_dir), run.stamp, run.label
    )
    return inventory.history_growth(store, run.label)


def backfill_history(
    spark: SparkSession, data_dir: str, run: Run | None = None, days: int = 2
) -> DataFrame:
    """Seed an empty history from the snapshot and return the history.

    Every daily run performs this check; the job repeats it for ``days`` days starting at the run
    timestamp. Only the first iteration finds the history empty.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run, SNAPSHOT_TABLE)
    for run_time in (run.stamp + timedelta(days=day) for day in range(days)):
        rows_copied = storage.backfill_history(store, run_time)
        logger.info("Copied %d rows to the history at %s", rows_copied, run_time)
    return store.read(HISTORY_TABLE).select(schemas.HISTORY_SCHEMA.names)


def merge_new_history(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Insert only new cleaned observations into the history and return each row's merge outcome."""
    run = run or Run()
    store = open_store(spark, data_dir, run, HISTORY_TABLE)
    raw_df = read_input(spark, data_dir, "raw_observations")
    merged_df = storage.merge_history(store, raw_df, run.stamp)
    return merged_df.select(
        "obs_id", CITY, EVENT_TIME, "outcome", "stored_copies", "stored_obs_id"
    )


def compact_history(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Deduplicate the history to one row per observation and return it with copy counts."""
    store = open_store(spark, data_dir, run, HISTORY_TABLE)
    logger.info(
        "Removed %d duplicates from the history", storage.compact_history(store)
    )
    return store.read(HISTORY_TABLE).select(*schemas.HISTORY_SCHEMA.names, "n_copies")


def upsert_latest_snapshot(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Upsert each city's current conditions; cities missing from the run are marked ``kept``."""
    store = open_store(spark, data_dir, run)
    if not store.is_written(CURRENT_CONDITIONS_TABLE):
        snapshot = read_input(spark, data_dir, "weather_snapshot").drop(NOTE)
        store.replace(CURRENT_CONDITIONS_TABLE, storage.latest_per_city(snapshot))
    latest_df = clean_latest_observations(
        read_input(spark, data_dir, "raw_observations")
    )
    changes_df = storage.upsert_current_conditions(store, latest_df)
    current_df = store.read(CURRENT_CONDITIONS_TABLE)
    outcomes_df = current_df.join(
        changes_df.select(CITY, "outcome"), CITY, "left"
    ).fillna("kept", "outcome")
    return outcomes_df.select(*current_df.columns, "outcome")


def incremental_city_summary(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Add new raw batches to the all-time city summary; the history is read only to seed it."""
    store = open_store(spark, data_dir, run)
    running_summary.initialise_summary(
        store, read_input(spark, data_dir, "weather_history")
    )
    batches_added = running_summary.add_batches(
        store, read_input(spark, data_dir, "raw_observations")
    )
    logger.info("Added %d batches to the city summary", batches_added)
    return running_summary.read_summary(store)


def scan_history_days(
    spark: SparkSession,
    data_dir: str,
    run: Run | None = None,
    days: tuple[date, date] = (date(2024, 2, 24), date(2024, 3, 1)),
) -> DataFrame:
    """Read wind and pressure for an inclusive UTC event date range, using partition pruning."""
    columns = ("obs_id", CITY, WIND, PRESSURE, EVENT_TIME, INSERTED_AT)
    return storage.scan_table(
        open_partitioned_history(spark, data_dir, run), HISTORY_TABLE, columns, days
    )


def store_inventory(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Return the row count and event-time range of the snapshot, history and monitor log.

    Tables that have not been written yet are included.
    """
    store = open_store(spark, data_dir, run, *SEED_INPUTS)
    table_stats = {
        name: profiling.time_range(store.read(table))
        for table, name in SEED_INPUTS.items()
    }
    return union_with_label("table_name", table_stats)


def _read_cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(read_input(spark, data_dir, "raw_observations"))
