"""Snapshot and history table writes: replace, append, update, merge, backfill and compact."""

import operator
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import last_row
from veleta.functions.times import utc_literal
from veleta.operators.cleaning import (
    enrich,
    deduplicate_with_counts,
    filter_valid_observations,
)
from veleta.operators.lookups import find_first
from veleta.schemas import (
    CITY,
    DATA_COLUMNS,
    EVENT_DATE,
    EVENT_TIME,
    ID_COLUMNS,
    INSERTED_AT,
    NOTE,
    OBSERVATION_KEY,
    STORAGE_ORDER_COLUMNS,
)
from veleta.session import cached, is_broadcastable, materialize
from veleta.sources.store import Store, Table, format_date_partition
from veleta.sources.tables import (
    CURRENT_CONDITIONS_TABLE,
    HISTORY_TABLE,
    SNAPSHOT_TABLE,
)

# The monitored city, and the note set on its first snapshot row.
MONITORED_CITY = "Bogota"
MONITORED_NOTE = "Condiciones monitoreadas"

# A date partition spread over this many writes is compacted by the next batch that touches it.
MAX_WRITES_PER_DATE = 16


class NoObservationsError(LookupError):
    """Raised when the history and the snapshot are both empty."""


class ReplaceResult(NamedTuple):
    deleted: int
    inserted: int


def scan_table(
    store: Store,
    table: Table,
    columns: Sequence[str] | None = None,
    days: tuple[date, date] | None = None,
) -> DataFrame:
    """Read a table, optionally limited to ``columns`` and the inclusive date range ``days``."""
    df = store.read(table)
    if days:
        df = df.filter(F.col(EVENT_DATE).between(*days))
    return df.select(*columns) if columns else df


def replace_snapshot(
    store: Store, cleaned: DataFrame, run: str | None = None
) -> ReplaceResult:
    """Overwrite the snapshot. Empty input or a repeated ``run`` is a no-op."""
    previous_df = store.read(SNAPSHOT_TABLE)
    inserted = store.replace_unless_empty(SNAPSHOT_TABLE, cleaned, run)
    return ReplaceResult(previous_df.count() if inserted else 0, inserted)


def append_history(
    store: Store,
    cleaned: DataFrame,
    now: datetime | None = None,
    run: str | None = None,
) -> int:
    """Append all rows, including duplicates, with one insertion timestamp; return the row count."""
    return store.append(
        HISTORY_TABLE, cleaned.withColumn(INSERTED_AT, utc_literal(now)), run
    )


def backfill_history(store: Store, now: datetime | None = None) -> int:
    """Copy the snapshot into the history if the history is empty; return the copied row count."""
    if not store.read(HISTORY_TABLE).isEmpty():
        return 0
    copied_count = append_history(store, store.read(SNAPSHOT_TABLE), now)
    if not copied_count:
        raise NoObservationsError(
            f"The history and the snapshot in {store.root} are both empty"
        )
    return copied_count


def update_first(
    store: Store,
    table: Table,
    where: Column,
    values: Mapping[str, object],
    order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
    run: str | None = None,
) -> int:
    """Set ``values`` on the first matching row of a keyed table, adding any missing columns.

    Returns 1, or 0 if no row matches or the row already has those values. Only that row is written.
    """
    updates = {name: F.lit(value) for name, value in values.items()}
    first_match_df = find_first(store.read(table), where, order_by)
    equality_checks = [
        (
            F.col(name).eqNullSafe(value)
            if name in first_match_df.columns
            else F.lit(False)
        )
        for name, value in updates.items()
    ]
    updated_df = first_match_df.filter(
        ~reduce(operator.and_, equality_checks)
    ).withColumns(updates)
    return store.upsert(table, updated_df, run)


def annotate_city(
    store: Store,
    city: str = MONITORED_CITY,
    note: str = MONITORED_NOTE,
    order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
    run: str | None = None,
) -> int:
    """Set a note on a city's first snapshot row; return the number of rows modified."""
    return update_first(
        store, SNAPSHOT_TABLE, F.col(CITY) == city, {NOTE: note}, order_by, run
    )


def latest_per_city(
    rows: DataFrame, order_by: Sequence[str] = (EVENT_TIME, "obs_id")
) -> DataFrame:
    """Return each city's latest row by ``order_by`` (batch or streaming); null times sort first."""
    latest_df = rows.groupBy(CITY).agg(last_row(order_by, rows.columns).alias("row"))
    return latest_df.select(*[f"row.{name}" for name in rows.columns])


def upsert_current_conditions(store: Store, cleaned: DataFrame) -> DataFrame:
    """Upsert each city's latest row if the city is new or its event time is strictly later.

    Returns the changed rows with an ``outcome`` of ``inserted`` or ``updated``.
    """
    existing_df = store.read(CURRENT_CONDITIONS_TABLE).select(
        CITY, F.struct(EVENT_TIME).alias("held_time")
    )
    # Struct comparison treats a null timestamp as the oldest value.
    is_newer = F.struct(EVENT_TIME) > F.col("held_time")
    changes_df = materialize(
        latest_per_city(cleaned.select(*ID_COLUMNS, *DATA_COLUMNS))
        .join(existing_df, CITY, "left")
        .withColumn(
            "outcome",
            F.when(F.isnull("held_time"), "inserted").when(is_newer, "updated"),
        )
        .filter(F.isnotnull("outcome"))
        .drop("held_time")
    )
    store.upsert(CURRENT_CONDITIONS_TABLE, changes_df.drop("outcome"))
    return changes_df


def get_affected_dates(table: Table, rows: DataFrame) -> list[str] | None:
    """Return the date partitions that ``rows`` map to, or ``None`` if the table has no date column."""
    if not table.dated_by:
        return None
    return [
        day
        for (day,) in rows.select(format_date_partition(F.col(table.dated_by)))
        .distinct()
        .collect()
    ]


def find_missing_rows(
    existing_df: DataFrame, rows: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return one of ``rows`` per ``on`` key missing from ``existing_df``, using null-safe equality.

    For a small batch, a broadcast semi join first filters the existing rows to the batch's keys,
    which avoids shuffling the whole table.
    """
    join_key = F.struct(*on)
    # Drop all-null keys: rows that predate these columns would all be shuffled to one task.
    existing_keys = existing_df.filter(
        reduce(operator.or_, map(F.isnotnull, on))
    ).select(join_key.alias("_held"))
    incoming_keys = rows.select(*on).distinct()
    if is_broadcastable(incoming_keys):
        existing_keys = existing_keys.join(
            F.broadcast(incoming_keys), F.col("_held") == join_key, "left_semi"
        )
    return rows.dropDuplicates(list(on)).join(
        existing_keys, join_key == F.col("_held"), "left_anti"
    )


def insert_missing(
    store: Store,
    table: Table,
    rows: DataFrame,
    on: Sequence[str],
    complete: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> int:
    """Apply ``complete`` to the result of :func:`find_missing_rows`, append it and return the count.

    The call is idempotent, so the table itself serves as a stream's deduplication state, with no
    time limit. ``rows`` is computed once, and only its date partitions are read or compacted.
    """
    if not store.is_written(table):
        return store.append(table, complete(rows.dropDuplicates(list(on))))
    with cached(rows):
        dates = get_affected_dates(table, rows)
        new_df = complete(find_missing_rows(store.read(table, dates=dates), rows, on))
        write_counts = store.writes_per_date(table)
        if dates_to_compact := [
            day
            for day in dates or ()
            if write_counts.get(day, 0) >= MAX_WRITES_PER_DATE
        ]:
            return (
                0
                if new_df.isEmpty()
                else store.append_compacting(table, new_df, dates_to_compact)
            )
        return store.append(table, new_df)


def merge_history(
    store: Store, raw: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Clean observations and append those that are not yet in the history.

    Returns every cleaned row with its ``outcome``, ``stored_copies`` (the number of matches before
    the merge) and ``stored_obs_id`` (the first match). A single aggregation both deduplicates the
    new rows and matches them to stored rows, so heavy duplication is reduced before the shuffle.
    """
    existing_df = store.read(
        HISTORY_TABLE, dates=get_affected_dates(HISTORY_TABLE, raw)
    )
    combined_df = filter_valid_observations(raw).unionByName(
        existing_df.select(
            *DATA_COLUMNS, F.struct(*STORAGE_ORDER_COLUMNS).alias("stored")
        ),
        allowMissingColumns=True,
    )
    matched_df = materialize(
        combined_df.groupBy(*OBSERVATION_KEY)
        .agg(
            *[F.min_by(name, "obs_id").alias(name) for name in ID_COLUMNS],
            F.count("stored").alias("stored_copies"),
            F.min("stored")["obs_id"].alias("stored_obs_id"),
        )
        .filter(F.isnotnull("obs_id"))
    )
    is_new = F.col("stored_copies") == 0
    append_history(
        store, enrich(matched_df.filter(is_new).select(*ID_COLUMNS, *DATA_COLUMNS)), now
    )
    return matched_df.withColumn(
        "outcome", F.when(is_new, "inserted").otherwise("already_stored")
    )


def compact_history(store: Store) -> int:
    """Deduplicate the history, keeping each first occurrence; return the number of rows removed.

    ``n_copies`` records how many stored rows each remaining row represents.
    """
    history_df = store.read(HISTORY_TABLE).drop(EVENT_DATE, "n_copies")
    store.replace(
        HISTORY_TABLE, deduplicate_with_counts(history_df, STORAGE_ORDER_COLUMNS)
    )
    return history_df.count() - store.read(HISTORY_TABLE).count()
