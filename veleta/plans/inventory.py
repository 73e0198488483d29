"""Audit queries over a store's tables, for verifying what a run wrote."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.operators.stacking import union_with_label
from veleta.schemas import (
    CITY,
    EVENT_DATE,
    EVENT_TIME,
    HUMIDITY,
    ID_COLUMNS,
    INSERTED_AT,
    NOTE,
    TEMPERATURE,
)
from veleta.sources.store import Store, Table
from veleta.sources.tables import HISTORY_TABLE, MONITOR_LOG_TABLE, SNAPSHOT_TABLE


def history_growth(store: Store, run: str) -> DataFrame:
    """Count history rows per event date without and with ``run``, with the latest insert time."""
    all_rows = store.read(HISTORY_TABLE).select(EVENT_DATE, INSERTED_AT)
    run_rows = store.read(HISTORY_TABLE, run).select(all_rows.columns)
    n_after, n_appended = (
        F.count_if(F.col("part") == part) for part in ("whole", "own")
    )
    return (
        union_with_label("part", {"whole": all_rows, "own": run_rows})
        .groupBy(EVENT_DATE)
        .agg(
            (n_after - n_appended).alias("rows_before"),
            n_appended.alias("rows_appended"),
            n_after.alias("rows_after"),
            F.max(INSERTED_AT).alias("last_insertion"),
        )
    )


def rows_per_city(store: Store) -> DataFrame:
    """Return row and note counts, means and the latest event time per table and city.

    Covers the snapshot, the history and the monitor log.
    """
    columns = (CITY, NOTE, TEMPERATURE, HUMIDITY, EVENT_TIME)
    return (
        _union_tables(
            store, (SNAPSHOT_TABLE, HISTORY_TABLE, MONITOR_LOG_TABLE), columns
        )
        .groupBy("table_name", CITY)
        .agg(
            F.count("*").alias("n_rows"),
            F.count(NOTE).alias("n_noted"),
            F.avg(TEMPERATURE).alias("temperatura_media"),
            F.avg(HUMIDITY).alias("humedad_media"),
            F.max(EVENT_TIME).alias("last_event"),
        )
    )


def rows_per_batch(store: Store) -> DataFrame:
    """Count rows and distinct ids per snapshot and history batch; a mismatch means duplicates."""
    return (
        _union_tables(
            store, (SNAPSHOT_TABLE, HISTORY_TABLE), (*ID_COLUMNS, TEMPERATURE)
        )
        .groupBy("table_name", "batch_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("obs_id").alias("n_ids"),
            F.avg(TEMPERATURE).alias("temperatura_media"),
        )
    )


def _union_tables(
    store: Store, tables: Sequence[Table], columns: Sequence[str]
) -> DataFrame:
    """Union ``columns`` of ``tables``, labelled by ``table_name``; missing columns are null."""

    def project(df: DataFrame) -> DataFrame:
        return df.select(
            *[c if c in df.columns else F.lit(None).alias(c) for c in columns]
        )

    return union_with_label(
        "table_name", {table.name: project(store.read(table)) for table in tables}
    )
