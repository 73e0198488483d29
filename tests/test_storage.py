from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.samples import with_failing_row, collect_obs_ids, observations, rows_of
from veleta.plans import running_summary, storage
from veleta.schemas import EVENT_TIME, INSERTED_AT, NOTE
from veleta.sources.datasets import read_table
from veleta.sources.store import Store
from veleta.sources.tables import (
    CURRENT_CONDITIONS_TABLE,
    HISTORY_TABLE,
    SNAPSHOT_TABLE,
)

TODAY = datetime(2024, 4, 1)
TOMORROW = datetime(2024, 4, 2)


def test_replace_snapshot_returns_deleted_and_inserted_counts(store, week):
    assert storage.replace_snapshot(store, week) == (0, 9)
    assert storage.replace_snapshot(store, week.filter("obs_id < 3")) == (9, 2)


def test_empty_or_failing_input_preserves_snapshot(store, week):
    storage.replace_snapshot(store, week)
    assert storage.replace_snapshot(store, week.limit(0)) == (0, 0)
    with pytest.raises(PySparkException):
        storage.replace_snapshot(store, with_failing_row(week))
    assert store.read(SNAPSHOT_TABLE).count() == 9


def test_annotate_city_updates_only_first_exact_match_and_is_idempotent(store, week):
    storage.replace_snapshot(store, week.repartition(4))
    modified_counts = [
        storage.annotate_city(store, city) for city in ("Bogotá", "Bogota", "Bogota")
    ]
    assert modified_counts == [0, 1, 0]
    assert collect_obs_ids(store.read(SNAPSHOT_TABLE).filter(F.isnotnull(NOTE))) == [1]
    assert rows_of(store.read(SNAPSHOT_TABLE), *week.columns) == rows_of(week)


def test_update_first_adds_missing_column(store, week):
    storage.replace_snapshot(store, week)
    assert (
        storage.update_first(
            store, SNAPSHOT_TABLE, F.col("ciudad") == "Cairo", {"checked": True}
        )
        == 1
    )
    assert collect_obs_ids(store.read(SNAPSHOT_TABLE).filter("checked")) == [7]


def test_append_history_keeps_duplicates_and_ignores_empty_input(store, week):
    assert storage.append_history(store, week.limit(0)) == 0 and not store.is_written(
        HISTORY_TABLE
    )
    assert [storage.append_history(store, week, now) for now in (TODAY, TOMORROW)] == [
        9,
        9,
    ]
    assert rows_of(store.read(HISTORY_TABLE).groupBy(INSERTED_AT).count()) == [
        (TODAY, 9),
        (TOMORROW, 9),
    ]


def test_date_range_scan_prunes_partitions(store, week, capsys):
    storage.append_history(store, week)
    scan_df = storage.scan_table(
        store, HISTORY_TABLE, ["obs_id"], (date(2024, 1, 2), date(2024, 1, 4))
    )
    assert collect_obs_ids(scan_df) == [3, 4, 5]
    scan_df.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in capsys.readouterr().out


def test_backfill_requires_snapshot_and_is_idempotent(store, week):
    with pytest.raises(storage.NoObservationsError):
        storage.backfill_history(store)
    storage.replace_snapshot(store, week)
    storage.annotate_city(store)
    assert [storage.backfill_history(store, now) for now in (TODAY, TOMORROW)] == [9, 0]
    first_row = rows_of(store.read(HISTORY_TABLE), "obs_id", NOTE, INSERTED_AT)[0]
    assert first_row == (1, storage.MONITORED_NOTE, TODAY)


def test_merge_history_is_idempotent(spark, store, week):
    null_time_df = observations(
        spark, [{"obs_id": 10, EVENT_TIME: None, "humedad": None}]
    )
    storage.append_history(store, week.filter("obs_id < 8"), TODAY)
    for expected_ids in ([8, 9, 10], []):
        merged_df = storage.merge_history(store, week.union(null_time_df), TOMORROW)
        assert collect_obs_ids(merged_df.filter("outcome = 'inserted'")) == expected_ids
    assert rows_of(store.read(HISTORY_TABLE).groupBy(INSERTED_AT).count()) == [
        (TODAY, 7),
        (TOMORROW, 3),
    ]


def test_compact_history_keeps_earliest_duplicate_and_is_idempotent(store, week):
    storage.append_history(
        store, week.withColumn("batch_id", F.lit(2).cast("long")), TOMORROW
    )
    storage.append_history(store, week, TODAY)
    assert [storage.compact_history(store) for _ in range(2)] == [9, 0]
    assert (
        rows_of(store.read(HISTORY_TABLE), "batch_id", INSERTED_AT) == [(1, TODAY)] * 9
    )


def test_upsert_current_conditions_updates_only_on_newer_event_time(spark, store, week):
    def upsert_and_get_outcomes(df):
        return dict(
            rows_of(storage.upsert_current_conditions(store, df), "ciudad", "outcome")
        )

    assert set(upsert_and_get_outcomes(week).values()) == {"inserted"}
    event_times = {
        "Cali": TODAY,
        "Cairo": datetime(2024, 1, 7, 15),
        "London": None,
        "Lima": None,
    }
    updates_df = observations(
        spark,
        [{"ciudad": city, EVENT_TIME: time} for city, time in event_times.items()],
    )
    assert upsert_and_get_outcomes(updates_df) == {
        "Cali": "updated",
        "Lima": "inserted",
    }
    assert upsert_and_get_outcomes(updates_df) == {}
    assert store.read(CURRENT_CONDITIONS_TABLE).count() == 6


def test_batches_are_applied_exactly_once_despite_reordering_and_failure(
    spark, store, odd_dir
):
    history_df, raw_df = (
        read_table(spark, odd_dir, name)
        for name in ("weather_history", "raw_observations")
    )
    baseline_store = Store(spark)
    for target in (store, baseline_store):
        running_summary.initialise_summary(target, history_df)
    running_summary.add_batches(baseline_store, raw_df)

    assert running_summary.add_batches(store, raw_df.filter("batch_id = 35")) == 1
    with pytest.raises(PySparkException):
        running_summary.add_batches(
            store, with_failing_row(raw_df.filter("temperatura = '30.0'"))
        )
    assert [running_summary.add_batches(store, raw_df) for _ in range(2)] == [5, 0]
    assert_same_rows(
        *(
            rows_of(running_summary.read_summary(target))
            for target in (store, baseline_store)
        )
    )
