import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.samples import with_failing_row, collect_obs_ids, observations, rows_of
from veleta import schemas
from veleta.sources import store as store_module
from veleta.sources.store import NULL_DATE_PARTITION, Table

UNPARTITIONED_TABLE = Table("plain", schemas.OBSERVATIONS_SCHEMA, key=("obs_id",))
PARTITIONED_TABLE = Table(
    "dated", schemas.OBSERVATIONS_SCHEMA, dated_by=schemas.EVENT_TIME
)


def test_unwritten_table_reads_as_empty_with_schema(store):
    assert store.read(UNPARTITIONED_TABLE).schema == schemas.OBSERVATIONS_SCHEMA
    assert store.read(PARTITIONED_TABLE).dtypes[-1] == ("event_date", "date")
    assert store.read(PARTITIONED_TABLE).isEmpty() and not store.is_written(
        PARTITIONED_TABLE
    )


def test_overwriting_table_from_itself_preserves_snapshot_isolation(store, week):
    store.replace(UNPARTITIONED_TABLE, week)
    previous_df = store.read(UNPARTITIONED_TABLE)
    store.replace(UNPARTITIONED_TABLE, previous_df.filter("obs_id < 3"))
    assert collect_obs_ids(store.read(UNPARTITIONED_TABLE)) == [1, 2]
    assert rows_of(previous_df) == rows_of(week)


@pytest.mark.parametrize("write", ["replace", "append", "upsert"])
def test_failed_write_is_not_committed(store, week, write):
    store.replace(UNPARTITIONED_TABLE, week)
    with pytest.raises(PySparkException, match="made-up failure"):
        getattr(store, write)(
            UNPARTITIONED_TABLE,
            with_failing_row(week.withColumn("temperatura", F.lit(0.0))),
            "again",
        )
    assert rows_of(store.read(UNPARTITIONED_TABLE)) == rows_of(week)
    assert store.runs(UNPARTITIONED_TABLE) == set()


def test_write_with_run_label_is_idempotent(store, week):
    assert [
        store.append(PARTITIONED_TABLE, week, run_label)
        for run_label in ("a-1", "a-1", "b", None)
    ] == [9, 0, 9, 9]
    assert (
        store.read(PARTITIONED_TABLE).count(),
        store.read(PARTITIONED_TABLE, "a-1").count(),
    ) == (27, 9)
    store.consolidate(PARTITIONED_TABLE)
    assert (
        store.append(PARTITIONED_TABLE, week, "b"),
        store.read(PARTITIONED_TABLE).count(),
    ) == (0, 27)


def test_rejects_path_traversal_in_run_label(store, week):
    with pytest.raises(ValueError, match="run label"):
        store.append(UNPARTITIONED_TABLE, week, "../elsewhere")


def test_schema_evolution_fills_missing_columns_with_null(store, week):
    store.append(UNPARTITIONED_TABLE, week.filter("obs_id = 1"))
    store.append(
        UNPARTITIONED_TABLE,
        week.filter("obs_id = 2").withColumn("source", F.lit("manual")),
    )
    store.append(UNPARTITIONED_TABLE, week.filter("obs_id = 3"))
    assert rows_of(store.read(UNPARTITIONED_TABLE), "obs_id", "source") == [
        (1, None),
        (2, "manual"),
        (3, None),
    ]


def test_latest_upsert_wins_before_and_after_compaction(
    spark, store, week, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 2)
    store.replace(UNPARTITIONED_TABLE, week)
    for version in (1, 2, 3):
        updates = [
            {"obs_id": obs_id, "presion": float(version)}
            for obs_id in (1, 10 + version)
        ]
        store.upsert(UNPARTITIONED_TABLE, observations(spark, updates))
        pressures = rows_of(store.read(UNPARTITIONED_TABLE), "obs_id", "presion")
        assert (len(pressures), pressures[:2]) == (
            9 + version,
            [(1, version), (2, 1026)],
        )
    assert len(store.obsolete_folders(UNPARTITIONED_TABLE)) == 4


def test_upsert_requires_primary_key(store, week):
    with pytest.raises(ValueError, match="no key"):
        store.upsert(PARTITIONED_TABLE, week)


def test_null_event_times_are_written_to_separate_partition(spark, store):
    store.append(PARTITIONED_TABLE, observations(spark, [{schemas.EVENT_TIME: None}]))
    assert rows_of(store.read(PARTITIONED_TABLE), "event_date") == [(None,)]
    store.append(PARTITIONED_TABLE, observations(spark, [{}]))
    assert rows_of(store.read(PARTITIONED_TABLE), "event_date") == [
        (None,),
        (date(2024, 1, 1),),
    ]
    assert len(list(Path(store.root).glob("dated/write=*/event_date=*"))) == 2


def test_external_files_are_read_but_never_modified(store, week, tmp_path):
    source_dir = tmp_path / "source"
    week.write.parquet(str(source_dir))
    original_contents = {path: path.read_bytes() for path in source_dir.iterdir()}
    store.adopt(UNPARTITIONED_TABLE, str(source_dir))
    store.upsert(
        UNPARTITIONED_TABLE,
        week.filter("obs_id = 9").withColumn("ciudad", F.lit("Londres")),
    )
    assert rows_of(store.read(UNPARTITIONED_TABLE), "obs_id", "ciudad")[-2:] == [
        (8, "Cairo"),
        (9, "Londres"),
    ]
    store.replace(UNPARTITIONED_TABLE, week.limit(0))
    assert {
        path: path.read_bytes() for path in source_dir.iterdir()
    } == original_contents
    assert all(
        path.startswith(store.root)
        for path in store.obsolete_folders(UNPARTITIONED_TABLE)
    )


def test_date_partitions_can_be_overwritten_and_read_individually(spark, store, week):
    store.append(
        PARTITIONED_TABLE,
        week.union(observations(spark, [{"obs_id": 10, schemas.EVENT_TIME: None}])),
    )
    assert (
        store.replace_dates(PARTITIONED_TABLE, observations(spark, [{"obs_id": 11}]))
        == 1
    )
    assert collect_obs_ids(store.read(PARTITIONED_TABLE)) == list(range(3, 12))
    assert collect_obs_ids(
        store.read(
            PARTITIONED_TABLE, dates=["2024-01-01", NULL_DATE_PARTITION, "2030-01-01"]
        )
    ) == [10, 11]
    assert store.read(PARTITIONED_TABLE, dates=[]).isEmpty()


def test_reads_legacy_commit_files_without_partition_dates(store, week):
    store.append(PARTITIONED_TABLE, week)
    (commit_file,) = Path(store.root).glob("dated/_published/0*")
    legacy_commit_file = commit_file.with_name(f"{commit_file.name}older")
    legacy_commit_file.write_text(
        json.dumps({"schema": json.loads(commit_file.read_text())["schema"]})
    )
    commit_file.unlink()
    (data_dir,) = Path(store.root).glob("dated/write=*")
    data_dir.rename(f"{data_dir}older")
    store.append(PARTITIONED_TABLE, week.filter("obs_id = 1"))
    assert collect_obs_ids(store.read(PARTITIONED_TABLE, dates=["2024-01-01"])) == [
        1,
        1,
        2,
    ]
