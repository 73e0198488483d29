import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.samples import collect_obs_ids, raw_observations, rows_of
from veleta.operators import cleaning, lookups, profiling
from veleta.sources.datasets import read_table

# Synthetic rows, most of them intentionally invalid or duplicated.
DIRTY_ROWS = [
    ("Bogota", "20.5", "70", "nubes"),
    ("Bogota", "20.5", "70", "nubes"),
    ("Bogota", "20.50", "70.0", "nubes"),
    (None, "15", "60", "nubes"),
    ("Cali", None, "60", "nubes"),
    ("Cali", "26", "60", None),
    ("Cali", "abc", "60", "nubes"),
    ("Cali", "26", "n/a", "nubes"),
    ("Cali", "26", None, "nubes"),
    ("Cairo", "NaN", "20", "nubes"),
]


@pytest.fixture(scope="module")
def dirty(spark):
    columns = ("ciudad", "temperatura", "humedad", "descripcion_clima")
    return raw_observations(spark, [dict(zip(columns, row)) for row in DIRTY_ROWS])


def test_each_cleaning_step_drops_expected_rows(dirty):
    complete_df = cleaning.drop_incomplete(dirty)
    numeric_df = cleaning.coerce_numeric(complete_df)
    assert collect_obs_ids(complete_df) == [1, 2, 3, 7, 8, 9, 10]
    assert collect_obs_ids(numeric_df) == [1, 2, 3, 8, 9]
    assert rows_of(cleaning.count_duplicates(numeric_df)) == [(3,)]
    assert collect_obs_ids(cleaning.drop_duplicate_rows(numeric_df)) == [1, 8]


def test_cleaned_rows_are_typed_and_enriched(dirty):
    columns = (
        "obs_id",
        "temperatura",
        "humedad",
        "dia_semana",
        "categoria_temperatura",
    )
    assert rows_of(cleaning.clean_observations(dirty), *columns) == [
        (1, 20.5, 70.0, "Lunes", "Templado"),
        (8, 26.0, None, "Lunes", "Cálido"),
    ]


def test_keeps_empty_strings_and_deduplicates_signed_zeros(spark):
    empty_fields = {"ciudad": "", "descripcion_clima": ""}
    raw_df = raw_observations(
        spark, [{**empty_fields, "temperatura": t} for t in ("-0.0", "0")]
    )
    assert collect_obs_ids(cleaning.clean_observations(raw_df)) == [1]
    assert rows_of(cleaning.cleaning_rejects(raw_df), "obs_id", "kept_obs_id") == [
        (2, 1)
    ]


def test_per_batch_deduplicates_within_each_batch(spark):
    raw_df = raw_observations(spark, [{"batch_id": batch_id} for batch_id in (2, 1, 1)])
    assert rows_of(cleaning.clean_observations(raw_df), "obs_id", "batch_id") == [
        (1, 2)
    ]
    assert collect_obs_ids(cleaning.clean_observations(raw_df, per_batch=True)) == [
        1,
        2,
    ]


def test_audit_accounts_for_every_row(dirty):
    assert rows_of(cleaning.cleaning_audit(dirty)) == [(10, 3, 2, 3, 2)]


def test_rejects_include_reason_and_kept_obs_id(dirty, as_if_large):
    assert rows_of(
        cleaning.cleaning_rejects(dirty), "obs_id", "reason", "kept_obs_id"
    ) == [
        (2, "duplicate", 1),
        (3, "duplicate", 1),
        (4, "incomplete", None),
        (5, "incomplete", None),
        (6, "incomplete", None),
        (7, "non_numeric", None),
        (9, "duplicate", 8),
        (10, "non_numeric", None),
    ]


def test_non_numeric_values_are_not_counted_as_null(dirty):
    assert rows_of(profiling.null_counts(dirty).filter("nulls_before > 0")) == [
        ("ciudad", 1, 0),
        ("descripcion_clima", 1, 0),
        ("humedad", 1, 1),
        ("temperatura", 1, 0),
    ]


def test_every_input_row_is_either_cleaned_or_rejected(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_observations").repartition(7)
    cleaned_df = cleaning.clean_observations(raw_df)
    rejected_df = cleaning.cleaning_rejects(raw_df)
    assert sorted(
        collect_obs_ids(cleaned_df) + collect_obs_ids(rejected_df)
    ) == collect_obs_ids(raw_df)


def test_cleaning_is_idempotent(spark, odd_dir):
    cleaned_df = cleaning.clean_observations(
        read_table(spark, odd_dir, "raw_observations")
    )
    assert_same_rows(
        rows_of(cleaning.clean_observations(cleaned_df)), rows_of(cleaned_df)
    )


def test_cleaned_preview_skips_long_run_of_duplicates(spark):
    raw_df = raw_observations(
        spark, [{}] * 1500 + [{"temperatura": str(t)} for t in range(9)]
    )
    preview_df = lookups.preview_stages(raw_df)
    assert collect_obs_ids(preview_df.filter(F.col("stage") == "raw")) == [
        1,
        2,
        3,
        4,
        5,
    ]
    assert collect_obs_ids(preview_df.filter(F.col("stage") == "cleaned")) == [
        1,
        1501,
        1502,
        1503,
        1504,
    ]


def test_identical_invalid_rows_do_not_skew_partitions(spark, as_if_large):
    rows = [{"temperatura": str(i % 700) if i % 3 else "n/a"} for i in range(3_000)]
    rejected_df = cleaning.cleaning_rejects(
        raw_observations(spark, rows).repartition(6)
    )
    non_numeric_count = F.count_if(F.col("reason") == "non_numeric")
    partition_counts = [
        n
        for _, n in rows_of(
            rejected_df.groupBy(F.spark_partition_id()).agg(non_numeric_count)
        )
    ]
    assert sum(partition_counts) == 1_000 and max(partition_counts) < 300
