"""Jobs that clean raw observations and audit the dropped rows."""

from pyspark.sql import DataFrame, SparkSession

from veleta.jobs.context import Run, open_store, read_input
from veleta.operators import cleaning, lookups, profiling
from veleta.operators.stacking import union_with_label
from veleta.plans.reports import write_report
from veleta.plans.runs import store_cleaned
from veleta.schemas import CITY, TEMPERATURE
from veleta.sources.tables import CLEANING_REJECTS_TABLE


def clean_observations(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Write and return typed, enriched observations with invalid and duplicate rows removed.

    Counts of incomplete, non-numeric and duplicate rows are written to the ``cleaning`` report.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run)
    raw = read_input(spark, data_dir, "raw_observations")
    cleaned = store_cleaned(store, raw, run.label)
    write_report(store, "cleaning", audit=lambda: cleaning.cleaning_audit(raw, cleaned))
    return cleaned


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single row counting the incomplete, non-numeric, duplicate and retained raw rows."""
    return cleaning.cleaning_audit(read_input(spark, data_dir, "raw_observations"))


def cleaning_rejects(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Quarantine raw rows rejected by cleaning; each duplicate references the retained row."""
    store = open_store(spark, data_dir, run)
    raw = read_input(spark, data_dir, "raw_observations")
    store.replace(CLEANING_REJECTS_TABLE, cleaning.cleaning_rejects(raw))
    return store.read(CLEANING_REJECTS_TABLE).select(
        "obs_id", CITY, TEMPERATURE, "reason", "kept_obs_id"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each raw column, before and after dropping incomplete rows."""
    return profiling.null_counts(read_input(spark, data_dir, "raw_observations"))


def count_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate snapshot and history rows to help decide when to run compaction."""
    counts = {
        name: cleaning.count_duplicates(read_input(spark, data_dir, name))
        for name in ("weather_snapshot", "weather_history")
    }
    return union_with_label("table_name", counts)


def preview_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five raw observations and the first five cleaned observations."""
    return lookups.preview_stages(read_input(spark, data_dir, "raw_observations"))
