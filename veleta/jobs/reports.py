"""Jobs that write a full report from :mod:`veleta.plans.reports` and return its main table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.jobs.context import Run, open_store, read_input
from veleta.operators.cleaning import clean_observations
from veleta.plans import reports, storage
from veleta.plans.runs import store_cleaned
from veleta.schemas import CITY
from veleta.session import run_together
from veleta.sources.tables import HISTORY_TABLE, MONITOR_LOG_TABLE, SNAPSHOT_TABLE


def profile_raw_observations(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Profile the raw feed before cleaning: first rows, schema and per-column statistics."""
    store = open_store(spark, data_dir, run)
    reports.profile_report(store, read_input(spark, data_dir, "raw_observations"))
    return reports.read_report(store, "profile", "statistics")


def city_climate_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean and analyse the feed, and return temperature and humidity statistics per city."""
    run = run or Run()
    store = open_store(spark, data_dir, run)
    raw_df = read_input(spark, data_dir, "raw_observations")
    cleaned_df = store_cleaned(store, raw_df, run.label)
    run_together(
        spark,
        partial(reports.climate_report, store, cleaned_df),
        partial(reports.cleaning_report, store, raw_df, cleaned_df),
    )
    return reports.read_report(store, "climate", "city_summary")


def temperature_chart_tables(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean the feed, write its chart tables and return the box plot statistics."""
    run = run or Run()
    store = open_store(spark, data_dir, run)
    raw_df = read_input(spark, data_dir, "raw_observations")
    reports.chart_report(store, store_cleaned(store, raw_df, run.label))
    return reports.read_report(store, "charts", "box_stats")


def wind_pressure_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Clean the feed, append it to the history and compare wind and pressure across its cities.

    ``history_rows`` is each city's row count in the history after the append.
    """
    run = run or Run()
    store = open_store(spark, data_dir, run, HISTORY_TABLE)
    cleaned_df = clean_observations(read_input(spark, data_dir, "raw_observations"))
    storage.append_history(store, cleaned_df, run.stamp, run.label)
    run_together(
        spark,
        partial(reports.wind_report, store, store.read(HISTORY_TABLE, run.label)),
        partial(reports.history_sample_report, store),
    )
    history_counts = (
        store.read(HISTORY_TABLE).groupBy(CITY).agg(F.count("*").alias("history_rows"))
    )
    return reports.read_report(store, "wind", "city_summary").join(history_counts, CITY)


def daytime_history_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Analyse the history's daytime hours and return temperature and humidity ranges per city."""
    run = run or Run()
    store = open_store(spark, data_dir, run, HISTORY_TABLE, SNAPSHOT_TABLE)
    reports.daytime_report(store, run.stamp)
    return reports.read_report(store, "daytime", "city_stats")


def hourly_monitor_report(
    spark: SparkSession, data_dir: str, run: Run | None = None
) -> DataFrame:
    """Analyse the monitor log by UTC hour of day and return the means and count per hour."""
    store = open_store(spark, data_dir, run, MONITOR_LOG_TABLE)
    reports.write_hourly_report(store)
    return reports.read_report(store, "hourly", "profile")
