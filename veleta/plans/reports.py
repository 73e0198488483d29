"""Reports: sets of tables that are computed concurrently and written under ``reports/`` in a store.

A table named ``city_summary`` of the ``climate`` report is read with
``read_report(store, "climate", "city_summary")``. Empty input gives typed, empty tables.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.operators import (
    charts,
    cleaning,
    daytime,
    distributions,
    extremes,
    hourly,
    lookups,
    profiling,
    summaries,
)
from veleta.operators.city_totals import CityTotals
from veleta.operators.correlation import correlation_matrix
from veleta.operators.extremes import CLIMATE_EXTREMES, DAYTIME_EXTREMES, WIND_EXTREMES
from veleta.operators.quantiles import describe_column
from veleta.plans.storage import MONITORED_CITY, MONITORED_NOTE, backfill_history
from veleta.schemas import (
    CITY,
    EVENT_ORDER_COLUMNS,
    HUMIDITY,
    NOTE,
    PRESSURE,
    TEMPERATURE,
    WIND,
)
from veleta.session import materialize, run_together
from veleta.sources.store import Store, Table
from veleta.sources.tables import HISTORY_TABLE, MONITOR_LOG_TABLE, SNAPSHOT_TABLE

_POINT_COLUMNS = ("obs_id", CITY, TEMPERATURE, HUMIDITY)


def _table(report: str, name: str) -> Table:
    return Table(f"reports/{report}/{name}")


def write_report(store: Store, report: str, **tables: Callable[[], DataFrame]) -> None:
    """Build and write a report's tables, overwriting their previous versions."""

    def write_table(name: str) -> None:
        store.replace(_table(report, name), tables[name]())

    run_together(store.spark, *[partial(write_table, name) for name in tables])


def _create_counts_row(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    columns = [F.lit(count).cast("long").alias(name) for name, count in counts.items()]
    return spark.range(0, 1, numPartitions=1).select(*columns)


def read_report(store: Store, report: str, name: str) -> DataFrame:
    """Read one table of a report, raising ``LookupError`` if it has not been written."""
    if not store.is_written(_table(report, name)):
        raise LookupError(f"The {report} report in {store.root} has no table {name}")
    return store.read(_table(report, name))


def profile_report(store: Store, raw: DataFrame) -> None:
    """Write the ``profile`` report: a preview, the schema and column statistics of the raw data."""
    write_report(
        store,
        "profile",
        statistics=lambda: profiling.describe_all(raw),
        preview=lambda: lookups.preview(raw),
    )
    statistics = read_report(store, "profile", "statistics")
    write_report(
        store, "profile", columns=lambda: profiling.schema_profile(raw, statistics)
    )


def cleaning_report(store: Store, raw: DataFrame, cleaned: DataFrame) -> None:
    """Write the ``cleaning`` report: null counts before and after, and an audit of all raw rows."""
    write_report(
        store,
        "cleaning",
        null_counts=lambda: profiling.null_counts(raw),
        audit=lambda: cleaning.cleaning_audit(raw, cleaned),
    )


def write_import_report(store: Store, records: DataFrame, appended: DataFrame) -> None:
    """Write the ``import`` report: counts of loaded, invalid, duplicate and appended records."""
    counts = cleaning.cleaning_audit(records, appended).selectExpr(
        "rows_in AS loaded",
        "incomplete + non_numeric AS dropped",
        "duplicate",
        "rows_out AS appended",
    )
    write_report(store, "import", counts=lambda: counts)


def cleaned_reports(store: Store, cleaned: DataFrame) -> None:
    """Write the ``climate``, ``charts`` and ``wind`` reports, sharing one per-city aggregation."""
    totals = CityTotals(
        cleaned,
        summaries.climate_statistics() | summaries.wind_statistics(),
        CLIMATE_EXTREMES + WIND_EXTREMES,
        bars=[TEMPERATURE, WIND, PRESSURE],
    )
    writers = (chart_report, climate_report, wind_report)
    run_together(
        store.spark, *[partial(writer, store, cleaned, totals) for writer in writers]
    )


def climate_report(
    store: Store, cleaned: DataFrame, totals: CityTotals | None = None
) -> None:
    """Write the ``climate`` report: exploratory statistics of one run's cleaned observations."""
    statistics = summaries.climate_statistics()
    totals = totals or CityTotals(cleaned, statistics, CLIMATE_EXTREMES)
    write_report(
        store,
        "climate",
        humidity=lambda: describe_column(cleaned, HUMIDITY),
        city_counts=totals.counts,
        city_summary=lambda: totals.statistics(statistics),
        category_counts=lambda: summaries.category_counts(cleaned),
        extremes=lambda: totals.extremes(CLIMATE_EXTREMES),
        preview=lambda: lookups.preview(cleaned),
    )


def chart_report(
    store: Store, cleaned: DataFrame, totals: CityTotals | None = None
) -> None:
    """Write the ``charts`` report: data for the temperature bar, scatter, histogram and box plots.

    Temperature counts per city are computed once and reused for every distribution.
    """
    points = cleaned.select(*_POINT_COLUMNS)
    counts = materialize(
        cleaned.groupBy(CITY, TEMPERATURE).agg(F.count("*").alias("n"))
    )

    def write_box_plot() -> None:
        ranked = distributions.rank_by_band(counts, weight="n")
        write_report(
            store,
            "charts",
            box_stats=lambda: distributions.box_stats(points, ranked=ranked),
            box_outliers=lambda: distributions.box_outliers(points, ranked=ranked),
        )

    get_bar_means = totals.bars if totals else partial(charts.bar_means, cleaned)
    write_other_charts = partial(
        write_report,
        store,
        "charts",
        bars=lambda: charts.bar_chart(counts, [TEMPERATURE], get_bar_means, weight="n"),
        density=lambda: distributions.density_curve(counts, weight="n"),
        histogram=lambda: distributions.histogram(counts, weight="n"),
        scatter=lambda: charts.scatter_points(points),
    )
    run_together(store.spark, write_box_plot, write_other_charts)


def wind_report(
    store: Store, cleaned: DataFrame, totals: CityTotals | None = None
) -> None:
    """Write the ``wind`` report: wind and pressure per city, with extremes and bar chart data."""
    statistics = summaries.wind_statistics()
    measures = [WIND, PRESSURE]
    totals = totals or CityTotals(cleaned, statistics, WIND_EXTREMES, measures)
    write_report(
        store,
        "wind",
        bars=lambda: charts.bar_chart(cleaned, measures, totals.bars),
        city_summary=lambda: totals.statistics(statistics),
        extremes=lambda: totals.extremes(WIND_EXTREMES),
    )


def history_sample_report(store: Store) -> None:
    """Add the first history rows to the ``wind`` report, as a read-back check after an append."""
    write_report(
        store,
        "wind",
        history_sample=lambda: lookups.history_sample(store.read(HISTORY_TABLE)),
    )


def _snapshot_queries(snapshot: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    return {
        "hottest": lambda: lookups.top_temperatures(snapshot),
        "city": lambda: lookups.filter_city(snapshot),
        "humid": lambda: lookups.filter_humid(snapshot).select(
            "obs_id", CITY, HUMIDITY
        ),
    }


def write_store_report(store: Store) -> None:
    """Write the ``store`` report: history extremes, ordered rows and bars, and snapshot lookups.

    Depends only on the store, and modifies neither the history nor the snapshot.
    """
    history = store.read(HISTORY_TABLE)
    write_report(
        store,
        "store",
        bars=lambda: charts.bar_chart(history, [TEMPERATURE, WIND, PRESSURE]),
        ordered_history=lambda: lookups.ordered_history(history),
        city_records=lambda: extremes.city_records(history),
        history_rows=lambda: profiling.row_count(history),
        **_snapshot_queries(store.read(SNAPSHOT_TABLE)),
    )


def snapshot_report(store: Store, **counts: int) -> None:
    """Write the ``snapshot`` report: standard queries, the annotated row and refresh ``counts``."""
    snapshot = store.read(SNAPSHOT_TABLE)
    is_annotated = (F.col(CITY) == MONITORED_CITY) & (F.col(NOTE) == MONITORED_NOTE)
    write_report(
        store,
        "snapshot",
        **_snapshot_queries(snapshot),
        annotated=lambda: snapshot.filter(is_annotated),
        counts=lambda: _create_counts_row(store.spark, counts),
    )


def daytime_report(store: Store, now: datetime | None = None) -> None:
    """Write the ``daytime`` report: temperature and humidity over the history's daytime hours.

    An empty history is first backfilled from the snapshot; if that is empty too, the report fails.
    The history is scanned twice: to count rows per hour, and to materialize the projection that
    all other tables share.
    """
    history = store.read(HISTORY_TABLE)
    columns = (*EVENT_ORDER_COLUMNS, CITY, TEMPERATURE, HUMIDITY)
    daytime_df = materialize(
        daytime.filter_daytime(daytime.select_history_with_local_time(history)).select(
            *columns
        )
    )
    if daytime_df.isEmpty():
        backfill_history(store, now)
        history = store.read(HISTORY_TABLE)
        daytime_df = materialize(
            daytime.select_daytime_history(history).select(*columns)
        )
    statistics = daytime.daytime_statistics()
    measures = [TEMPERATURE, HUMIDITY]
    totals = CityTotals(
        daytime_df,
        statistics,
        DAYTIME_EXTREMES,
        measures,
        extremes.DAYTIME_COLUMNS,
        EVENT_ORDER_COLUMNS,
    )
    write_report(
        store,
        "daytime",
        bars=lambda: charts.bar_chart(daytime_df, measures, totals.bars),
        city_stats=lambda: totals.statistics(statistics),
        correlation=lambda: correlation_matrix(daytime_df),
        extremes=lambda: totals.extremes(DAYTIME_EXTREMES).drop("measure_value"),
        scatter=lambda: charts.scatter_points(daytime_df.select(*_POINT_COLUMNS)),
        hours=lambda: daytime.hour_distribution(history),
        preview=lambda: lookups.preview(daytime_df, EVENT_ORDER_COLUMNS),
    )


def write_hourly_report(store: Store) -> None:
    """Write the ``hourly`` report: the monitor log by hour of day, with the underlying readings."""
    monitor_log = store.read(MONITOR_LOG_TABLE)
    write_report(
        store,
        "hourly",
        readings=lambda: hourly.hourly_details(monitor_log),
        profile=lambda: hourly.hourly_profile(monitor_log).orderBy("hora"),
        time_range=lambda: profiling.time_range(monitor_log),
    )
    profile = read_report(store, "hourly", "profile")
    write_report(
        store, "hourly", series=lambda: hourly.hourly_temperature_series(profile)
    )
