"""A single per-city aggregation shared by several reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache
from threading import Lock
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import first_row, alias_aggregates
from veleta.operators.charts import bar_aggregates, explode_bars
from veleta.operators.extremes import explode_extremes, extreme_aggregates
from veleta.operators.ordering import number_rows
from veleta.operators.summaries import rank_city_counts
from veleta.schemas import CITY, STORAGE_ORDER_COLUMNS
from veleta.session import materialize


class CityTotals:
    """Per-city ``statistics``, ``bars`` and ``extremes``, computed in one scan and materialized.

    Materialization is lazy and thread-safe: it runs once, on first access. ``columns`` are the
    columns returned from the row that holds each extreme.
    """

    def __init__(
        self,
        rows: DataFrame,
        statistics: Mapping[str, Column],
        extremes: Sequence[str],
        bars: Sequence[str] = (),
        columns: Sequence[str] = ("obs_id", CITY),
        order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
    ):
        totals = rows.groupBy(CITY).agg(
            F.count("*").alias("n_rows"),
            first_row(order_by).alias("first"),
            *alias_aggregates(statistics),
            *bar_aggregates(bars),
            *extreme_aggregates(extremes, columns, order_by),
        )
        totals = totals.select("*", "first.*").drop("first")
        self._write = cache(
            lambda: number_rows(totals, order_by) if bars else materialize(totals)
        )
        self._columns, self._writing = columns, Lock()

    @property
    def _table(self) -> DataFrame:
        with self._writing:
            return self._write()

    def statistics(self, names: Iterable[str]) -> DataFrame:
        """Return the named statistics, sorted by city."""
        return self._table.select(CITY, *names).orderBy(CITY)

    def counts(self) -> DataFrame:
        """Return the row count per city, most frequent first."""
        return rank_city_counts(self._table)

    def bars(self, measures: Sequence[str]) -> DataFrame:
        """Return one bar per city and measure; ``pos`` orders the cities by first appearance."""
        return explode_bars(self._table, measures)

    def extremes(self, names: Sequence[str]) -> DataFrame:
        """Return the row that holds each named extreme across all cities."""
        global_extremes = self._table.agg(*[F.min(name).alias(name) for name in names])
        return explode_extremes(global_extremes, names, self._columns)
