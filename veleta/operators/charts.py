"""Data for bar charts and scatter plots, ready to render with any plotting tool."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.conventions import Conventions
from veleta.functions.aggregates import first_row
from veleta.functions.labels import value_label
from veleta.operators.bootstrap import measure_confidence
from veleta.operators.ordering import number_rows
from veleta.schemas import CITY, HUMIDITY, STORAGE_ORDER_COLUMNS, TEMPERATURE
from veleta.session import materialize, run_together


def with_value_labels(
    df: DataFrame,
    column: str,
    digits: int = 1,
    suffix: str | None = None,
    units: str | None = None,
) -> DataFrame:
    """Add ``<column>_label``: the value formatted with fixed decimals and its unit."""
    units = units or Conventions.of(df.sparkSession).units
    return df.withColumn(
        f"{column}_label", value_label(F.col(column), digits, suffix, units)
    )


def bar_means(
    df: DataFrame,
    measures: Sequence[str],
    by: str = CITY,
    order_by: Sequence[str] = STORAGE_ORDER_COLUMNS,
) -> DataFrame:
    """Return the mean per group and ``measure``; ``pos`` orders the groups by first appearance."""
    groups = df.groupBy(by).agg(
        *bar_aggregates(measures), first_row(order_by).alias("first")
    )
    return explode_bars(
        number_rows(groups.select(by, *measures, "first.*"), order_by), measures, by
    )


def bar_aggregates(measures: Sequence[str]) -> list[Column]:
    """Build one aggregate per measure: a struct of its non-null count and its mean."""
    return [
        F.struct(F.count(name).alias("n_values"), F.avg(name).alias("mean")).alias(name)
        for name in measures
    ]


def explode_bars(
    aggregated_df: DataFrame, measures: Sequence[str], by: str = CITY
) -> DataFrame:
    """Unpivot :func:`bar_aggregates` results to one row per group and measure; requires ``pos``."""
    bars = aggregated_df.unpivot([by, "pos"], list(measures), "measure", "bar")
    return bars.select("measure", by, "pos", "bar.*")


def bar_chart(
    df: DataFrame,
    measures: Sequence[str],
    means_fn: Callable[[Sequence[str]], DataFrame] | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Return the per-city :func:`bar_means` with labels and 95% confidence intervals.

    If ``means_fn`` is given, it supplies the means instead; ``df`` can then hold pre-aggregated
    values with their counts in the ``weight`` column.
    """
    intervals = measure_confidence(df, measures, weight).drop("n_rows", "mean")
    bars, error_bars = run_together(
        df.sparkSession,
        partial(means_fn or partial(bar_means, df), measures),
        partial(materialize, intervals),
    )
    suffix = Conventions.of(df.sparkSession).suffix
    unit = F.coalesce(
        *[F.when(F.col("measure") == name, suffix(name)) for name in measures]
    )
    label = F.concat(value_label(F.col("mean"), suffix=""), unit)
    return bars.join(error_bars, [CITY, "measure"], "left").withColumn("label", label)


def scatter_points(df: DataFrame, x: str = TEMPERATURE, y: str = HUMIDITY) -> DataFrame:
    """Return the rows where both measures are non-null, with a label column for each measure."""
    points = df.filter(F.isnotnull(x) & F.isnotnull(y))
    conventions = Conventions.of(df.sparkSession)
    for measure in (x, y):
        points = with_value_labels(points, measure, suffix=conventions.suffix(measure))
    return points


def scatter_grid(
    df: DataFrame, degrees: int = 1, humidity_points: int = 5
) -> DataFrame:
    """Count points and distinct cities in each cell of a temperature-humidity grid."""
    return (
        scatter_points(df)
        .groupBy(
            (F.floor(F.floor(TEMPERATURE) / degrees) * degrees).alias(
                "temperatura_from"
            ),
            (F.floor(F.floor(HUMIDITY) / humidity_points) * humidity_points).alias(
                "humedad_from"
            ),
        )
        .agg(F.count("*").alias("n_points"), F.count_distinct(CITY).alias("n_cities"))
    )


def scatter_sample(df: DataFrame, per_city: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``per_city`` points per city, with the city total in ``city_points``.

    The sample takes the lowest id hashes, so it is deterministic regardless of row order. Spark
    applies the rank limit within each task, so a skewed city is reduced before the shuffle.
    """
    points = scatter_points(df).select(
        *STORAGE_ORDER_COLUMNS, CITY, TEMPERATURE, HUMIDITY
    )
    id_hash = F.xxhash64(F.lit(seed), *STORAGE_ORDER_COLUMNS)
    window = Window.partitionBy(CITY).orderBy(id_hash, *STORAGE_ORDER_COLUMNS)
    ranked = points.withColumn("_draw", F.row_number().over(window))
    totals = points.groupBy(CITY).agg(F.count("*").alias("city_points"))
    sample = ranked.filter(F.col("_draw") <= per_city).join(totals, CITY)
    return sample.select("obs_id", CITY, TEMPERATURE, HUMIDITY, "city_points")
