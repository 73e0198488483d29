"""Exact descriptive statistics for groups of any size.

Quartiles are interpolated linearly at position ``p * (n - 1)`` of the sorted values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import count_rows, varies
from veleta.operators.ordering import with_running_totals
from veleta.operators.skew import MAX_GROUP_ROWS, apply_by_group_size
from veleta.schemas import CITY, MEASURE_COLUMNS

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}


def value_counts(
    df: DataFrame, column: str, by: Sequence[str] = (), weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct ``value`` with its count ``n``, which is 0 for null.

    Counts are aggregated map-side and the value is part of the shuffle key, so a skewed group is
    reduced to its distinct values and distributed across all tasks. ``weight`` names a column of
    pre-aggregated counts.
    """
    n = count_rows(F.isnotnull(column), weight)
    return df.groupBy(*by, F.col(column).alias("value")).agg(n.alias("n"))


def rank_values(
    counts: DataFrame, by: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """Add ``n_before``, the cumulative count of preceding values, and group totals to value counts.

    If a value can appear in several rows, ``ties`` names the tie-breaker columns.
    """
    weighted = counts.withColumn("mass", F.zeroifnull(F.col("value") * F.col("n")))
    return with_running_totals(weighted, by, ["value", *ties], ["n", "mass"])


def value_at(position: Column) -> Column:
    """Return an aggregate that interpolates ranked values at a 0-based, possibly fractional position."""
    lower = F.max(F.when(F.col("n_before") <= F.floor(position), F.col("value")))
    upper = F.max(F.when(F.col("n_before") <= F.ceil(position), F.col("value")))
    return lower + F.max(position % 1) * (upper - lower)


def ranked_statistics() -> list[Column]:
    """Return aggregates over ranked values: count, mean, sample stddev, min, quartiles and max."""
    n = F.zeroifnull(F.sum("n"))
    mean = F.try_divide("mass_total", "n_total")
    deviation = F.col("value") - mean
    variance = F.try_divide(F.sum(F.col("n") * deviation * deviation), n - 1)
    return [
        n.alias("n_values"),
        F.max(mean).alias("mean"),
        F.when(varies("value"), F.sqrt(variance)).when(n > 1, 0.0).alias("std"),
        F.min("value").alias("minimum"),
        *ranked_quartiles(),
        F.max("value").alias("maximum"),
    ]


def ranked_quartiles() -> list[Column]:
    """Return aggregates for the three quartiles of ranked values."""
    return [
        value_at((F.col("n_total") - 1) * p).alias(name)
        for name, p in QUARTILES.items()
    ]


def describe_column(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_values``, ``mean``, ``std``, ``minimum``, quartiles and ``maximum`` for one column.

    Returns one row per ``by`` group, or a single row if ``by`` is empty. Groups with only null
    values are kept, with a count of 0.
    """
    return (
        rank_values(value_counts(df, column, by), by)
        .groupBy(*by)
        .agg(*ranked_statistics())
    )


def describe_measures(
    df: DataFrame,
    by: Sequence[str] = (CITY,),
    measures: Sequence[str] = MEASURE_COLUMNS,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Compute the :func:`describe_column` statistics for every group and ``measure``."""

    def describe_small_groups(rows: DataFrame) -> DataFrame:
        # Repartition first: map-side aggregation does not reduce shuffle size for collect_list.
        sorted_lists = [
            F.sort_array(F.collect_list(name)).alias(name) for name in measures
        ]
        wide = rows.repartition(*by).groupBy(*by).agg(*sorted_lists)
        return _describe_sorted_lists(
            wide.unpivot(list(by), list(measures), "measure", "values")
        )

    def describe_large_groups(rows: DataFrame) -> DataFrame:
        unpivoted = rows.unpivot(list(by), list(measures), "measure", "reading")
        return describe_column(unpivoted, "reading", [*by, "measure"])

    return apply_by_group_size(
        df.select(*by, *measures),
        by,
        describe_small_groups,
        describe_large_groups,
        max_group_rows,
    )


def _describe_sorted_lists(df: DataFrame) -> DataFrame:
    """Replace the sorted array column ``values`` with its summary statistics."""
    values, n = F.col("values"), F.size("values")
    minimum = F.get(values, 0)
    maximum = F.get(values, n - 1)

    def quantile(p: float) -> Column:
        position = (n - 1) * p
        lower = F.get(values, F.floor(position).cast("int"))
        upper = F.get(values, F.ceil(position).cast("int"))
        return lower + (position % 1) * (upper - lower)

    total = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
    sum_of_squares = F.aggregate(
        values, F.lit(0.0), lambda acc, x: acc + (x - F.col("mean")) ** 2
    )
    with_mean = df.withColumns(
        {"n_values": n.cast("long"), "mean": F.try_divide(total, n)}
    )
    return with_mean.withColumns(
        {
            "std": F.when(minimum < maximum, F.sqrt(sum_of_squares / (n - 1))).when(
                n > 1, 0.0
            ),
            "minimum": minimum,
            **{name: quantile(p) for name, p in QUARTILES.items()},
            "maximum": maximum,
        }
    ).drop("values")
