"""Statistics for histograms, density curves and box plots.

``weight`` names a frequency weight column: the number of observations each row represents. It lets
all three charts share one table of value counts.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.conventions import Conventions
from veleta.functions.aggregates import count_rows
from veleta.functions.bands import band_order, temperature_category
from veleta.functions.numbers import number_array
from veleta.operators.quantiles import (
    QUARTILES,
    rank_values,
    ranked_quartiles,
    value_counts,
)
from veleta.schemas import BIGINT, CATEGORY, DOUBLE, INT, TEMPERATURE, build_schema
from veleta.session import create_empty_df

# Tukey fences lie this many interquartile ranges beyond the quartiles.
IQR_MULTIPLIER = 1.5
# An outlier must exceed a fence by more than this, so rounding cannot flag a value on the fence.
FENCE_TOLERANCE = 1e-9
# Beyond this many bandwidths, a Gaussian kernel underflows to exactly zero in double precision.
_KERNEL_CUTOFF = 39


def _min_double_at_or_above(edge: Fraction) -> float:
    """Return the smallest double whose shortest decimal representation is at least ``edge``."""
    nearest = float(edge)
    return (
        nearest
        if Fraction(repr(nearest)) >= edge
        else math.nextafter(nearest, math.inf)
    )


def histogram(
    df: DataFrame, column: str = TEMPERATURE, bins: int = 5, weight: str | None = None
) -> DataFrame:
    """Return the edges and counts of equal-width bins from the column's minimum to its maximum.

    Each bin includes its lower edge, and the last also includes its upper edge. Edges are computed
    exactly, so rounding never puts a value on an edge in the wrong bin. Empty bins have count 0, a
    constant column uses its value +/- 0.5 as the range, and a column with no values gives no rows.
    """
    spark = df.sparkSession
    min_value, max_value = df.agg(F.min(column), F.max(column)).first()
    if min_value is None:
        edges = {"lower_edge": DOUBLE, "upper_edge": DOUBLE}
        return create_empty_df(spark, build_schema(bin=INT, **edges, n_rows=BIGINT))
    margin = Fraction(1, 2) if min_value == max_value else 0
    low = Fraction(repr(min_value)) - margin
    high = Fraction(repr(max_value)) + margin
    edges = [low + (high - low) * i / bins for i in range(bins + 1)]

    tail_counts = [
        count_rows(F.col(column) >= _min_double_at_or_above(e), weight)
        for e in edges[:-1]
    ]
    counts = [
        tail - next_tail for tail, next_tail in zip(tail_counts, [*tail_counts[1:], 0])
    ]
    index = F.col("index")
    edge_array = number_array([float(edge) for edge in edges], "double")
    return (
        df.agg(F.array(*counts).alias("counts"))
        .select(F.posexplode("counts").alias("index", "n_rows"))
        .select(
            (index + 1).alias("bin"),
            edge_array[index].alias("lower_edge"),
            edge_array[index + 1].alias("upper_edge"),
            "n_rows",
        )
    )


def density_curve(
    df: DataFrame,
    column: str = TEMPERATURE,
    points: int = 200,
    bins: int = 5,
    weight: str | None = None,
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid over the column's range.

    The bandwidth follows Scott's rule. ``scaled_count`` is the density scaled to overlay a
    histogram with ``bins`` bins. Each distinct value is evaluated once, and only at grid points
    within the kernel cutoff. Returns no rows if there are fewer than two distinct values.
    """
    spark = df.sparkSession
    n, min_value, max_value, stddev = _compute_column_stats(df, column, weight)
    if min_value == max_value or not stddev:
        double_fields = dict.fromkeys(
            (column, "bandwidth", "density", "scaled_count"), DOUBLE
        )
        return create_empty_df(spark, build_schema(point=INT, **double_fields))
    span = max_value - min_value
    bandwidth = stddev * n ** (-1 / 5)
    grid_value = min_value + F.col("point") * span / (points - 1)

    def nearest_grid_index(offset: float) -> Column:
        position = F.rint(
            (F.col("value") + offset * bandwidth - min_value) / span * (points - 1)
        )
        return F.greatest(F.lit(0), F.least(F.lit(points - 1), position)).cast("int")

    grid_indices = F.sequence(
        nearest_grid_index(-_KERNEL_CUTOFF), nearest_grid_index(_KERNEL_CUTOFF)
    )
    distance = (grid_value - F.col("value")) / bandwidth
    kernels = (
        value_counts(df.filter(F.isnotnull(column)), column, weight=weight)
        .withColumn("point", F.explode(grid_indices))
        .select("point", (F.col("n") * F.exp(-distance * distance / 2)).alias("height"))
    )
    grid = spark.range(0, points, numPartitions=1).select(
        F.col("id").cast("int"), F.lit(0.0)
    )
    density = F.sum("height") / (n * bandwidth * math.sqrt(math.tau))
    curve = kernels.union(grid).groupBy("point").agg(density.alias("density"))
    return curve.select(
        "point",
        grid_value.alias(column),
        F.lit(bandwidth).alias("bandwidth"),
        "density",
        (F.col("density") * (n * span / bins)).alias("scaled_count"),
    )


def _compute_column_stats(df: DataFrame, column: str, weight: str | None) -> tuple:
    """Return the column's non-null count, minimum, maximum and sample standard deviation."""
    value = F.col(column)
    base_aggs = count_rows(value.isNotNull(), weight), F.min(value), F.max(value)
    if not weight:
        return df.agg(*base_aggs, F.stddev_samp(value)).first()
    n, min_value, max_value, total = df.agg(
        *base_aggs, F.sum(value * F.col(weight))
    ).first()
    if min_value == max_value:
        return n, min_value, max_value, None
    sum_of_squares = df.agg(F.sum((value - total / n) ** 2 * F.col(weight))).first()[0]
    return n, min_value, max_value, math.sqrt(sum_of_squares / (n - 1))


def compute_fences(q25, q75, iqr_multiplier: float = IQR_MULTIPLIER):
    """Return the lower and upper Tukey fences for quartiles given as columns, arrays or scalars."""
    margin = iqr_multiplier * (q75 - q25)
    return q25 - margin, q75 + margin


def _outlier_side(value: Column) -> Column:
    """Return ``low`` or ``high`` for a value beyond a fence, otherwise null."""
    return F.when(F.col("fence_low") - value > FENCE_TOLERANCE, "low").when(
        value - F.col("fence_high") > FENCE_TOLERANCE, "high"
    )


def _with_band(df: DataFrame, column: str) -> DataFrame:
    rows = df.filter(F.isnotnull(TEMPERATURE) & F.isnotnull(column))
    cuts = Conventions.of(df.sparkSession).band_cuts
    return rows.withColumn(CATEGORY, temperature_category(F.col(TEMPERATURE), cuts))


def rank_by_band(
    df: DataFrame, column: str = TEMPERATURE, weight: str | None = None
) -> DataFrame:
    """Rank the distinct values within each temperature band.

    Pass the result as ``ranked`` to share it between :func:`box_stats` and :func:`box_outliers`.
    """
    return rank_values(
        value_counts(_with_band(df, column), column, [CATEGORY], weight), [CATEGORY]
    )


def _compute_box_stats(ranked: DataFrame, iqr_multiplier: float) -> DataFrame:
    """Compute quartiles and fences per band, with a broadcast hint as there are only five bands."""
    low, high = compute_fences(F.col("q25"), F.col("q75"), iqr_multiplier)
    quartiles = ranked.groupBy(CATEGORY).agg(*ranked_quartiles())
    return F.broadcast(
        quartiles.select(
            CATEGORY, *QUARTILES, low.alias("fence_low"), high.alias("fence_high")
        )
    )


def box_stats(
    df: DataFrame,
    column: str = TEMPERATURE,
    iqr_multiplier: float = IQR_MULTIPLIER,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Return the row count, quartiles, whiskers and outlier count per non-empty temperature band.

    A whisker ends at the most extreme value within the fence, but never inside the box.
    """
    ranked = rank_by_band(df, column) if ranked is None else ranked
    is_inlier = _outlier_side(F.col("value")).isNull()
    inlier_value = F.when(is_inlier, F.col("value"))
    return (
        ranked.join(_compute_box_stats(ranked, iqr_multiplier), CATEGORY)
        .groupBy(CATEGORY)
        .agg(
            band_order(F.col(CATEGORY)).alias("band_order"),
            F.sum("n").alias("n_rows"),
            *[F.max(name).alias(name) for name in QUARTILES],
            F.least(F.min(inlier_value), F.max("q25")).alias("whisker_low"),
            F.greatest(F.max(inlier_value), F.max("q75")).alias("whisker_high"),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("n"))).alias("n_outliers"),
        )
    )


def box_outliers(
    df: DataFrame,
    column: str = TEMPERATURE,
    iqr_multiplier: float = IQR_MULTIPLIER,
    ranked: DataFrame | None = None,
) -> DataFrame:
    """Return the rows outside their temperature band's fences, with ``side`` and both fences."""
    rows = _with_band(df, column)
    ranked = rank_by_band(df, column) if ranked is None else ranked
    side = _outlier_side(F.col(column)).alias("side")
    return (
        rows.join(_compute_box_stats(ranked, iqr_multiplier), CATEGORY)
        .select(*rows.columns, side, "fence_low", "fence_high")
        .filter(F.isnotnull("side"))
    )
