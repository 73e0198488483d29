"""Remove temperature outliers by applying the IQR (box-plot) rule until convergence.

The values retained by an iteration are always a contiguous range of a city's sorted values, so
the values are sorted once and each iteration only updates the bounds of that range.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.operators.distributions import FENCE_TOLERANCE, compute_fences
from veleta.operators.quantiles import rank_values, value_at, value_counts
from veleta.operators.skew import MAX_GROUP_ROWS, apply_by_group_size, lookup_join
from veleta.schemas import CITY, TEMPERATURE
from veleta.session import is_broadcastable, materialize

_SUMMARY_TYPES = {
    "n_rows": "bigint",
    "n_kept": "bigint",
    "rounds": "int",
    "temperatura_media": "double",
    "temperatura_minima": "double",
    "temperatura_maxima": "double",
}


def trim_temperature_outliers(
    df: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return per-city row counts before and after trimming, and the retained mean, min and max.

    ``rounds`` counts the iterations that removed at least one row.
    """
    rows = df.select(CITY, TEMPERATURE).filter(
        F.isnotnull(CITY) & F.isnotnull(TEMPERATURE)
    )
    return apply_by_group_size(
        rows, [CITY], _trim_in_one_task, _trim_across_tasks, max_group_rows
    )


def _trim_sorted_lists(lists: pa.Array) -> pa.Array:
    """Trim a batch of cities at once; ``start`` and ``n_kept`` define each retained range."""
    values = lists.flatten().to_numpy()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    start, n_kept, rounds = offsets.copy(), sizes.copy(), np.zeros(len(sizes), np.int32)
    keep_mask = np.ones(len(values), bool)

    def quantile(p: float) -> np.ndarray:
        position = (n_kept - 1) * p
        lower = values[start + np.floor(position).astype(int)]
        upper = values[start + np.ceil(position).astype(int)]
        return lower + position % 1 * (upper - lower)

    while True:
        low, high = compute_fences(quantile(0.25), quantile(0.75))
        is_below = keep_mask & (np.repeat(low, sizes) - values > FENCE_TOLERANCE)
        is_outlier = is_below | keep_mask & (
            values - np.repeat(high, sizes) > FENCE_TOLERANCE
        )
        if not is_outlier.any():
            break
        n_removed = np.add.reduceat(is_outlier, offsets)
        keep_mask &= ~is_outlier
        start += np.add.reduceat(is_below, offsets)
        n_kept -= n_removed
        rounds += n_removed > 0
    means = np.add.reduceat(values * keep_mask, offsets) / n_kept
    fields = [sizes, n_kept, rounds, means, values[start], values[start + n_kept - 1]]
    return pa.StructArray.from_arrays(fields, list(_SUMMARY_TYPES))


def _trim_in_one_task(rows: DataFrame) -> DataFrame:
    summary_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SUMMARY_TYPES.items()
    )
    trim_udf = F.arrow_udf(_trim_sorted_lists, summary_schema)
    summary = trim_udf(F.sort_array(F.collect_list(TEMPERATURE))).alias("summary")
    return rows.repartition(CITY).groupBy(CITY).agg(summary).select(CITY, "summary.*")


def _trim_across_tasks(rows: DataFrame) -> DataFrame:
    """Trim all cities at once, with two aggregations over ranked distinct values per iteration."""
    ranked = materialize(rank_values(value_counts(rows, TEMPERATURE, [CITY]), [CITY]))
    kept_ranges = materialize(_summarise_kept_ranges(ranked, F.lit(0)))
    n_kept = kept_ranges.agg(F.sum("n_kept")).first()[0]
    can_broadcast = is_broadcastable(kept_ranges)

    def join_to_ranked(per_city: DataFrame) -> DataFrame:
        if can_broadcast:
            return ranked.join(F.broadcast(per_city), CITY)
        return lookup_join(ranked, per_city, [CITY])

    q25, q75 = (
        value_at(F.col("start") + (F.col("n_kept") - 1) * p) for p in (0.25, 0.75)
    )
    low, high = compute_fences(q25, q75)
    while True:
        bounds = (
            join_to_ranked(kept_ranges)
            .groupBy(CITY, "n_kept", "rounds")
            .agg(
                F.greatest(low - FENCE_TOLERANCE, F.max("temperatura_minima")).alias(
                    "low"
                ),
                F.least(high + FENCE_TOLERANCE, F.max("temperatura_maxima")).alias(
                    "high"
                ),
            )
        )
        inliers = join_to_ranked(bounds).filter(
            F.col("value").between(F.col("low"), F.col("high"))
        )
        rounds = F.max("rounds") + (F.sum("n") < F.max("n_kept")).cast("int")
        kept_ranges = materialize(_summarise_kept_ranges(inliers, rounds))
        n_kept, prev_n_kept = kept_ranges.agg(F.sum("n_kept")).first()[0], n_kept
        if n_kept == prev_n_kept:
            return kept_ranges.select(CITY, *_SUMMARY_TYPES)


def _summarise_kept_ranges(ranked: DataFrame, rounds: Column) -> DataFrame:
    """Summarise each city's retained values; ``start`` is their offset in all its sorted values."""
    return ranked.groupBy(CITY).agg(
        F.min("n_before").alias("start"),
        F.max("n_total").alias("n_rows"),
        F.sum("n").alias("n_kept"),
        rounds.alias("rounds"),
        (F.sum("mass") / F.sum("n")).alias("temperatura_media"),
        F.min("value").alias("temperatura_minima"),
        F.max("value").alias("temperatura_maxima"),
    )
