"""Percentile confidence intervals for group means, using the Poisson bootstrap.

Each row appears in a resample a Poisson(1) number of times (Chamandy et al., "Estimating
Uncertainty for Massive Data Streams", 2012). So ``n`` equal values share one Poisson(n) weight, and
a group can be split across any number of tasks. A weight depends only on the seed, the group, the
value and the resample, never on row order, partitioning or the size of the group.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.operators.quantiles import value_counts
from veleta.schemas import CITY
from veleta.session import SHUFFLE_PARTITIONS_CONF

# Number of weights sampled at once, sized so that a block fits in a CPU core's cache.
_WEIGHTS_PER_BLOCK = 2**16
# Each weight is sampled from an inverse-CDF lookup table with this many equally likely entries.
_POISSON_TABLE_SIZE = 2**16
# Decimal places for interval bounds; rounding hides floating-point noise from summation order.
_CI_DIGITS = 10
# The increment, shifts and multipliers of the SplitMix64 generator.
_SPLITMIX_INCREMENT = 0x9E3779B97F4A7C15
_SPLITMIX_ROUNDS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))

_SUMS_SCHEMA = pa.schema(
    {
        "group": pa.string(),
        "resample": pa.int32(),
        "size": pa.float64(),
        "total": pa.float64(),
        "low": pa.float64(),
        "high": pa.float64(),
    }
)


def bootstrap_mean_ci(
    df: DataFrame,
    measure: str,
    by: Sequence[str] = (CITY,),
    level: float = 0.95,
    n_boot: int = 1000,
    seed: int = 0,
    weight: str | None = None,
) -> DataFrame:
    """Return ``n_rows``, ``mean``, ``ci_low`` and ``ci_high`` for each group with non-null values.

    The bounds are null for a single-row group. Empty resamples are excluded. ``weight`` names a
    frequency weight column: the number of observations each row represents.
    """
    quantiles = [(1 - level) / 2, (1 + level) / 2]
    salt = F.xxhash64(F.lit(seed), *by, "value").alias("salt")
    merged_ci = F.percentile(
        F.when(F.col("resample") > 0, F.col("mean")), F.lit(quantiles)
    )
    bounds = [
        F.when(
            F.col("n_rows") > 1,
            F.round(F.coalesce(name, F.col("joined")[index]), _CI_DIGITS),
        )
        for index, name in enumerate(["low", "high"])
    ]
    local_bounds = [F.max(name).alias(name) for name in ("low", "high")]
    # Each row needs about a thousand draws, so set the partition count explicitly to keep
    # partitions that are small in bytes from being coalesced.
    n_partitions = int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS_CONF))
    return (
        value_counts(df.filter(F.isnotnull(measure)), measure, by, weight)
        .select(F.to_json(F.struct(*by)).alias("group"), "value", "n", salt)
        .repartitionByRange(n_partitions, "group", "value")
        .sortWithinPartitions("group", "value")
        .mapInArrow(
            lambda batches: _summarise_partition(
                _compute_resample_sums(batches, n_boot), quantiles
            ),
            "group string, resample int, size double, total double, low double, high double",
        )
        .groupBy("group", "resample")
        .agg(
            F.sum("size").cast("long").alias("size"),
            F.try_divide(F.sum("total"), F.sum("size")).alias("mean"),
            *local_bounds,
        )
        .groupBy("group")
        .agg(
            F.min_by("size", "resample").alias("n_rows"),
            F.min_by("mean", "resample").alias("mean"),
            merged_ci.alias("joined"),
            *local_bounds,
        )
        .withColumn("group", F.from_json("group", df.select(*by).schema))
        .select(
            "group.*",
            "n_rows",
            "mean",
            bounds[0].alias("ci_low"),
            bounds[1].alias("ci_high"),
        )
    )


def measure_confidence(
    df: DataFrame, measures: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Compute :func:`bootstrap_mean_ci` for each city and ``measure``."""
    readings = df.unpivot(
        [CITY, weight] if weight else CITY, list(measures), "measure", "reading"
    )
    return bootstrap_mean_ci(readings, "reading", by=(CITY, "measure"), weight=weight)


def _build_poisson_table(mean: int) -> np.ndarray:
    """Build a Poisson inverse-CDF lookup table of ``_POISSON_TABLE_SIZE`` equally likely values."""
    half_width = 8 + int(8 * math.sqrt(mean))
    values = np.arange(max(mean - half_width, 0), mean + half_width, dtype=float)
    raw_pmf = np.exp(np.cumsum(np.log(mean / np.maximum(values, 1))))
    ends = np.rint(np.cumsum(raw_pmf) * (_POISSON_TABLE_SIZE / raw_pmf.sum())).astype(
        np.int64
    )
    return np.repeat(values, np.diff(ends, prepend=0))


def _generate_random_indices(salts: np.ndarray, count: int) -> np.ndarray:
    """Generate ``count`` pseudorandom 16-bit integers for each salt, using SplitMix64."""
    steps = np.arange(1, math.ceil(count / 4) + 1, dtype=np.uint64) * np.uint64(
        _SPLITMIX_INCREMENT
    )
    state = salts.view(np.uint64)[:, None] + steps
    for shift, multiplier in _SPLITMIX_ROUNDS:
        state = (state ^ state >> np.uint64(shift)) * np.uint64(multiplier)
    return state.view("<u2")[:, :count]


def _compute_resample_sums(
    batches: Iterable[pa.RecordBatch], n_boot: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each group's key with its size and total per resample, from sorted value counts.

    Resample 0 is the original sample.
    """
    get_poisson_table = lru_cache(maxsize=128)(_build_poisson_table)
    block_size = max(_WEIGHTS_PER_BLOCK // n_boot, 1)
    current_key, sums = None, None
    for batch in batches:
        group_keys = batch["group"].to_numpy(zero_copy_only=False)
        values, counts, salts = (
            batch[name].to_numpy() for name in ("value", "n", "salt")
        )
        factors = np.stack([np.ones(len(batch)), values])
        for block_start in range(0, len(batch), block_size):
            block = slice(block_start, block_start + block_size)
            indices = _generate_random_indices(salts[block], n_boot + 1)
            n = counts[block]
            weights = get_poisson_table(1).take(indices)
            for row in np.flatnonzero(n != 1):
                weights[row] = get_poisson_table(int(n[row])).take(indices[row])
            weights[:, 0] = n
            keys = group_keys[block]
            boundaries = [0, *np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]
            for start, end in zip(boundaries, boundaries[1:]):
                if keys[start] != current_key:
                    if current_key is not None:
                        yield current_key, sums
                    current_key, sums = keys[start], 0
                sums = sums + factors[:, block][:, start:end] @ weights[start:end]
    if current_key is not None:
        yield current_key, sums


def _summarise_partition(
    groups: Iterator[tuple[str, np.ndarray]], quantiles: list[float]
) -> Iterator[pa.RecordBatch]:
    """Yield interval bounds for a partition's interior groups and partial sums for the rest.

    The first and last groups may span other partitions, so their sums are merged downstream.
    """

    def build_partial_rows(key: str, sums: np.ndarray) -> list[tuple]:
        return [
            (key, index, *pair, None, None)
            for index, pair in enumerate(sums.T.tolist())
        ]

    def build_final_row(key: str, sums: np.ndarray) -> tuple:
        sizes, totals = sums[:, 1:]
        means = np.sort(totals[sizes > 0] / sizes[sizes > 0])
        if not len(means):
            return key, 0, *sums[:, 0], None, None
        bounds = np.interp(
            np.multiply(quantiles, len(means) - 1), np.arange(len(means)), means
        )
        return key, 0, *sums[:, 0], *bounds

    first_group, last_group = next(groups, None), None
    rows = build_partial_rows(*first_group) if first_group else []
    for group in groups:
        if len(rows) >= _WEIGHTS_PER_BLOCK:
            yield pa.record_batch(list(zip(*rows)), schema=_SUMS_SCHEMA)
            rows = []
        if last_group:
            rows.append(build_final_row(*last_group))
        last_group = group
    if rows := rows + (build_partial_rows(*last_group) if last_group else []):
        yield pa.record_batch(list(zip(*rows)), schema=_SUMS_SCHEMA)
