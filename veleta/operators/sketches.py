"""Single-scan approximate profiles for tables where exact profiling is too expensive.

Each task emits a fixed-size sketch, so shuffle size does not grow with the number of rows. Sketches
are merged in two stages, since a single task could not handle a million of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.times import epoch_seconds
from veleta.operators.profiling import TEXT_COLUMNS
from veleta.operators.quantiles import QUARTILES
from veleta.operators.stacking import with_placeholder_rows
from veleta.schemas import CITY, DATA_COLUMNS, EVENT_TIME, MEASURE_COLUMNS

# 2**14 registers give distinct counts a standard error of 0.8%.
_HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.04% with 99% confidence.
_KLL_SIZE = 8192
# Number of tasks whose sketches are merged together in the first stage.
_TASKS_PER_MERGE = 1024


def _merge_group() -> Column:
    return F.floor(F.spark_partition_id() / _TASKS_PER_MERGE).alias("_merge_group")


def approx_quartiles(df: DataFrame) -> DataFrame:
    """Compute exact count, min and max, and approximate quartiles, for each measure and the event time.

    The quartile rank error is well below 0.1%. Times are in Unix seconds.
    """
    columns = [*MEASURE_COLUMNS, EVENT_TIME]
    numeric_df = df.withColumn(EVENT_TIME, epoch_seconds(F.col(EVENT_TIME)))
    partial_aggs = [
        F.struct(
            F.count(name).alias("n"),
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            F.kll_sketch_agg_double(name, _KLL_SIZE).alias("sketch"),
        ).alias(name)
        for name in columns
    ]
    partials = (
        numeric_df.select(*columns, _merge_group())
        .groupBy("_merge_group")
        .agg(*partial_aggs)
    )
    n = F.zeroifnull(F.sum("part.n"))
    sketch = F.kll_merge_agg_double("part.sketch", _KLL_SIZE)
    quartiles = [
        F.when(n > 0, F.kll_sketch_get_quantile_double(sketch, F.lit(p))).alias(name)
        for name, p in QUARTILES.items()
    ]
    return (
        with_placeholder_rows(
            partials.unpivot([], columns, "column_name", "part"), "column_name", columns
        )
        .groupBy("column_name")
        .agg(
            n.alias("n_values"),
            F.min("part.least").alias("minimum"),
            *quartiles,
            F.max("part.greatest").alias("maximum"),
        )
    )


def approx_coverage(df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct cities and observations, per batch and overall.

    The overall row has a null ``batch_id``. It is computed by merging the per-batch sketches rather
    than rescanning the input.
    """
    # xxhash64 skips nulls, so include null flags to distinguish (null, 5) from (5, null).
    observation_hash = F.xxhash64(*DATA_COLUMNS, *map(F.isnull, DATA_COLUMNS))
    return (
        df.select("*", _merge_group())
        .groupBy("batch_id", "_merge_group")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64(CITY), _HLL_LOG_REGISTERS).alias("cities"),
            F.hll_sketch_agg(observation_hash, _HLL_LOG_REGISTERS).alias(
                "observations"
            ),
        )
        .rollup("batch_id")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("cities")).alias("n_cities"),
            F.hll_sketch_estimate(F.hll_union_agg("observations")).alias(
                "n_observations"
            ),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str] = TEXT_COLUMNS, min_support: float = 0.01
) -> DataFrame:
    """Find the most frequent values of text columns, with their estimated counts in ``freq``.

    Every value that makes up at least ``min_support`` of its column's non-null values is included.
    Values below half of that fraction are never included.
    """
    # The sketch error is below 3.5 / max_tracked of the rows, well within the margin around the threshold.
    max_tracked = round(50 / min_support)
    top_k = round(2 / min_support)
    threshold = 0.75 * min_support
    candidates = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    return (
        df.select(*columns, _merge_group())
        .unpivot("_merge_group", list(columns), "column_name", "text")
        .filter(F.isnotnull("text"))
        .groupBy("column_name", "_merge_group")
        .agg(
            F.count("*").alias("n"),
            F.expr(f"approx_top_k_accumulate(text, {max_tracked}) AS sketch"),
        )
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), candidates.alias("candidates"))
        .select("column_name", "n", F.inline("candidates").alias("text_value", "freq"))
        .filter(F.col("freq") >= F.col("n") * threshold)
        .drop("n")
    )
