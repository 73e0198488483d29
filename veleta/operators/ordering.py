"""Row numbering and running totals that avoid processing a whole table or group in one task.

Spark evaluates each window partition in a single task, regardless of its size. These operators
instead range-partition the rows, compute within each partition, and add an offset from the
preceding partitions. The partitioned data is materialized first, because Spark resamples the range
boundaries every time a plan is executed.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from veleta.functions.numbers import number_array
from veleta.session import materialize

Order = Sequence[Column | str]

_RANGE_COLUMN = "_range"
# The low 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROW_INDEX_MASK = (1 << 33) - 1


def first_rows(df: DataFrame, order_by: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows in ascending ``order_by`` order, with a 1-based ``pos``."""
    entry = F.struct(
        F.struct(*order_by).alias("key"), F.struct(*df.columns).alias("row")
    )
    head = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("head"))
    )
    exploded = head.select(F.posexplode("head.row").alias("index", "row"))
    return exploded.select((F.col("index") + 1).alias("pos"), "row.*")


def number_rows(df: DataFrame, order_by: Order) -> DataFrame:
    """Add ``pos``, a consecutive 1-based row number. ``order_by`` must be unique per row."""
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn(_RANGE_COLUMN, F.spark_partition_id())
        .withColumn(
            "_index", F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
        )
    )
    # Safe to collect: one count per shuffle partition, regardless of table size.
    partition_sizes = dict(partitioned.groupBy(_RANGE_COLUMN).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    pos = number_array(list(offsets), "bigint")[F.col(_RANGE_COLUMN)] + F.col("_index")
    return partitioned.select(pos.alias("pos"), *df.columns)


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Add ``w_before`` and ``w_total`` for each non-null weight column ``w``.

    Within each ``by`` group, ``w_before`` sums ``w`` over the preceding rows and ``w_total`` sums it
    over all rows. ``order_by`` must be unique within a group.
    """
    partitioned = df.repartitionByRange(*by, *order_by).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    if not by:
        partitioned = partitioned.withColumn("_all", F.lit(True))
        by = ["_all"]
    # Wrap the group key in a struct to make the join null-safe.
    partitioned = materialize(partitioned).withColumn("_group", F.struct(*by))
    local_window = Window.partitionBy(*by, _RANGE_COLUMN).orderBy(*order_by)
    running_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_frame = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {}
    for w in weights:
        totals[f"{w}_before"] = (
            F.zeroifnull(f"_{w}_before") + F.sum(w).over(running_frame) - F.col(w)
        )
        totals[f"{w}_total"] = F.coalesce(f"_{w}_total", F.sum(w).over(full_frame))
    joined = partitioned.join(
        F.broadcast(_compute_boundary_totals(partitioned, weights)),
        [_RANGE_COLUMN, "_group"],
        "left",
    )
    return joined.withColumns(totals).select(*df.columns, *totals)


def _compute_boundary_totals(
    partitioned: DataFrame, weights: Sequence[str]
) -> DataFrame:
    """Compute offsets and totals for groups that span partitions (at most two rows per partition)."""
    subtotals = partitioned.groupBy(_RANGE_COLUMN, "_group").agg(
        *[F.sum(w).alias(w) for w in weights]
    )
    group_window = Window.partitionBy("_group")
    preceding_frame = group_window.orderBy(_RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return subtotals.select(
        _RANGE_COLUMN,
        "_group",
        F.count("*").over(group_window).alias("_pieces"),
        *[F.sum(w).over(preceding_frame).alias(f"_{w}_before") for w in weights],
        *[F.sum(w).over(group_window).alias(f"_{w}_total") for w in weights],
    ).filter(F.col("_pieces") > 1)
