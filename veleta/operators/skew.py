"""Skew-aware joins and per-group operations, for data where one key holds many of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.session import is_broadcastable, materialize

# Maximum rows of one group to process in a single task.
MAX_GROUP_ROWS = 50_000
# Maximum number of 8-byte group hashes to broadcast.
MAX_BROADCAST_GROUPS = 4_000_000
# Target rows per salt bucket of a join key; each bucket costs one replicated lookup row.
ROWS_PER_PART = 1_000
# Caps both the salt buckets per key and the number of keys salted (largest first). Beyond either
# limit, a bucket or unsalted key holds at most a ten-thousandth of all rows.
_MAX_PARTS = 10_000

Operator = Callable[[DataFrame], DataFrame]


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    where: Column | None = None,
    sizes: DataFrame | None = None,
    rows_per_part: int = ROWS_PER_PART,
) -> DataFrame:
    """Left join ``rows`` to a lookup ``table`` with few rows per key, on ``on`` and ``where``.

    A small enough table is broadcast. Otherwise hot keys are salted, and their lookup rows are
    replicated for each salt. ``sizes`` provides the row ``count`` per key when that is cheaper
    than counting ``rows``; it only affects partition balance, not the result.
    """
    if is_broadcastable(table):
        return _left_join(rows, F.broadcast(table), on, where)

    key_hash = F.xxhash64(*on).alias("_key")
    sizes = rows.select(*on, F.lit(1).alias("count")) if sizes is None else sizes
    hot_keys = F.broadcast(
        sizes.dropna(subset="count")
        .groupBy(key_hash)
        .agg(
            F.least(F.ceil(F.sum("count") / rows_per_part), F.lit(_MAX_PARTS)).alias(
                "_parts"
            )
        )
        .filter(F.col("_parts") > 1)
        .orderBy(F.desc("_parts"), "_key")
        .limit(_MAX_PARTS)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        keyed = df.select("*", key_hash).join(hot_keys, "_key", "left")
        return keyed.select(*df.columns, salt.alias("_salt"))

    n_salts = F.coalesce("_parts", F.lit(1))
    # The partition id spreads out duplicate rows and, unlike a random salt, is stable on a retry.
    salted_rows = add_salt(
        rows, F.pmod(F.xxhash64(F.spark_partition_id(), *rows.columns), n_salts)
    )
    replicated_table = add_salt(table, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return _left_join(salted_rows, replicated_table, [*on, "_salt"], where).drop(
        "_salt"
    )


def _left_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], where: Column | None
) -> DataFrame:
    right_keys = {name: f"_their_{name}" for name in on}
    conditions = [
        F.col(name) == F.col(right_name) for name, right_name in right_keys.items()
    ]
    if where is not None:
        conditions.append(where)
    return rows.join(table.withColumnsRenamed(right_keys), conditions, "left").drop(
        *right_keys.values()
    )


def apply_by_group_size(
    df: DataFrame,
    by: Sequence[str],
    small_op: Operator,
    large_op: Operator,
    max_group_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Apply ``small_op`` to groups of at most ``max_group_rows`` rows and ``large_op`` to the rest.

    ``small_op`` may process each group in one task, which is cheapest for a long tail of cities.
    ``large_op`` must distribute each group across tasks. Both must return the same columns.
    """
    keyed = df.withColumn("_group", F.xxhash64(*by))
    oversized = materialize(
        keyed.groupBy("_group").count().filter(F.col("count") > max_group_rows)
    )
    n_oversized = oversized.count()
    if not n_oversized:
        return small_op(df)
    large_groups = oversized.select("_group", F.lit(True).alias("_large"))
    if n_oversized <= MAX_BROADCAST_GROUPS:
        flagged = keyed.join(F.broadcast(large_groups), "_group", "left")
    else:
        flagged = lookup_join(keyed, large_groups, ["_group"], sizes=oversized)
    return small_op(flagged.filter(F.isnull("_large")).select(df.columns)).unionByName(
        large_op(flagged.filter(F.isnotnull("_large")).select(df.columns))
    )
