"""Pearson correlation between measures."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.functions.aggregates import varies
from veleta.functions.numbers import finite_or_null, number_array, round_measure
from veleta.schemas import HUMIDITY, TEMPERATURE


def correlation_matrix(
    df: DataFrame,
    columns: Sequence[str] = (TEMPERATURE, HUMIDITY),
    digits: int | None = 2,
) -> DataFrame:
    """Return the correlation of each ordered pair of ``columns``, using pairwise-complete rows.

    ``correlation`` is null, even on the diagonal, if either measure is constant in those rows. It
    is rounded to ``digits`` places unless that is ``None``. A single scan tracks running central
    moments per pair, so rows excluded from a pair cannot affect it, however extreme their values.
    """
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    pair_index = F.explode(number_array(list(range(len(pairs))), "int")).alias("pair")

    def get_pair_elements(array_col: Column) -> list[Column]:
        indices = (number_array(side, "int")[F.col("pair")] for side in zip(*pairs))
        return [array_col[index].alias(name) for index, name in zip(indices, "ab")]

    rows = df.select(F.array(*columns).cast("array<double>").alias("values")).select(
        "*", pair_index
    )
    values = rows.select("pair", *get_pair_elements(F.col("values"))).filter(
        "a IS NOT NULL AND b IS NOT NULL"
    )
    all_pairs = df.sparkSession.range(0, 1, numPartitions=1).select(pair_index)

    denominator = F.sqrt(F.regr_sxx("a", "b")) * F.sqrt(F.regr_syy("a", "b"))
    r = F.try_divide(F.regr_sxy("a", "b"), finite_or_null(denominator))
    r = F.when(
        varies("a") & varies("b"), F.when(F.abs(r) > 1, F.signum(r)).otherwise(r)
    )
    upper_triangle = (
        values.unionByName(all_pairs, allowMissingColumns=True)
        .groupBy("pair")
        .agg(
            F.count("a").alias("n_pairs"),
            (r if digits is None else round_measure(r, digits)).alias("correlation"),
        )
    )
    names = get_pair_elements(F.lit(list(columns)))
    symmetric_pairs = [
        F.struct(a.alias("measure_a"), b.alias("measure_b"))
        for a, b in (names, names[::-1])
    ]
    return upper_triangle.select(
        F.inline(F.array_distinct(F.array(*symmetric_pairs))), "n_pairs", "correlation"
    )
