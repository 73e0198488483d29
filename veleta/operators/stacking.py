"""Helpers for unioning DataFrames that share a schema."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union ``dfs``, prepending a ``label_col`` column with the name of each row's source."""
    labelled = [
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    ]
    return reduce(DataFrame.unionByName, labelled)


def with_placeholder_rows(
    df: DataFrame, label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Add a row of nulls per label, so that grouping by ``label_col`` includes empty groups."""
    one_row = df.sparkSession.range(0, 1, numPartitions=1)
    placeholders = one_row.select(F.explode(F.lit(list(labels))).alias(label_col))
    return df.unionByName(placeholders, allowMissingColumns=True)
