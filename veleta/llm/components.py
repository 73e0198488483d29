"""Compute connected components of a document graph using only DataFrame joins."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.operators.skew import lookup_join
from veleta.session import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``doc_id`` with its ``component_id``, the smallest id in its component.

    ``pairs`` is an undirected edge list with two id columns. The smallest id in each component is
    omitted from the result.

    In each iteration, a document's parent is its smallest neighbour. The edge to the parent is
    redirected to the grandparent (path halving), and other edges are redirected to the parents of
    their endpoints. The loop ends when every component is a star graph. Each iteration is
    materialized to shared storage.
    """
    edges = _normalize_edges(pairs, *(F.col(name) for name in pairs.columns))
    edges = materialize(edges.distinct())
    while True:
        parents = materialize(edges.groupBy("high").agg(F.min("low").alias("parent")))
        joined = lookup_join(edges, parents, ["high"])
        joined = lookup_join(
            joined,
            parents.toDF("low", "next"),
            ["low"],
            sizes=edges.select("low", F.lit(1).alias("count")),
        )
        is_parent_edge = F.col("low") == F.col("parent")
        if not joined.filter(~is_parent_edge | F.isnotnull("next")).count():
            return edges.toDF("doc_id", "component_id")
        src = F.when(is_parent_edge, F.col("high")).otherwise(F.col("parent"))
        edges = materialize(
            _normalize_edges(joined, src, F.coalesce("next", "low")).distinct()
        )


def _normalize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return df.filter(src != dst).select(*endpoints)
