"""Tests that skew handling redistributes hot keys without changing results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.samples import rows_of, table
from veleta.operators import skew
from veleta.operators.ordering import number_rows, with_running_totals
from veleta.operators.skew import apply_by_group_size, lookup_join
from veleta.session import is_broadcastable

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return 2,000 skewed rows: about half share one hot key and some have a null key."""
    rng = random.Random(0)
    keys = rng.choices(["hot", None, *map(str, range(45))], [50, 5, *[1] * 45], k=2000)
    rows = [(i, key, rng.randrange(4)) for i, key in enumerate(keys)]
    return table(spark, "id long, key string, weight long", rows).repartition(5, "id")


def test_salted_join_matches_left_join(spark, lopsided):
    lookup_df = table(
        spark, "key string, name string", zip(["hot", "7", "x", None], "abcd")
    )
    salted_df = lookup_join(lopsided, lookup_df, ["key"], rows_per_part=20)
    expected_df = lopsided.join(lookup_df, "key", "left").select(
        *lopsided.columns, "name"
    )
    assert salted_df.columns == expected_df.columns
    assert rows_of(salted_df) == rows_of(expected_df)


def test_salted_join_spreads_hot_key_across_partitions(spark, lopsided):
    lookup_df = table(spark, "key string, name string", [("hot", "a")])
    joined_df = lookup_join(lopsided, lookup_df, ["key"], rows_per_part=20)
    by_partition = joined_df.withColumn("task", F.spark_partition_id()).groupBy("task")
    assert (
        max(row_count for _, row_count in rows_of(by_partition.agg(F.count("name"))))
        < 350
    )


def test_is_broadcastable_respects_session_threshold(spark, with_settings):
    with_settings({"spark.sql.autoBroadcastJoinThreshold": "1m"})
    assert is_broadcastable(spark.range(1000))
    assert not is_broadcastable(spark.range(10**9))


@pytest.mark.parametrize("max_broadcast", [1, 2])
def test_groups_are_routed_by_size(lopsided, monkeypatch, max_broadcast):
    def make_aggregator(route):
        return lambda df: df.groupBy("key").agg(
            F.lit(route).alias("route"), F.count("*")
        )

    monkeypatch.setattr(skew, "MAX_BROADCAST_GROUPS", max_broadcast)
    actual = rows_of(
        apply_by_group_size(
            lopsided, ["key"], make_aggregator("small"), make_aggregator("large"), 60
        )
    )
    assert [key for key, route, _ in actual if route == "large"] == [None, "hot"]
    assert sum(row_count for *_, row_count in actual) == 2000


def test_number_rows_matches_global_row_number(lopsided):
    order_by = [F.desc("key"), "weight", "id"]
    expected_df = lopsided.select(F.row_number().over(Window.orderBy(*order_by)), "*")
    assert rows_of(number_rows(lopsided, order_by)) == rows_of(expected_df)


@pytest.mark.parametrize("by", [[], ["key"]])
def test_running_totals_match_partitioned_window(lopsided, by):
    window = Window.partitionBy(*by)
    preceding_sum = F.sum("weight").over(window.orderBy("id")) - F.col("weight")
    expected_df = lopsided.select("*", preceding_sum, F.sum("weight").over(window))
    assert rows_of(with_running_totals(lopsided, by, ["id"], ["weight"])) == rows_of(
        expected_df
    )
