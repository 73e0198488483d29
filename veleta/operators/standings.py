"""Rank current temperatures against each city's history.

Current and historical rows are unioned and sorted, then ranked with a running count of the
historical rows. This avoids joining each current row to its city's full history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veleta.operators.quantiles import rank_values
from veleta.operators.skew import MAX_GROUP_ROWS, apply_by_group_size, lookup_join
from veleta.schemas import CITY, TEMPERATURE


def snapshot_against_history(
    snapshot: DataFrame, history: DataFrame, max_group_rows: int = MAX_GROUP_ROWS
) -> DataFrame:
    """Return each snapshot row with its city's historical row count, mean and colder-row count.

    ``standing`` is ``new_high``, ``new_low``, ``within`` or, for an unseen city, ``no_history``.
    """
    current = snapshot.select("obs_id", CITY, TEMPERATURE, F.lit(False).alias("past"))
    past = history.select(CITY, TEMPERATURE, F.lit(True).alias("past"))
    pooled = current.unionByName(past, allowMissingColumns=True)
    ranked = apply_by_group_size(
        pooled, [CITY], _rank_in_one_task, _rank_across_tasks, max_group_rows
    )
    standing = (
        F.when(F.col("history_rows") == 0, "no_history")
        .when(F.col("n_colder") == F.col("history_rows"), "new_high")
        .when(F.col("below_all"), "new_low")
        .otherwise("within")
    )
    return ranked.withColumn("standing", standing).drop("below_all")


def _rank_in_one_task(pooled: DataFrame) -> DataFrame:
    # A current row sorts before historical rows with the same temperature.
    city_window = Window.partitionBy(CITY).orderBy(TEMPERATURE, "past")
    running_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = city_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    past_value = F.when(F.col("past"), F.col(TEMPERATURE))
    rank_columns = {
        "history_rows": F.count(past_value).over(full_window),
        "history_mean": F.avg(past_value).over(full_window),
        "n_colder": F.count(past_value).over(running_window),
        "below_all": F.col(TEMPERATURE) < F.min(past_value).over(full_window),
    }
    return pooled.withColumns(rank_columns).filter(~F.col("past")).drop("past")


def _rank_across_tasks(pooled: DataFrame) -> DataFrame:
    by_value = pooled.groupBy(CITY, F.col(TEMPERATURE).alias("value"))
    ranks = rank_values(by_value.agg(F.count_if("past").alias("n")), [CITY]).select(
        CITY,
        F.col("value").alias(TEMPERATURE),
        F.col("n_total").alias("history_rows"),
        F.try_divide("mass_total", "n_total").alias("history_mean"),
        F.col("n_before").alias("n_colder"),
        (F.col("n_before") + F.col("n") == 0).alias("below_all"),
    )
    return lookup_join(
        pooled.filter(~F.col("past")).drop("past"), ranks, [CITY, TEMPERATURE]
    )
