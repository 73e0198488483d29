"""Table profiling: row counts, schema, null counts and value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.functions.numbers import to_number
from veleta.functions.times import epoch_seconds
from veleta.operators.cleaning import is_incomplete
from veleta.operators.quantiles import rank_values, ranked_statistics
from veleta.operators.stacking import with_placeholder_rows
from veleta.schemas import CITY, DATA_COLUMNS, DESCRIPTION, EVENT_TIME, ID_COLUMNS

TEXT_COLUMNS = (CITY, DESCRIPTION)


def row_count(df: DataFrame) -> DataFrame:
    """Return a single row with the row count in ``n_rows``."""
    return df.agg(F.count("*").alias("n_rows"))


def time_range(df: DataFrame) -> DataFrame:
    """Return a single row with the row count and the count, min and max of non-null event times."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count(EVENT_TIME).alias("n_timed"),
        F.min(EVENT_TIME).alias("first_event"),
        F.max(EVENT_TIME).alias("last_event"),
    )


def null_counts(raw: DataFrame, columns: Sequence[str] = DATA_COLUMNS) -> DataFrame:
    """Count nulls per column, over all rows and over complete rows, in a single scan.

    Malformed values are not counted as null.
    """
    is_complete = ~is_incomplete()
    counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count_if(F.isnull(name)).alias("nulls_before"),
            F.count_if(F.isnull(name) & is_complete).alias("nulls_after"),
        )
        for name in columns
    ]
    return raw.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def schema_profile(df: DataFrame, statistics: DataFrame | None = None) -> DataFrame:
    """Return each non-id column's position, name, type and non-null count, with the total row count.

    Pass the output of :func:`describe_all` as ``statistics`` to reuse its non-null counts.
    """
    names, data_types = map(
        list, zip(*[column for column in df.dtypes if column[0] not in ID_COLUMNS])
    )
    if statistics is None:
        aggregates = F.count("*").alias("total_rows"), F.array(
            *map(F.count, names)
        ).alias("counts")
        column_counts = df.agg(*aggregates).select(
            "*", F.posexplode("counts").alias("index", "non_null")
        )
    else:
        column_index = (
            F.array_position(F.lit(names), F.col("column_name")).cast("int") - 1
        )
        total_rows = F.lit(df.count()).cast("long")
        column_counts = statistics.withColumns(
            {"index": column_index, "total_rows": total_rows}
        )
    index = F.col("index")
    return column_counts.select(
        (index + 1).alias("pos"),
        F.lit(names)[index].alias("column_name"),
        F.lit(data_types)[index].alias("data_type"),
        "non_null",
        "total_rows",
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Compute one row of summary statistics per data column of raw or cleaned observations.

    Text columns get a distinct count and the most frequent value, with ties broken by first
    occurrence. Measures (numeric values only) and the event time (as Unix seconds) get count, mean,
    min, max and exact quartiles; measures also get a standard deviation. Each data column is
    scanned once, and only numeric values are ranked.
    """
    column_name = F.col("column_name")
    occurrences = F.col("occurrences")
    non_null = F.zeroifnull(F.sum(occurrences)).alias("non_null")
    text_stats = (
        _count_column_values(df, TEXT_COLUMNS)
        .groupBy(column_name)
        .agg(
            non_null,
            F.count("text").alias("n_distinct"),
            F.max_by("text", F.struct(occurrences, -F.col("first_seen"))).alias("top"),
            F.max(occurrences).alias("freq"),
        )
    )
    numeric_counts = (
        _count_column_values(
            df, [column for column in DATA_COLUMNS if column not in TEXT_COLUMNS]
        )
        .withColumn(
            "value", F.coalesce(epoch_seconds(F.col("time")), to_number(F.col("text")))
        )
        .withColumn("n", F.when(F.isnull("value"), 0).otherwise(occurrences))
        .drop("time", "text")
    )
    numeric_stats = (
        rank_values(numeric_counts, ["column_name"], ties=["first_seen"])
        .groupBy(column_name)
        .agg(non_null, *ranked_statistics())
        .withColumn("std", F.when(column_name != EVENT_TIME, F.col("std")))
        .withColumnRenamed("n_values", "n_numeric")
    )
    return text_stats.unionByName(numeric_stats, allowMissingColumns=True)


def _count_column_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count occurrences of each distinct non-null value per column, in one scan and before parsing."""
    null_timestamp = "CAST(NULL AS TIMESTAMP_NTZ)"
    stack_rows = [
        (
            f"{index}, NULL, {name}"
            if name == EVENT_TIME
            else f"{index}, string({name}), {null_timestamp}"
        )
        for index, name in enumerate(columns)
    ]
    counts = (
        df.selectExpr(
            "obs_id",
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (index, text, time)",
        )
        .filter(F.isnotnull("text") | F.isnotnull("time"))
        .groupBy("index", "text", "time")
        .agg(F.count("*").alias("occurrences"), F.min("obs_id").alias("first_seen"))
        .withColumn("column_name", F.get(F.lit(list(columns)), "index"))
        .drop("index")
    )
    return with_placeholder_rows(counts, "column_name", columns)
