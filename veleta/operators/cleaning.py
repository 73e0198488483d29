"""Validate, cast, deduplicate and enrich raw observations for downstream stages."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.conventions import Conventions
from veleta.functions.aggregates import first_row
from veleta.functions.bands import temperature_category
from veleta.functions.numbers import finite_or_null, to_number, to_numbers
from veleta.functions.times import weekday_name
from veleta.operators.skew import lookup_join
from veleta.schemas import (
    ARRIVAL_ORDER_COLUMNS,
    CATEGORY,
    CITY,
    DATA_COLUMNS,
    DESCRIPTION,
    EVENT_TIME,
    ID_COLUMNS,
    MEASURE_COLUMNS,
    OBSERVATION_KEY,
    TEMPERATURE,
    WEEKDAY,
)
from veleta.session import materialize

REQUIRED_COLUMNS = (TEMPERATURE, CITY, DESCRIPTION)


def is_incomplete(required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """Return whether any required column is null. Empty strings do not count as missing."""
    return reduce(operator.or_, map(F.isnull, required))


def drop_incomplete(
    df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any required column."""
    return df.filter(~is_incomplete(required))


def as_number(df: DataFrame, column: str) -> Column:
    """Cast a string or numeric column of ``df`` to a finite double, or null if invalid."""
    if dict(df.dtypes)[column] == "string":
        return to_number(F.col(column))
    return finite_or_null(F.col(column).cast("double"))


def with_numeric_measures(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast the measures to doubles, replacing non-numeric values with null."""
    return df.withColumns(_numeric_casts(df, columns))


def _numeric_casts(df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    if all(dtype == "string" for name, dtype in df.dtypes if name in columns):
        return to_numbers({name: F.col(name) for name in columns})
    return {name: as_number(df, name) for name in columns}


def coerce_numeric(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast the measures to doubles and drop rows without a numeric temperature."""
    return with_numeric_measures(
        df.filter(as_number(df, TEMPERATURE).isNotNull()), columns
    )


def deduplicate_with_counts(
    df: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    on: Sequence[str] = OBSERVATION_KEY,
) -> DataFrame:
    """Keep the first row per ``on`` key and add ``n_copies``, the number of rows with that key.

    Null keys compare equal. This uses an aggregation rather than a window, so heavily duplicated
    keys are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in on]
    n_copies = F.count("*").alias("n_copies")
    if len(order_by) == 1:
        # Plain columns keep the faster hash aggregation; a struct would need a sort.
        deduped = df.groupBy(*on).agg(
            n_copies, *[F.min_by(c, *order_by).alias(c) for c in value_cols]
        )
    else:
        deduped = df.groupBy(*on).agg(
            n_copies, first_row(order_by, value_cols).alias("_first")
        )
        deduped = deduped.withColumns(
            {name: F.col("_first")[name] for name in value_cols}
        )
    return deduped.select(*df.columns, "n_copies")


def drop_duplicate_rows(
    df: DataFrame,
    order_by: Sequence[str] = ARRIVAL_ORDER_COLUMNS,
    on: Sequence[str] = OBSERVATION_KEY,
) -> DataFrame:
    """Deduplicate on the ``on`` columns, keeping the first row by ``order_by``."""
    return deduplicate_with_counts(df, order_by, on).drop("n_copies")


def count_duplicates(df: DataFrame, on: Sequence[str] = OBSERVATION_KEY) -> DataFrame:
    """Return one row with ``n_duplicates``, the number of rows that deduplication would drop."""
    key_counts = df.groupBy(*on).count()
    return key_counts.agg(F.zeroifnull(F.sum(F.col("count") - 1)).alias("n_duplicates"))


def enrich(
    df: DataFrame, lang: str | None = None, cuts: Sequence[float] | None = None
) -> DataFrame:
    """Add the UTC weekday and the temperature band, defaulting to the session's conventions."""
    conventions = Conventions.of(df.sparkSession)
    return df.withColumns(
        {
            WEEKDAY: weekday_name(F.col(EVENT_TIME), lang or conventions.weekday_lang),
            CATEGORY: temperature_category(
                F.col(TEMPERATURE), cuts or conventions.band_cuts
            ),
        }
    )


def filter_valid_observations(raw: DataFrame) -> DataFrame:
    """Return the complete rows with a numeric temperature, typed but not yet deduplicated.

    Input without a ``batch_id`` column, such as data loaded from files, is assigned to batch 0.
    """
    if "batch_id" not in raw.columns:
        raw = raw.withColumn("batch_id", F.lit(0).cast("long"))
    return (
        raw.select(*ID_COLUMNS, *DATA_COLUMNS)
        .transform(drop_incomplete)
        .transform(coerce_numeric)
    )


def clean_observations(raw: DataFrame, per_batch: bool = False) -> DataFrame:
    """Drop invalid rows, deduplicate keeping the lowest ``obs_id``, and add weekday and band.

    Deduplication runs after casting, so ``20.5`` equals ``20.50``. With ``per_batch`` each batch
    is deduplicated separately, so duplicates across batches are kept. Cleaning is idempotent.
    """
    on = (*OBSERVATION_KEY, "batch_id") if per_batch else OBSERVATION_KEY
    return enrich(drop_duplicate_rows(filter_valid_observations(raw), on=on))


def clean_latest_observations(raw: DataFrame) -> DataFrame:
    """Return the rows of :func:`clean_observations` at each city's latest event time.

    Duplicates share a city and event time, so older rows can be filtered out before parsing and
    deduplication. A null event time is treated as the oldest.
    """
    valid_df = raw.filter(_rejection_reason(raw).isNull())
    latest_times = materialize(
        valid_df.groupBy(CITY).agg(F.max(EVENT_TIME).alias("_newest"))
    )
    joined_df = lookup_join(raw, latest_times, [CITY])
    return clean_observations(
        joined_df.filter(F.col(EVENT_TIME).eqNullSafe(F.col("_newest")))
    )


def _rejection_reason(raw: DataFrame) -> Column:
    """Return the reason a raw row is invalid, or null if it is valid."""
    is_non_numeric = as_number(raw, TEMPERATURE).isNull()
    return F.when(is_incomplete(), "incomplete").when(is_non_numeric, "non_numeric")


def cleaning_audit(raw: DataFrame, cleaned: DataFrame | None = None) -> DataFrame:
    """Return one row counting the raw rows by outcome: incomplete, non-numeric, duplicate or kept.

    Pass ``cleaned`` if it is already materialized; the audit then needs no shuffle of its own.
    """
    if cleaned is None:
        cleaned = clean_observations(raw)
    outcomes = raw.select(
        F.coalesce(_rejection_reason(raw), F.lit("usable")).alias("fate")
    )
    outcomes = outcomes.union(cleaned.select(F.lit("kept")))
    outcome = F.col("fate")
    return outcomes.agg(
        F.count_if(outcome != "kept").alias("rows_in"),
        F.count_if(outcome == "incomplete").alias("incomplete"),
        F.count_if(outcome == "non_numeric").alias("non_numeric"),
        (F.count_if(outcome == "usable") - F.count_if(outcome == "kept")).alias(
            "duplicate"
        ),
        F.count_if(outcome == "kept").alias("rows_out"),
    )


def cleaning_rejects(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cleaning drops, with a ``reason`` and, for duplicates, ``kept_obs_id``.

    Rows are joined to their first occurrence rather than ranked in a window, so a heavily
    duplicated key is spread over many tasks. Invalid rows skip the join and are never shuffled.
    """
    duplicate_groups = materialize(
        deduplicate_with_counts(filter_valid_observations(raw).drop("batch_id"))
        .filter(F.col("n_copies") > 1)
        .select(
            F.xxhash64(*DATA_COLUMNS).alias("_hash"),
            F.struct(*DATA_COLUMNS).alias("_kept"),
            F.col("obs_id").alias("kept_obs_id"),
            F.col("n_copies").alias("count"),
        )
    )
    casts = {
        f"_{name}": expr for name, expr in _numeric_casts(raw, MEASURE_COLUMNS).items()
    }
    typed_cols = [
        f"_{name}" if name in MEASURE_COLUMNS else name for name in DATA_COLUMNS
    ]
    valid_df = raw.filter(_rejection_reason(raw).isNull()).withColumns(casts)
    hashed_df = valid_df.withColumn("_hash", F.xxhash64(*typed_cols))
    is_duplicate = (F.col("obs_id") > F.col("kept_obs_id")) & (
        F.struct(*typed_cols) == F.col("_kept")
    )
    duplicates_df = (
        lookup_join(
            hashed_df,
            duplicate_groups,
            ["_hash"],
            where=is_duplicate,
            sizes=duplicate_groups,
        )
        .filter(F.isnotnull("kept_obs_id"))
        .select(*raw.columns, F.lit("duplicate").alias("reason"), "kept_obs_id")
    )
    invalid_df = raw.withColumn("reason", _rejection_reason(raw)).filter(
        F.isnotnull("reason")
    )
    return duplicates_df.unionByName(invalid_df, allowMissingColumns=True)
