"""The all-time city summary, updated incrementally from new runs."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.operators.cleaning import clean_observations
from veleta.operators.moments import (
    MOMENTS_SCHEMA,
    city_moments,
    merge_moments,
    summarise_moments,
)
from veleta.operators.skew import lookup_join
from veleta.schemas import BIGINT, TEXT, build_schema
from veleta.sources.store import Store, Table

TOTALS = Table("city_totals", MOMENTS_SCHEMA)
PROCESSED_BATCHES = Table(
    "city_totals_batches", build_schema(batch_id=BIGINT, update=TEXT)
)


def initialise_summary(store: Store, history: DataFrame) -> None:
    """Build the stored totals from the history, unless they exist already."""
    if not store.is_written(TOTALS):
        store.replace(TOTALS, city_moments(history))


def add_batches(store: Store, raw: DataFrame) -> int:
    """Merge the unprocessed batches of ``raw`` into the totals, cleaning each batch separately.

    An update first records its batch ids and then replaces the totals under the same label. Only
    batches of committed updates count as processed, so a failure between the two writes causes
    no data loss or double counting. Returns the number of batches added.
    """
    uncommitted = sorted(store.runs(PROCESSED_BATCHES) - store.runs(TOTALS))
    processed = store.read(PROCESSED_BATCHES).filter(~F.col("update").isin(uncommitted))
    new_rows = lookup_join(raw, processed, ["batch_id"]).filter(F.isnull("update"))
    update_id = uuid.uuid4().hex
    new_batches = new_rows.select(
        "batch_id", F.lit(update_id).alias("update")
    ).distinct()
    n_added = store.append(PROCESSED_BATCHES, new_batches, update_id)
    if n_added:
        moments = city_moments(clean_observations(new_rows, per_batch=True))
        store.replace(TOTALS, merge_moments(store.read(TOTALS), moments), update_id)
    return n_added


def read_summary(store: Store) -> DataFrame:
    """Return row counts, temperature and humidity statistics per city from the stored totals."""
    return summarise_moments(store.read(TOTALS))
