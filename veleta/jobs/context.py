"""Job run context: input resolution, store location and table seeding."""

import logging
import uuid
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from veleta.sources.datasets import (
    INPUT_SCHEMAS,
    table_exists,
    read_table,
    get_table_path,
)
from veleta.sources.store import Store, Table
from veleta.sources.tables import (
    HISTORY_TABLE,
    MONITOR_LOG_TABLE,
    RAW_OBSERVATIONS_TABLE,
    SNAPSHOT_TABLE,
)

logger = logging.getLogger(__name__)

# Fixed timestamp for runs on recorded input, so that the output is deterministic.
DEFAULT_CLOCK = datetime(2024, 4, 1)

# Maps each store table to the input table that seeds it.
SEED_INPUTS = {
    SNAPSHOT_TABLE: "weather_snapshot",
    HISTORY_TABLE: "weather_history",
    MONITOR_LOG_TABLE: "monitor_log",
}
_INPUT_TO_STORE_TABLE = {name: table for table, name in SEED_INPUTS.items()} | {
    "raw_observations": RAW_OBSERVATIONS_TABLE
}


@dataclass(frozen=True)
class Run:
    """Context for a single execution of a job that writes tables.

    ``store_dir`` is the store root, by default a new directory under ``spark.checkpoint.dir``.
    ``now`` is the run timestamp; if unset, live jobs use the current time and other jobs use
    ``DEFAULT_CLOCK``. Reuse the ``label`` of an interrupted run to resume it.
    """

    store_dir: str | None = None
    now: datetime | None = None
    label: str = field(default_factory=lambda: uuid.uuid4().hex)

    @property
    def stamp(self) -> datetime:
        """The insertion timestamp for rows loaded from recorded input."""
        return self.now or DEFAULT_CLOCK


def read_input(
    spark: SparkSession, data_dir: str, name: str, keep_nan: bool = False
) -> DataFrame:
    """Read an input table, or the current version of its store table if ``data_dir`` is a store."""
    if name in _INPUT_TO_STORE_TABLE and not table_exists(spark, data_dir, name):
        store = Store(spark, data_dir)
        if any(map(store.is_written, _INPUT_TO_STORE_TABLE.values())):
            return store.read(_INPUT_TO_STORE_TABLE[name]).select(
                INPUT_SCHEMAS[name].names
            )
    return read_table(spark, data_dir, name, keep_nan)


def open_store(
    spark: SparkSession, data_dir: str, run: Run | None, *tables: Table
) -> Store:
    """Open the run's store, seeding unwritten ``tables`` from their inputs without copying data."""
    store = Store(spark, run and run.store_dir)
    logger.info("Using the store at %s", store.root)
    for table in tables:
        if not store.is_written(table) and table_exists(
            spark, data_dir, SEED_INPUTS[table]
        ):
            store.adopt(table, get_table_path(data_dir, SEED_INPUTS[table]))
    return store


def open_partitioned_history(
    spark: SparkSession, data_dir: str, run: Run | None
) -> Store:
    """Open the run's store, seeding an unwritten history with a copy partitioned by event date."""
    store = open_store(spark, data_dir, run)
    if not store.is_written(HISTORY_TABLE) and table_exists(
        spark, data_dir, SEED_INPUTS[HISTORY_TABLE]
    ):
        store.replace(
            HISTORY_TABLE, read_table(spark, data_dir, SEED_INPUTS[HISTORY_TABLE])
        )
    return store
