"""Helpers for starting streaming queries that write to a store."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from veleta.session import clone_session
from veleta.sources.store import Store

# For state that grows with the number of cities, which the default state store keeps on the heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# For a few dozen rows of state: every micro-batch writes one state file per shuffle partition.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
    every_s: float | None = None,
    settings: Mapping[str, str] | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of ``stream_df`` to ``write_batch``.

    ``settings`` apply to this query only. The query triggers every ``every_s`` seconds; if that is
    omitted, it processes the available data and stops. Its checkpoint is kept in the store under
    ``name``, and a restart resumes from there. The in-flight batch is replayed on restart, so
    ``write_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": f"{every_s} seconds"} if every_s else {"availableNow": True}
    )
    return (
        (_with_isolated_session(stream_df, settings) if settings else stream_df)
        .writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{name}")
        .trigger(**trigger)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .start()
    )


def _with_isolated_session(
    stream_df: DataFrame, settings: Mapping[str, str]
) -> DataFrame:
    """Rebind the plan to a cloned session so that ``settings`` do not affect other jobs."""
    cloned_session = clone_session(stream_df.sparkSession, settings)
    dataset_class = getattr(cloned_session._jvm, "org.apache.spark.sql.classic.Dataset")
    plan = stream_df._jdf.queryExecution().analyzed()
    return DataFrame(
        dataset_class.ofRows(cloned_session._jsparkSession, plan), cloned_session
    )
