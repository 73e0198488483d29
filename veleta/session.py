"""SparkSession setup, the shared staging directory and concurrent Spark jobs."""

import functools
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"
MAX_PARALLEL_JOBS = 8
# In memory, observations take about eight times their Parquet size: 256 MB per task.
PARQUET_BYTES_PER_PARTITION = 32 * 2**20
MAX_PARTITIONS = 200_000
MIN_BYTES_PER_TASK = 4 * 2**20


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create the library's session. Master and resources are left to ``spark-submit``."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # A full run has several hundred stages, many of which can share their generated code.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("veleta")
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with config overrides that do not affect the original."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(settings)
    )


def tune_shuffle_partitions(spark: SparkSession, parquet_bytes: int) -> None:
    """Set the shuffle partition count from the input size, unless it is already configured."""
    if spark.conf.get(SHUFFLE_PARTITIONS_CONF, None) is None:
        num_partitions = min(
            parquet_bytes // PARQUET_BYTES_PER_PARTITION, MAX_PARTITIONS
        )
        spark.conf.set(
            SHUFFLE_PARTITIONS_CONF,
            max(num_partitions, spark.sparkContext.defaultParallelism),
        )


@functools.cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="veleta-", ignore_cleanup_errors=True)


def create_shared_dir(spark: SparkSession, prefix: str) -> str:
    """The path of a new folder that every executor can reach, below ``spark.checkpoint.dir``.

    Only a single-machine session may leave that setting out. It gets a temporary folder that lasts
    as long as the process.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise ValueError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_exprs = [
        f"CAST(NULL AS {c.dataType.simpleString()}) AS `{c.name}`" for c in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory, or to a new ``path``, and read it back.

    The rows are computed once and survive executor loss. Downstream steps benefit from column
    pruning and accurate size statistics. The output is coalesced so that a small table is not
    written as one tiny file per shuffle partition.
    """
    spark = df.sparkSession
    path = path or create_shared_dir(spark, "stage")
    df.coalesce(_estimate_task_count(df)).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _estimate_task_count(df: DataFrame) -> int:
    """Estimate a task count from the size of the inputs to ``df``, with at least one per core."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    input_bytes = sum(
        int(leaves.apply(i).computeStats().sizeInBytes()) for i in range(leaves.size())
    )
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(min(input_bytes // MIN_BYTES_PER_TASK, 2**31 - 1), num_cores)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= max(
        threshold, 0
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block, e.g. to write it to several tables.

    Lineage is preserved, so partitions lost with an executor are recomputed.
    """
    if df.is_cached:
        yield df
        return
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_together(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so the cluster is not idle during a step's last stage."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
