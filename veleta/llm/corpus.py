"""Helpers for reading a corpus, keying its documents and looking up texts by id."""

import pickle
from collections.abc import Callable

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from veleta.operators.skew import MAX_BROADCAST_GROUPS
from veleta.session import SHUFFLE_PARTITIONS_CONF
from veleta.sources.datasets import get_table_path

# Composite key for a text: ``variant`` distinguishes different texts with the same ``doc_id``.
TEXT_KEY = ["doc_id", "variant"]

ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 4_000_000


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(get_table_path(data_dir, name))


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Each running task holds several copies of a batch outside the JVM heap.
    """
    if spark.conf.get(ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_CONF_KEY, ARROW_BATCH_BYTES)


def select_utf8_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and the text as ``utf8`` bytes, ready for Python workers."""
    limit_arrow_batches(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("utf8"))
    # Even a no-op cast adds an alias that prevents Spark from reusing a shuffle of the texts.
    is_long = dict(texts.dtypes)["doc_id"] == "bigint"
    return (
        texts if is_long else texts.withColumn("doc_id", F.col("doc_id").cast("long"))
    )


def has_duplicate_ids(docs: DataFrame) -> bool:
    """Return whether any ``doc_id`` is duplicated, scanning only that column."""
    return not docs.groupBy("doc_id").count().filter(F.col("count") > 1).isEmpty()


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and the text as ``utf8`` bytes for every row.

    Results are joined back to their text on ``TEXT_KEY``, so rows with the same id but different
    texts never get each other's results. ``variant`` is a hash of the text, or 0 if all ids are
    unique, which adds almost no shuffle cost.
    """
    # A literal 0 would be optimized out of the join keys, forcing both sides to be reshuffled.
    zero = F.least(F.octet_length("utf8"), F.lit(0)).cast("long")
    variant = F.xxhash64("utf8") if has_duplicate_ids(docs) else zero
    return select_utf8_texts(docs).withColumn("variant", variant)


def join_findings(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join keyed texts to ``findings`` (one row per key). Null ids bypass the shuffle."""
    joined = texts.filter(F.isnotnull("doc_id")).join(findings, TEXT_KEY, "left")
    return joined.unionByName(
        texts.filter(F.isnull("doc_id")), allowMissingColumns=True
    )


def compute_num_partitions(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return a partition count that bounds partition size and gives every shuffle task work."""
    return max(
        -(-total_size // partition_size),
        2 * int(spark.conf.get(SHUFFLE_PARTITIONS_CONF)),
    )


def total_bytes(texts: DataFrame) -> int:
    """Return the total bytes in the ``utf8`` column, used by operators to size partitions."""
    return texts.agg(F.sum(F.octet_length("utf8"))).first()[0] or 0


def filter_by_doc_ids(
    df: DataFrame, doc_ids: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose ``doc_id`` is in the materialized table ``doc_ids``; ``left_anti`` drops them.

    Up to ``MAX_BROADCAST_GROUPS`` ids are broadcast to avoid shuffling ``df``.
    """
    ids = doc_ids.select(F.col("doc_id").alias("listed_id"))
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_GROUPS else ids.distinct()
    return df.join(ids, df["doc_id"] == ids["listed_id"], how)


class _PickleByValue:
    """Wrapper that serializes ``value`` with cloudpickle and unpickles as ``value`` itself.

    Broadcasts use standard pickle, which would store only a reference to the value's class.
    """

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast an object from this package without requiring the package on executors."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def covered_length(spans: Column) -> Column:
    """Count the positions covered by an array of possibly overlapping ``(start, end)`` structs."""
    initial = F.struct(
        F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("reach")
    )

    def merge_span(acc: Column, span: Column) -> Column:
        max_end = F.greatest(acc["reach"], span["end"])
        added_length = max_end - F.greatest(acc["reach"], span["start"])
        return F.struct((acc["n"] + added_length).alias("n"), max_end.alias("reach"))

    return F.aggregate(F.sort_array(spans), initial, merge_span)["n"]
