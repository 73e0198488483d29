"""Best-fit packing of documents into training sequences, with optimality gap reporting.

Only documents longer than a sequence are split. The chunks are distributed round-robin across
partitions of bounded size, and each partition is packed with best-fit decreasing. Dual-feasible
functions give a lower bound on its sequence count (Fekete and Schepers, 2001); a partition that
meets the bound is optimal and is not repacked. Partitions with a gap are paired, the chunks in each
pair's underfilled sequences are repacked together, and the bounds are recomputed. Packing shuffles
only chunk lengths, never token data.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    concat_ranges,
    slice_batches,
)
from veleta.llm.corpus import broadcast_model, select_utf8_texts
from veleta.llm.tokens import Encoder, vocabulary_path
from veleta.operators.ordering import number_rows
from veleta.operators.skew import lookup_join
from veleta.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
CHUNKS_PER_PARTITION = 20_000
REPACK_ROUNDS = 3

_MAX_DUAL_FEASIBLE_STEPS = 20
_PLACEMENT_SCHEMA = (
    "_piece long, length long, part long, sequence_id long, offset long, bound long"
)


def chunk_documents(
    docs: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT_ID,
) -> DataFrame:
    """Tokenize documents and split them into chunks of at most ``capacity`` tokens.

    Returns one row per chunk with ``doc_id``, a zero-based ``piece`` index, ``start``, ``length``
    and the 32-bit token ``ids``. ``end_id`` is appended to every document, so a null or empty text
    yields one token. If a document exceeds ``capacity``, its first chunk holds the remainder and the
    others are full. Each input row is a separate document, regardless of its id. ``vocabulary`` is
    a path on the driver.
    """
    encoder = broadcast_model(
        docs.sparkSession, Encoder(vocabulary or vocabulary_path())
    )

    def tokenize_and_chunk(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            tokens = encoder.value.encode(batch["utf8"])
            ids = np.insert(tokens.values, tokens.bounds[1:], end_id)
            n_chunks = tokens.sizes // capacity + 1
            rows = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_index = concat_ranges(0, n_chunks)
            end = tokens.sizes[rows] % capacity + 1 + chunk_index * capacity
            length = np.minimum(end, capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(rows),
                    "piece": chunk_index.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(ids, sizes_to_bounds(length)),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return select_utf8_texts(docs).mapInArrow(tokenize_and_chunk, schema)


def pack_chunks(
    chunks: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    partition_size: int = CHUNKS_PER_PARTITION,
    rounds: int = REPACK_ROUNDS,
) -> DataFrame:
    """Pack chunks, adding ``sequence_id``, ``offset`` and the partition's ``part`` and ``bound``.

    ``chunks`` must have ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; other columns
    are passed through. Repacking stops when fewer than two partitions have a gap, when a round does
    not reduce the sequence count, or after ``rounds`` rounds. Every chunk is always assigned; use
    ``compute_optimality_gaps`` to inspect the remaining gaps. Ties in length are broken by
    ``doc_id`` and ``piece``.
    """
    chunks = chunks.drop("sequence_id", "offset", "part", "bound")
    indexed = materialize(chunks.withColumn("_row", F.monotonically_increasing_id()))
    sort_keys = [F.desc("length"), "doc_id", "piece", "_row"]
    ranked = number_rows(indexed.select("length", *sort_keys[1:]), sort_keys)
    ranked = ranked.select(
        "_row", F.col("pos").alias("_piece"), F.col("length").cast("long")
    )
    # Assign round-robin by descending length so partitions get similar length distributions.
    n_partitions = max(-(-indexed.count() // partition_size), 1)
    partitioned = ranked.select(
        "_piece", "length", (F.col("_piece") % n_partitions).alias("part")
    )
    placements = materialize(
        partitioned.groupBy("part").applyInPandas(
            lambda pdf: _with_lower_bound(_pack_partition(pdf, capacity), capacity),
            _PLACEMENT_SCHEMA,
        )
    )

    prev_n_sequences = None
    for round_index in range(rounds):
        gaps = materialize(compute_optimality_gaps(placements))
        n_with_gap, n_sequences = gaps.agg(
            F.count_if(F.col("gap") > 0), F.sum("n_sequences")
        ).first()
        if n_with_gap < 2 or n_sequences == prev_n_sequences:
            break
        placements = materialize(
            _run_repack_round(placements, gaps, round_index, capacity)
        )
        prev_n_sequences = n_sequences
    row_placements = (
        ranked.drop("length").join(placements.drop("length"), "_piece").drop("_piece")
    )
    return indexed.join(row_placements, "_row").select(
        *chunks.columns, "sequence_id", "offset", "part", "bound"
    )


def compute_optimality_gaps(placements: DataFrame) -> DataFrame:
    """Return ``n_sequences``, its lower ``bound`` and the ``gap`` between them for each ``part``."""
    return (
        placements.groupBy("part")
        .agg(
            F.count_if(F.col("offset") == 0).alias("n_sequences"),
            F.max("bound").alias("bound"),
        )
        .withColumn("gap", F.col("n_sequences") - F.col("bound"))
    )


def assemble_sequences(placements: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        placements.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def pack_best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item to the fullest bin it fits in, and return the bin ids and offsets."""
    residuals = []
    bins_by_residual = defaultdict(list)
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_fit_index = bisect_left(residuals, length)
        if best_fit_index == len(residuals):
            residual, bin_id = capacity, item_index
        else:
            residual = residuals[best_fit_index]
            bin_id = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                del residuals[best_fit_index]
        bin_ids.append(bin_id)
        offsets.append(capacity - residual)
        if not bins_by_residual[residual - length]:
            insort(residuals, residual - length)
        bins_by_residual[residual - length].append(bin_id)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function rescales lengths so that any items that fit in one bin still do, which
    makes the rescaled total a valid bound. The functions used here drop lengths below a threshold
    and round up those within that threshold of the capacity. The remaining lengths are either
    rounded down by a ``k``-step staircase function or left unchanged.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    thresholds = np.arange(capacity // 2 + 1)
    best_bound = 0
    for k in [*range(1, _MAX_DUAL_FEASIBLE_STEPS + 1), max(capacity - 1, 1)]:
        step, remainder = np.divmod((k + 1) * sizes, capacity)
        prefix_sums = sizes_to_bounds(
            counts * np.where(remainder == 0, k * sizes, step * capacity)
        )
        n_large = len(lengths) - sizes_to_bounds(counts)[capacity + 1 - thresholds]
        medium_total = prefix_sums[capacity + 1 - thresholds] - prefix_sums[thresholds]
        best_bound = max(
            best_bound, int((n_large - (-medium_total // (k * capacity))).max())
        )
    return best_bound


def _pack_partition(chunks: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack with best-fit decreasing, using each sequence's first ``_piece`` as its id."""
    if not chunks["length"].between(1, capacity).all():
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    chunks = chunks.sort_values("_piece")
    bin_ids, offsets = pack_best_fit(chunks["length"].tolist(), capacity)
    return chunks.assign(
        sequence_id=chunks["_piece"].to_numpy()[bin_ids],
        offset=np.array(offsets, np.int64),
    )


def _with_lower_bound(partition: pd.DataFrame, capacity: int) -> pd.DataFrame:
    return partition.assign(
        bound=bin_count_lower_bound(partition["length"].to_numpy(), capacity)
    )


def _run_repack_round(
    placements: DataFrame, gaps: DataFrame, round_index: int, capacity: int
) -> DataFrame:
    """Pair the partitions that have a gap, using a per-round hash order, and repack each pair."""
    ranked = number_rows(
        gaps.filter(F.col("gap") > 0), [F.xxhash64("part", F.lit(round_index)), "part"]
    )
    pairs = ranked.select("part", F.ceil(F.col("pos") / 2).alias("pair"))
    paired = lookup_join(placements, pairs, ["part"])
    repacked = (
        paired.filter(F.isnotnull("pair"))
        .groupBy("pair")
        .applyInPandas(
            lambda pdf: _repack_partition_pair(pdf.drop(columns="pair"), capacity),
            _PLACEMENT_SCHEMA,
        )
    )
    return paired.filter(F.isnull("pair")).drop("pair").unionByName(repacked)


def _repack_partition_pair(pair: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Repack two partitions' underfilled sequences together if that reduces the sequence count.

    The fuller half of the sequences is then assigned to one partition, which may now meet its lower
    bound. The unused capacity is concentrated in the other, where it can be combined with that of
    another partition in the next round.
    """

    def get_sequence_lengths(chunks: pd.DataFrame) -> pd.Series:
        return chunks.groupby("sequence_id")["length"].transform("sum")

    is_underfilled = get_sequence_lengths(pair) < capacity
    repacked = _pack_partition(pair[is_underfilled], capacity)
    if (
        repacked["sequence_id"].nunique()
        < pair[is_underfilled]["sequence_id"].nunique()
    ):
        pair = pd.concat([pair[~is_underfilled], repacked])
    pair = pair.iloc[np.lexsort([pair["sequence_id"], -get_sequence_lengths(pair)])]
    in_fuller_half = pair["sequence_id"].isin(
        pair["sequence_id"].iloc[: len(pair) // 2]
    )
    pair = pair.assign(
        part=np.where(in_fuller_half, pair["part"].min(), pair["part"].max())
    )
    return pd.concat(
        [
            _with_lower_bound(partition, capacity)
            for _, partition in pair.groupby("part")
        ]
    )
