"""Exact similarity join of query passages against all earlier passages, using prefix filtering.

Similar passages differ in only a few shingles, so any match must contain one of the query's rarest
shingles. Only those are used as probes, and each is looked up across all of its occurrences. Text
that is merely adjacent to a common passage is therefore never compared with that passage's copies.

Occurrences with identical context are deduplicated, keeping the earliest. The remaining occurrences
of a frequent shingle are hash-partitioned into blocks, as are the passages that probe for it, and
every probe block is compared with every source block.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    ROW_STRIDE,
    RaggedArray,
    sizes_to_bounds,
    flatten_structs,
    merge_spans,
    concat_ranges,
    sizes_to_row_indices,
    runs,
    slice_batches,
    sliding_minimum,
    rebatch_by_key,
    iter_struct_rows,
    get_text_bytes,
)
from veleta.llm.collisions import Occurrences, find_shared_occurrences
from veleta.llm.corpus import TEXT_KEY, filter_by_doc_ids
from veleta.operators.skew import ROWS_PER_PART, lookup_join
from veleta.session import materialize

ROWS_PER_BLOCK = 1_000

_RANKED_AT_ONCE = 2**12
# Prevents floating-point rounding from excluding a passage that is exactly at the threshold.
_EPSILON = 1e-6
_PROBE_COLUMNS = [*TEXT_KEY, "key", "start", "end", "max_size", "n_occurrences"]
_MATCH_FIELDS = dict.fromkeys([*TEXT_KEY, "start", "last", "source_id"], pa.int64()) | {
    "similarity": pa.float64()
}


def count_interval_coverage(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> np.ndarray:
    """Count the half-open intervals that cover each position in ``range(size)``."""
    start_counts, end_counts = (
        np.bincount(points, minlength=size)[:size] for points in (starts, ends)
    )
    return np.cumsum(start_counts - end_counts)


def with_occurrence_key(occurrences: DataFrame) -> DataFrame:
    """Add a join ``key`` to ``find_shared_occurrences`` rows, equal for all repeats of a value."""
    key = F.xxhash64("first_doc_id", "first_variant", "first_start", "tag")
    return occurrences.withColumn("key", key)


def lookup_occurrences(
    occurrences: DataFrame, queries: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return the occurrences of each queried ``key`` up to ``last_id``, its largest query doc id.

    ``extra_aggs`` are additional aggregates computed per key over ``queries``.
    """
    last_id = F.max("doc_id").alias("last_id")
    count = F.max("n_occurrences").alias("count")
    query_keys = materialize(queries.groupBy("key").agg(last_id, count, *extra_aggs))
    hot_keys = query_keys.filter(F.col("count") > ROWS_PER_PART)
    positions = occurrences.select("key", *TEXT_KEY, "start", "size")
    return lookup_join(positions, query_keys, ["key"], sizes=hot_keys).filter(
        "doc_id <= last_id"
    )


def collect_per_text(rows: DataFrame, name: str, *fields: str) -> DataFrame:
    """Group ``rows`` by text and collect ``fields`` into an array-of-structs column ``name``."""
    return rows.groupBy(TEXT_KEY).agg(F.collect_list(F.struct(*fields)).alias(name))


def join_similar_passages(
    shingled: DataFrame, queries: DataFrame, span: int, similarity: float
) -> DataFrame:
    """Return the spans of query passages that are similar to a passage with a smaller ``doc_id``.

    ``shingled`` is a materialized table with each text's 64-bit shingles in ``utf8`` (0 for masked
    shingles) and the number of unmasked shingles in ``n_shingles``. ``queries`` has one row per
    text, with half-open ranges of passage start positions in ``wanted``. Each output row has the
    span's ``start`` and ``last`` shared shingle, its ``source_id`` and its minimum ``similarity``.
    """
    total_shingles = shingled.agg(F.sum("n_shingles")).first()[0] or 0
    shared, _ = find_shared_occurrences(
        shingled, partial(_extract_shingle_keys, span=span), total_shingles
    )
    shared = with_occurrence_key(shared)
    repeats = filter_by_doc_ids(shared.filter("first_doc_id < doc_id"), queries)
    probes = materialize(
        collect_per_text(repeats, "repeats", "key", "start", "size", "n_occurrences")
        .join(queries, TEXT_KEY)
        .mapInArrow(
            partial(_select_probes, span=span, similarity=similarity),
            ", ".join(f"{name} long" for name in _PROBE_COLUMNS),
        )
    )
    source_ranges = materialize(
        lookup_occurrences(shared, probes, F.max("max_size").alias("max_size"))
        .filter("doc_id < last_id AND size <= max_size")
        .withColumns({"start": F.col("start") - span + 1, "end": F.col("start") + span})
        .select(*TEXT_KEY, "key", "size", "start", "end")
    )
    sources = materialize(
        _with_excerpts(source_ranges, shingled, span)
        .groupBy("key", "size", "excerpt")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return (
        _build_candidate_blocks(probes, sources, shingled, span)
        .repartition("pair")
        .sortWithinPartitions("pair", "asks", "doc_id", "excerpt")
        .mapInArrow(
            partial(_compare_blocks, span=span, similarity=similarity),
            "doc_id long, variant long, start long, last long, source_id long, similarity double",
        )
        .groupBy(*TEXT_KEY, "start", "last")
        .agg(F.min(F.struct("source_id", "similarity")).alias("earliest"))
        .select(*TEXT_KEY, "start", "last", "earliest.*")
    )


def _build_candidate_blocks(
    probes: DataFrame, sources: DataFrame, shingled: DataFrame, span: int
) -> DataFrame:
    """Assign excerpts to blocks so each probe shares one ``pair`` with each candidate source."""
    n_blocks = F.ceil(F.count("*") / ROWS_PER_BLOCK)
    grid = materialize(
        sources.groupBy("key", "size")
        .agg(n_blocks.alias("across"), F.min("doc_id").alias("first_id"))
        .join(probes.groupBy("key").agg(n_blocks.alias("down")), "key")
    )
    sizes = grid.withColumn("count", F.greatest("across", "down") * ROWS_PER_BLOCK)

    def assign_blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("doc_id", "excerpt"), F.col(own)))
        rows = rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        pair = F.xxhash64("key", "size", "across", "down").alias("pair")
        return rows.select(pair, *TEXT_KEY, "start", "size", "excerpt")

    probe_side = materialize(
        lookup_join(probes, grid, ["key"], sizes=sizes)
        .filter("first_id < doc_id AND size <= max_size")
        .select(*TEXT_KEY, "key", "size", "start", "end", "across", "down")
    )
    probe_side = assign_blocks(
        _with_excerpts(probe_side, shingled, span), "down", "across"
    )
    source_side = lookup_join(sources, grid, ["key", "size"], sizes=sizes)
    source_side = assign_blocks(
        source_side.withColumns({"variant": F.lit(0), "start": F.lit(0)}),
        "across",
        "down",
    )
    return probe_side.withColumn("asks", F.lit(1)).union(
        source_side.withColumn("asks", F.lit(0))
    )


def _count_passage_shingles(tokens: np.ndarray, span: int) -> np.ndarray:
    """Count the distinct shingles in each passage."""
    order = np.argsort(tokens, kind="stable")
    previous = np.full(len(tokens), -1)
    duplicates = np.flatnonzero(np.diff(tokens[order]) == 0)
    previous[order[duplicates + 1]] = order[duplicates]
    ends = np.arange(1, len(tokens) + 1)
    return count_interval_coverage(
        np.maximum(previous + 1, ends - span), ends, len(tokens) - span + 1
    )


def _extract_shingle_keys(texts: RaggedArray, span: int) -> Occurrences:
    """Return an occurrence for each unmasked shingle.

    Its size is the minimum number of distinct shingles in any passage that contains it.
    """
    tokens = RaggedArray(texts.values.view("<u8"), texts.bounds // 8)
    positions = np.flatnonzero(tokens.values)
    keys = tokens.values[positions]
    rows = tokens.rows_of(positions)
    padded_positions = positions + rows
    sizes = _count_passage_shingles(keys, span)
    sizes[padded_positions[span - 1 :] - padded_positions[: len(sizes)] >= span] = span
    sizes = sliding_minimum(np.pad(sizes, span - 1, constant_values=span), span)
    return Occurrences(rows, keys, positions - tokens.bounds[rows], sizes)


def _select_probes(
    batches: Iterable[pa.RecordBatch], span: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        key, starts, ends, *rest = map(
            np.concatenate, zip(*_generate_probes(batch, span, similarity))
        )
        rows, start = np.divmod(starts, ROW_STRIDE)
        text_keys = (batch[name].take(rows) for name in TEXT_KEY)
        yield pa.record_batch(
            [*text_keys, key, start, start + ends - starts, *rest], names=_PROBE_COLUMNS
        )


def _iter_passage_starts(wanted: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield passage start positions in bounded chunks, offset by ``ROW_STRIDE`` per text.

    Each text is split after every ``_RANKED_AT_ONCE`` of its own passages, regardless of which
    other texts are in the batch.
    """
    rows, ranges = flatten_structs(wanted)
    lo, hi = merge_spans(
        *(rows * ROW_STRIDE + ranges[name] for name in ("start", "end"))
    )
    range_offsets = sizes_to_bounds(hi - lo)
    text_offsets = np.append(
        range_offsets[runs(lo // ROW_STRIDE)[0]], range_offsets[-1]
    )
    n_splits = -(-np.diff(text_offsets) // _RANKED_AT_ONCE)
    splits = (
        np.repeat(text_offsets[:-1], n_splits)
        + concat_ranges(0, n_splits) * _RANKED_AT_ONCE
    )
    for start, end in pairwise(
        [*splits[runs(splits // _RANKED_AT_ONCE)[0]], range_offsets[-1]]
    ):
        indices = np.arange(start, end)
        range_indices = np.searchsorted(range_offsets, indices, side="right") - 1
        yield lo[range_indices] + indices - range_offsets[range_indices]


def _generate_probes(
    batch: pa.RecordBatch, span: int, similarity: float
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield a batch's probe shingles, each with the range of the passages that use it.

    A source that lacks a passage's rarer shingles can share at most the remaining ones, so it can
    only match if it has at most ``max_size`` distinct shingles.
    """
    text_rows, repeats = flatten_structs(batch["repeats"])
    repeats["start"] += text_rows * ROW_STRIDE
    position_order = np.argsort(repeats["start"], kind="stable")
    repeat_positions = repeats["start"][position_order]
    for query_starts in _iter_passage_starts(batch["wanted"]):
        lo, hi = merge_spans(query_starts, query_starts + span)
        positions, (repeat_lo, repeat_hi) = concat_ranges(lo, hi - lo), np.searchsorted(
            repeat_positions, [lo, hi]
        )
        chunk_indices = position_order[concat_ranges(repeat_lo, repeat_hi - repeat_lo)]
        chunk = {name: values[chunk_indices] for name, values in repeats.items()}
        repeat_offsets = np.searchsorted(positions, chunk["start"])
        starts = np.searchsorted(positions, query_starts)

        order = np.lexsort([chunk["key"], chunk["n_occurrences"]])
        run_starts, run_lengths = runs(chunk["key"][order])
        keys, n_occurrences = (
            chunk[name][order[run_starts]] for name in ("key", "n_occurrences")
        )
        unseen_rank = np.int32(len(keys))
        ranks = np.full(len(positions), unseen_rank)
        sizes = np.zeros(len(positions), np.int64)
        ranks[repeat_offsets[order]], sizes[repeat_offsets] = (
            sizes_to_row_indices(run_lengths),
            chunk["size"],
        )

        sorted_ranks = np.sort(sliding_window_view(ranks, span)[starts], axis=1)[
            :, ::-1
        ]
        is_distinct = np.diff(sorted_ranks, axis=1, prepend=unseen_rank) != 0
        overlap = is_distinct.cumsum(axis=1)
        query_sizes = -sliding_minimum(-sizes, span)[starts, None]
        max_size = (
            np.floor(overlap / similarity + _EPSILON).astype(np.int64)
            + overlap
            - query_sizes
        )
        rows, columns = np.nonzero(is_distinct & (max_size >= overlap))
        order = np.argsort(sorted_ranks[rows, columns], kind="stable")
        rows, columns = rows[order], columns[order]
        rank = sorted_ranks[rows, columns]
        start = query_starts[rows]
        size_limit = max_size[rows, columns]
        # One probe covers up to ``span`` consecutive passages.
        group_breaks = (np.diff(rank, prepend=-1) != 0) | (
            np.diff(start, prepend=0) != 1
        )
        run_starts, run_lengths = runs(
            np.cumsum(concat_ranges(0, runs(group_breaks.cumsum())[1]) % span == 0)
        )
        rank = rank[run_starts]
        start = start[run_starts]
        size_limit = np.maximum.reduceat(size_limit, run_starts)
        yield keys[
            rank
        ], start, start + run_lengths - 1 + span, size_limit, n_occurrences[rank]


def _with_excerpts(ranges: DataFrame, shingled: DataFrame, span: int) -> DataFrame:
    """Add an ``excerpt`` column with the unmasked shingles from ``start`` to ``end``.

    ``ranges`` should be materialized. Shingle hashes are truncated to 32 bits, which is enough to
    compare two passages.
    """

    def extract_excerpts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            data, excerpts = get_text_bytes(batch["utf8"]), []
            for row, row_ranges in enumerate(iter_struct_rows(batch["places"])):
                tokens = data.row(row).view("<u8")
                tokens32, gaps = (
                    tokens.astype("<u4"),
                    np.r_[-1, np.where(tokens == 0)[0], len(tokens)],
                )
                next_gap = np.searchsorted(gaps, row_ranges["start"] + span - 1)
                lo = np.maximum(row_ranges["start"], gaps[next_gap - 1] + 1)
                hi = np.minimum(row_ranges["end"], gaps[next_gap])
                excerpts += [tokens32[a:b].tobytes() for a, b in zip(lo, hi)]
            result = pa.RecordBatch.from_struct_array(batch["places"].flatten())
            yield result.append_column("excerpt", pa.array(excerpts, pa.binary()))

    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in [*ranges.dtypes, ("excerpt", "binary")]
    )
    ranges_per_text = collect_per_text(ranges, "places", *ranges.columns)
    return (
        filter_by_doc_ids(shingled, ranges)
        .join(ranges_per_text, TEXT_KEY)
        .mapInArrow(extract_excerpts, schema)
    )


def _compare_blocks(
    batches: Iterable[pa.RecordBatch], span: int, similarity: float
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "pair"):
        data, rows = get_text_bytes(batch["excerpt"]), []
        tokens = RaggedArray(data.values.view("<u4"), data.bounds // 4)
        doc_ids, variants, starts, sizes, is_probe = (
            batch[name].to_numpy() for name in [*TEXT_KEY, "start", "size", "asks"]
        )
        for first, count in zip(*runs(batch["pair"].to_numpy())):
            end = first + count
            first_probe = end - is_probe[first:end].sum()
            source_counts = doc_ids[first:first_probe].searchsorted(
                doc_ids[first_probe:end]
            )
            if not source_counts.any():
                continue
            bounds = tokens.bounds[first : end + 1]
            codes = np.unique(
                tokens.values[bounds[0] : bounds[-1]], return_inverse=True
            )[1]
            block = RaggedArray(codes, bounds - bounds[0])
            source_bitmaps = _build_source_bitmaps(block, source_counts.max())
            for probe, n_sources in enumerate(source_counts.tolist(), first_probe):
                probe_tokens = block.row(probe - first)
                min_sizes = sizes[first : first + n_sources]
                matches = _match_passages(
                    probe_tokens, block, source_bitmaps, min_sizes, span, similarity
                )
                for *endpoints, source, score in matches:
                    match = *(starts[probe] + endpoints), doc_ids[first + source], score
                    rows.append((doc_ids[probe], variants[probe], *match))
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=pa.schema(_MATCH_FIELDS))


def _build_source_bitmaps(block: RaggedArray, n_sources: int) -> np.ndarray:
    """Build a bitmap per shingle code, marking which of the first ``n_sources`` rows contain it."""
    rows = sizes_to_row_indices(block.sizes[:n_sources])
    bitmaps = np.zeros((block.values.max() + 1, -(-n_sources // 8)), np.uint8)
    byte_offsets = block.values[: len(rows)] * bitmaps.shape[1] + (rows >> 3)
    np.bitwise_or.at(
        bitmaps.ravel(), byte_offsets, (128 >> (rows & 7)).astype(np.uint8)
    )
    return bitmaps


def _build_passage_windows(slots: np.ndarray, span: int) -> np.ndarray:
    """Return a strided view of the contiguous array ``slots``, with one row per passage.

    This is faster than ``sliding_window_view`` for short arrays.
    """
    return np.ndarray(
        (len(slots) - span + 1, span), slots.dtype, slots, strides=slots.strides * 2
    )


def _build_membership_matrix(slots: np.ndarray, span: int, n_slots: int) -> np.ndarray:
    """Build a multi-hot matrix with one row per passage and 1 at the slots of its shingles."""
    passages = _build_passage_windows(slots, span)
    matrix = np.zeros((len(passages), n_slots), np.float32)
    matrix[np.arange(len(passages))[:, None], passages] = 1
    return matrix


def _match_passages(
    own: np.ndarray,
    sources: RaggedArray,
    source_bitmaps: np.ndarray,
    min_sizes: np.ndarray,
    span: int,
    similarity: float,
) -> Iterator[tuple]:
    """Match each passage of ``own`` with the first source that has a similar one, at any offset.

    Only the first ``len(min_sizes)`` sources are considered.
    """
    if not len(min_sizes):
        return
    # Shingles that do not occur in ``own`` all map to slot 0.
    slots = np.zeros(len(source_bitmaps), np.min_scalar_type(len(own)))
    slots[own] = np.arange(1, len(own) + 1)
    own_matrix = _build_membership_matrix(slots[own], span, len(own) + 1)
    in_source = np.unpackbits(source_bitmaps[own], axis=1, count=len(min_sizes)).astype(
        np.float32
    )
    n_distinct = own_matrix.sum(axis=1, dtype=np.float64)
    max_overlap = in_source.T @ own_matrix[:, 1:].T
    is_candidate = (
        max_overlap / (n_distinct + np.maximum(min_sizes[:, None] - max_overlap, 0))
        >= similarity
    )
    while is_candidate.any():
        source = is_candidate.argmax() // len(own_matrix)
        tokens = sources.row(source)
        candidates = np.flatnonzero(is_candidate[source])
        source_matrix = _build_membership_matrix(slots[tokens], span, len(own) + 1)
        overlap = own_matrix[candidates] @ source_matrix.T
        scores = overlap / (
            n_distinct[candidates, None]
            + _count_passage_shingles(tokens, span)
            - overlap
        )
        is_similar = scores.max(axis=1) >= similarity
        matched = candidates[is_similar]
        scores = scores[is_similar]
        is_candidate[source] = is_candidate[:, matched] = False
        if not len(matched):
            continue
        passages = _build_passage_windows(slots[own], span)[matched]
        shared = source_matrix[scores.argmax(axis=1)[:, None], passages]
        starts = matched + shared.argmax(axis=1)
        ends = matched + span - shared[:, ::-1].argmax(axis=1)
        for start, end in zip(*merge_spans(starts, ends)):
            in_span = (starts >= start) & (starts < end)
            yield start, end - 1, source, scores[in_span].max(axis=1).min()
