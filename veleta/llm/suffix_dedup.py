"""Exact substring deduplication using a suffix array sharded across the cluster.

A byte is removed if it lies in a substring of ``length`` bytes that also occurs in a document with
a smaller ``doc_id``. Such substrings are the common prefixes of adjacent suffix array entries.

1. Every suffix gets an anchor, a content-defined substring of its first ``length`` bytes, so
   suffixes with equal prefixes have equal anchors.
2. Suffixes whose anchor occurs in no other document cannot match and are filtered out.
3. The rest are shuffled to their anchor's shard, with each run of consecutive suffixes as a segment.
4. Each shard sorts its suffixes by the difference-cover algorithm and compares adjacent prefixes.

Hashes are only used for partitioning. Matches are determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    sliding_uint64,
    merge_spans,
    mix64,
    concat_ranges,
    runs,
    slice_batches,
    sliding_minimum,
    iter_struct_rows,
    get_text_bytes,
)
from veleta.llm.collisions import Occurrences, find_shared_occurrences
from veleta.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    compute_num_partitions,
    total_bytes,
    join_findings,
)
from veleta.llm.difference_cover import build_suffix_array

MATCH_BYTES = 50
# Above this anchor frequency, suffixes are partitioned individually by full prefix to avoid skew.
HOT_ANCHOR_THRESHOLD = 50_000
# Sorting a shard takes about a hundred times this much memory.
SHARD_BYTES = 2**18

_MAX_REGION_BITS = 12
_MAX_CACHE_BYTES = 2**24
_DICT_ENTRY_BYTES = 100
# Sentinel shard id for segments that are partitioned by a hash of their content.
_SHARD_BY_CONTENT = -1
_SPAN_COLUMNS = [*TEXT_KEY, "start", "end"]
_SEGMENT_FIELDS = dict.fromkeys([*_SPAN_COLUMNS, "shard"], pa.int64()) | {
    "segment": pa.binary()
}


def remove_repeated_strings(
    docs: DataFrame, length: int = MATCH_BYTES, hot_anchor: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes per row.

    Texts are treated as UTF-8 bytes, and null as empty. Substrings are matched against the original
    input and never cross a document boundary; repeats within a single document are kept. Spans are
    half-open and may split a multi-byte character. Rows that share an id are not deduplicated
    against each other, and rows with a null id are excluded from matching.
    """
    if length < 8:
        raise ValueError("Strings must be at least 8 bytes long")
    texts = select_keyed_texts(docs)
    texts_with_id = texts.filter(F.isnotnull("doc_id"))
    expected_anchors = total_bytes(texts) * 3 // (2 * _count_anchor_candidates(length))
    shared_anchors, n_suffixes = find_shared_occurrences(
        texts_with_id, partial(_select_anchors, length=length), expected_anchors
    )
    n_shards = compute_num_partitions(docs.sparkSession, n_suffixes, SHARD_BYTES)

    shard = F.when(F.col("n_occurrences") > hot_anchor, _SHARD_BY_CONTENT).otherwise(
        F.pmod(_region_hash(), F.lit(n_shards))
    )
    run = F.struct("start", "size", shard.alias("shard"))
    candidate_runs = shared_anchors.groupBy(TEXT_KEY).agg(
        F.collect_set(run).alias("runs")
    )
    # Sort by id so that a retried task produces the same segments.
    sorted_texts = texts_with_id.join(candidate_runs, TEXT_KEY).sortWithinPartitions(
        TEXT_KEY
    )
    segments = sorted_texts.mapInArrow(
        partial(_extract_segments, length=length),
        "doc_id long, variant long, start long, end long, shard long, segment binary",
    )
    partition_key = (
        F.when(F.isnull("segment"), F.xxhash64("doc_id", "start"))
        .when(F.col("shard") == _SHARD_BY_CONTENT, F.xxhash64("segment"))
        .otherwise(F.col("shard"))
    )
    spans = (
        segments.withColumn("shard", F.pmod(partition_key, F.lit(n_shards)))
        .groupBy("shard")
        .applyInArrow(
            lambda table: _find_repeats_in_shard(table, length),
            "doc_id long, variant long, start long, end long",
        )
        .groupBy(TEXT_KEY)
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    )
    return join_findings(texts, spans).mapInArrow(
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start long, end long>>, kept binary",
    )


def _count_anchor_candidates(length: int) -> int:
    return (length - 6) // 2


def _select_anchors(texts: RaggedArray, length: int) -> Occurrences:
    """Select an anchor for each run of suffixes by mod-sampling (Groot Koerkamp and Pibiri, 2024).

    The prefix's short n-gram with the minimum hash is either the start or the end of the anchor.
    For a 50-byte prefix this gives a 29-byte anchor about every 15 bytes.
    """
    n_candidates = _count_anchor_candidates(length)
    ngram_bytes = length + 1 - 2 * n_candidates
    anchor_bytes = length + 1 - n_candidates
    windows = sliding_uint64(texts.values)
    ranks = ((windows & np.uint64(2 ** (8 * ngram_bytes) - 1)) * GOLDEN_RATIO_64).view(
        np.int64
    ) & -(2**32)
    ranks |= np.arange(len(ranks))
    suffixes = concat_ranges(texts.bounds[:-1], np.maximum(texts.sizes - length + 1, 0))
    positions = sliding_minimum(ranks, 2 * n_candidates)[suffixes] & (2**32 - 1)
    positions -= n_candidates * (positions - suffixes >= n_candidates)
    run_starts, run_lengths = runs(positions)
    anchors = positions[run_starts]
    starts = suffixes[run_starts]
    keys = np.zeros(len(anchors), np.uint64)
    for offset in _octet_offsets(anchor_bytes):
        keys = mix64(keys + windows[anchors + offset])
    rows = texts.rows_of(starts)
    return Occurrences(rows, keys, starts - texts.bounds[rows], run_lengths).joined()


def _octet_offsets(length: int) -> list[int]:
    """Return the offsets of 8-byte chunks that together cover exactly ``length`` bytes."""
    return [*range(0, length - 8, 8), length - 8]


def _region_hash() -> Column:
    """Return a hash that is the same for all occurrences of an anchor.

    Anchors that first occur close together share a hash, so a copied passage stays in one segment.
    More frequent anchors get narrower regions, which bounds the number of bytes per region.
    """
    uncapped_bits = F.floor(F.log2(1 + SHARD_BYTES / F.col("n_occurrences")))
    region_bits = F.least(uncapped_bits, F.lit(_MAX_REGION_BITS))
    region_index = F.floor(F.col("first_start") / F.pow(2, region_bits))
    return F.xxhash64("first_doc_id", "first_variant", region_bits, region_index)


def _extract_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes covered by each run of suffixes assigned to the same shard.

    Identical segments are combined map-side, before the shuffle. A segment that the task has already
    emitted for a smaller id is a full duplicate and is emitted without its bytes. Overlapping copies
    of a single prefix in one text are all kept or all removed, so they are merged into one row.
    """
    seen, cache_bytes = {}, 0
    for batch in slice_batches(batches):
        records = zip(*(batch[name].to_pylist() for name in [*TEXT_KEY, "utf8"]))
        rows = []
        for (doc_id, variant, text), text_runs in zip(
            records, iter_struct_rows(batch["runs"])
        ):
            last_rows = {}
            for start, stop, shard in _merge_adjacent_runs(text_runs):
                end = stop + length - 1
                segment = text[start:end]
                if seen.get(segment, doc_id) < doc_id:
                    segment = None
                else:
                    seen[segment] = doc_id
                    cache_bytes += len(segment) + _DICT_ENTRY_BYTES
                if segment in last_rows and last_rows[segment]["end"] >= start:
                    last_rows[segment]["end"] = end
                    continue
                rows.append(
                    dict(
                        zip(
                            _SEGMENT_FIELDS,
                            (doc_id, variant, start, end, shard, segment),
                        )
                    )
                )
                if segment is None or len(segment) == length:
                    last_rows[segment] = rows[-1]
        if cache_bytes > _MAX_CACHE_BYTES:
            seen, cache_bytes = {}, 0
        yield pa.RecordBatch.from_pylist(rows, pa.schema(_SEGMENT_FIELDS))


def _merge_adjacent_runs(
    text_runs: dict[str, np.ndarray],
) -> Iterator[tuple[int, int, int]]:
    """Merge a text's adjacent same-shard runs, and split hot-anchor runs into single suffixes."""
    order = np.argsort(text_runs["start"])
    starts = text_runs["start"][order]
    shards = text_runs["shard"][order]
    stops = starts + text_runs["size"][order]
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] != stops[:-1]) | (shards[1:] != shards[:-1])
    merged = starts[is_boundary[:-1]], stops[is_boundary[1:]], shards[is_boundary[:-1]]
    for start, stop, shard in zip(*(column.tolist() for column in merged)):
        if shard == _SHARD_BY_CONTENT:
            yield from ((suffix, suffix + 1, shard) for suffix in range(start, stop))
        else:
            yield start, stop, shard


def _find_repeats_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Return the spans of a shard's segments that also occur in a document with a smaller id.

    Segments are deduplicated first, so identical ones are only sorted once.
    """
    encoded = shard["segment"].combine_chunks().fill_null(b"").dictionary_encode()
    codes = encoded.indices.to_numpy()
    doc_ids = shard["doc_id"].to_numpy()
    distinct = get_text_bytes(encoded.dictionary)
    min_doc_ids = np.full(len(distinct.sizes), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, codes, doc_ids)
    is_full_duplicate = (doc_ids > min_doc_ids[codes]) | (distinct.sizes[codes] == 0)

    repeated = _find_repeated_suffixes(distinct, min_doc_ids, length)
    run_starts, run_lengths = runs(repeated - np.arange(len(repeated)))
    run_bounds = np.searchsorted(repeated[run_starts], distinct.bounds)
    n_spans = np.where(is_full_duplicate, 0, np.diff(run_bounds)[codes])
    rows = np.repeat(np.arange(len(codes)), n_spans)
    run_indices = concat_ranges(run_bounds[codes], n_spans)
    starts = (shard["start"].to_numpy() - distinct.bounds[codes])[rows] + repeated[
        run_starts
    ][run_indices]
    # A single-prefix row spans all overlapping copies of that prefix.
    is_single_prefix = distinct.sizes[codes[rows]] == length
    ends = np.where(
        is_single_prefix,
        shard["end"].to_numpy()[rows],
        starts + run_lengths[run_indices] + length - 1,
    )
    columns = [*shard.select(TEXT_KEY).take(rows).columns, starts, ends]
    return pa.concat_tables(
        [
            pa.table(columns, _SPAN_COLUMNS),
            shard.select(_SPAN_COLUMNS).filter(is_full_duplicate),
        ],
        promote_options="default",
    )


def _find_repeated_suffixes(
    segments: RaggedArray, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Return the sorted positions whose next ``length`` bytes also occur under a smaller id."""
    has_full_prefix = np.zeros(len(segments.values), bool)
    has_full_prefix[
        concat_ranges(segments.bounds[:-1], np.maximum(segments.sizes - length + 1, 0))
    ] = True
    suffixes = build_suffix_array(segments.values.astype(np.int64) + 1, length)
    suffixes = suffixes[has_full_prefix[suffixes]]

    windows = sliding_uint64(segments.values)
    is_new_prefix = np.zeros(len(suffixes), bool)
    for offset in _octet_offsets(length):
        chunks = windows[suffixes + offset]
        is_new_prefix[1:] |= chunks[1:] != chunks[:-1]
    starts, sizes = runs(np.cumsum(is_new_prefix))
    suffix_doc_ids = np.repeat(doc_ids, segments.sizes)[suffixes]
    return np.sort(
        suffixes[
            suffix_doc_ids
            > np.repeat(np.minimum.reduceat(suffix_doc_ids, starts), sizes)
        ]
    )


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in slice_batches(batches):
        texts = batch["utf8"].to_pylist()
        removed_spans, deduplicated_texts = [], []
        for text, spans in zip(texts, iter_struct_rows(batch["spans"])):
            starts, ends = (
                offsets.tolist()
                for offsets in merge_spans(spans["start"], spans["end"])
            )
            removed_spans.append(list(zip(starts, ends)))
            deduplicated_texts.append(
                b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": [len(text) for text in texts],
                "spans": pa.array(removed_spans, spans_type),
                "kept": deduplicated_texts,
            }
        )
