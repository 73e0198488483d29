"""Find keys shared by multiple documents when keys far outnumber documents.

Nearly all keys occur once, so the shuffle dominates the cost. Keys are shuffled to buckets of
bounded size in packed blocks, at about ten bytes per key after compression. Equal keys in a block
are pre-aggregated, so even a hot key in a third of all documents sends its bucket only one entry
per block.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    RaggedArray,
    to_binary_array,
    mix64,
    concat_ranges,
    runs,
    slice_batches,
    get_text_bytes,
)
from veleta.llm.corpus import TEXT_KEY, compute_num_partitions
from veleta.operators.skew import ROWS_PER_PART, lookup_join
from veleta.session import materialize

# Number of keys a task holds in memory at once, both before and after the shuffle.
KEYS_PER_BUCKET = 250_000

_LOCATION_COLUMNS = [*TEXT_KEY, "start", "size"]
_FIRST_LOCATION_COLUMNS = [f"first_{name}" for name in _LOCATION_COLUMNS]
# An entry represents ``weight`` occurrences; ``mixed`` is set if they span multiple documents.
# The other occurrences in the group are emitted as duplicate entries with weight 0.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "<i8"),
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("weight", "<i4"),
        ("mixed", "?"),
    ]
)
_MATCH_SCHEMA = (
    "key long, doc_id long, variant long, start int, size int, first_doc_id long, "
    "first_variant long, first_start int, first_size int, tag byte, n_occurrences long"
)
_UNUSED_KEY_BITS = np.uint64(16)


class Occurrences(NamedTuple):
    """Hashed ``keys`` found in a batch of texts, each with the position range it covers in its row."""

    rows: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray

    def joined(self) -> "Occurrences":
        """Merge consecutive occurrences of a key with adjacent ranges, such as a repeated word."""
        rows, keys, starts, sizes = self
        is_run_start = np.ones(len(keys), bool)
        is_run_start[1:] = (keys[1:] != keys[:-1]) | (rows[1:] != rows[:-1])
        is_run_start[1:] |= starts[1:] != (starts + sizes)[:-1]
        run_starts = np.flatnonzero(is_run_start)
        sizes = np.add.reduceat(sizes, run_starts)
        return Occurrences(
            rows[run_starts], keys[run_starts], starts[run_starts], sizes
        )


class SharedOccurrences(NamedTuple):
    """Occurrences of shared keys, with an upper bound on the number of positions they cover."""

    occurrences: DataFrame
    n_positions: int


def find_shared_occurrences(
    texts: DataFrame,
    extract_keys: Callable[[RaggedArray], Occurrences],
    expected_keys: int,
) -> SharedOccurrences:
    """Find all occurrences of keys that ``extract_keys`` returns for more than one ``doc_id``.

    ``texts`` is the output of ``select_keyed_texts`` with null ids removed. Each result row has
    ``doc_id``, ``variant``, ``start`` and ``size``, the same columns for the key's earliest
    occurrence as ``first_*``, the key's ``n_occurrences``, and ``tag``, one byte of the key that
    distinguishes keys at the same location. Only 48 bits of each key are compared, so callers must
    verify matches.

    A retried task must read its texts in the same order, which holds for a materialized table.
    """
    n_buckets = compute_num_partitions(
        texts.sparkSession, expected_keys, KEYS_PER_BUCKET
    )

    def bucket_entries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = []
        for batch in slice_batches(batches):
            buffered.append(
                _build_entries(batch, extract_keys(get_text_bytes(batch["utf8"])))
            )
            if sum(map(len, buffered)) >= KEYS_PER_BUCKET:
                yield _pack_blocks(np.concatenate(buffered), n_buckets)
                buffered = []
        if sum(map(len, buffered)):
            yield _pack_blocks(np.concatenate(buffered), n_buckets)

    matches = materialize(
        texts.mapInArrow(bucket_entries, "bucket long, block binary")
        .groupBy("bucket")
        .applyInArrow(_match_shared_keys, _MATCH_SCHEMA)
    )
    resolved = matches.filter(F.col("n_occurrences") > 0)
    duplicates = matches.filter(F.col("n_occurrences") == 0).select(
        "key", *_LOCATION_COLUMNS, "tag"
    )
    earliest = resolved.filter(F.isnotnull("key")).select(
        "key", *_FIRST_LOCATION_COLUMNS, "n_occurrences"
    )
    hot_keys = earliest.filter(F.col("n_occurrences") > ROWS_PER_PART)
    sizes = hot_keys.withColumnRenamed("n_occurrences", "count")
    resolved_duplicates = lookup_join(
        duplicates, earliest, ["key"], sizes=sizes
    ).dropna(subset="n_occurrences")
    n_positions = matches.agg(F.sum("size")).first()[0] or 0
    return SharedOccurrences(
        resolved.unionByName(resolved_duplicates).drop("key"), n_positions
    )


def _build_entries(batch: pa.RecordBatch, occurrences: Occurrences) -> np.ndarray:
    entries = np.zeros(len(occurrences.keys), _ENTRY_DTYPE)
    entries["key"] = occurrences.keys >> _UNUSED_KEY_BITS
    entries["start"], entries["size"] = occurrences.starts, occurrences.sizes
    for name in TEXT_KEY:
        entries[name] = batch[name].to_numpy()[occurrences.rows]
    return entries


def _group_by_key(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort indices by key and location, and the start and size of each key's group."""
    order = np.argsort(entries["key"])
    starts, sizes = runs(entries["key"][order])
    is_tied = np.repeat(sizes > 1, sizes)
    ties = entries.take(order[is_tied])
    order[is_tied] = order[is_tied][
        np.lexsort([ties[name] for name in reversed(["key", *_LOCATION_COLUMNS])])
    ]
    return order, starts, sizes


def _pack_blocks(entries: np.ndarray, n_buckets: int) -> pa.RecordBatch:
    """Pre-aggregate equal keys and pack the entries into one block per bucket.

    Duplicate (weight 0) entries are bucketed by location instead of key to avoid skew.
    """
    order, starts, sizes = _group_by_key(entries)
    first = order[starts]
    last = order[starts + sizes - 1]
    entries["weight"][first] = sizes
    entries["mixed"][first] = entries["doc_id"][first] != entries["doc_id"][last]
    location_hashes = mix64(
        (entries["doc_id"] + np.arange(len(entries)) // 64).view(np.uint64)
    )
    buckets = (
        np.where(entries["weight"] > 0, entries["key"], location_hashes.view(np.int64))
        % n_buckets
    )
    bucket_order = np.argsort(
        buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )
    starts, sizes = runs(buckets[bucket_order])
    packed = np.empty(entries.nbytes, np.uint8)
    for indices, plane in zip(
        _iter_byte_plane_indices(starts, sizes),
        _transpose_bytes(entries.take(bucket_order)),
    ):
        packed[indices] = plane
    blocks = to_binary_array(
        packed, np.append(starts, len(entries)) * _ENTRY_DTYPE.itemsize
    )
    return pa.record_batch({"bucket": buckets[bucket_order[starts]], "block": blocks})


def _transpose_bytes(entries: np.ndarray) -> np.ndarray:
    return entries.view(np.uint8).reshape(-1, _ENTRY_DTYPE.itemsize).T


def _iter_byte_plane_indices(
    starts: np.ndarray, sizes: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the packed-buffer indices of every entry's first byte, then its second, and so on.

    Bytes at the same offset are stored together because they are mostly equal and compress well.
    """
    indices = concat_ranges(starts * _ENTRY_DTYPE.itemsize, sizes)
    stride = np.repeat(sizes, sizes)
    for _ in range(_ENTRY_DTYPE.itemsize):
        yield indices
        indices += stride


def _match_shared_keys(bucket: pa.Table) -> pa.Table:
    """Keep entries with shared keys and pass duplicate entries through with ``n_occurrences`` 0.

    ``key`` is non-null only on duplicate entries and the earliest entries they still need to join.
    """
    blocks = get_text_bytes(bucket["block"].combine_chunks())
    entries = np.empty(len(blocks.values) // _ENTRY_DTYPE.itemsize, _ENTRY_DTYPE)
    layout = _iter_byte_plane_indices(
        blocks.bounds[:-1] // _ENTRY_DTYPE.itemsize,
        blocks.sizes // _ENTRY_DTYPE.itemsize,
    )
    for indices, plane in zip(layout, _transpose_bytes(entries)):
        plane[:] = blocks.values[indices]
    duplicates = entries.compress(entries["weight"] == 0)
    entries = entries.compress(entries["weight"] > 0)
    order, starts, sizes = _group_by_key(entries)
    entries = entries.take(order)

    totals = np.add.reduceat(entries["weight"], starts, dtype=np.int64)
    is_shared = np.logical_or.reduceat(entries["mixed"], starts)
    is_shared |= entries["doc_id"][starts] != entries["doc_id"][starts + sizes - 1]
    starts = starts[is_shared]
    sizes = sizes[is_shared]
    totals = totals[is_shared]
    shared_indices = concat_ranges(starts, sizes)
    first_indices = np.repeat(starts, sizes)
    output_entries = np.concatenate([entries.take(shared_indices), duplicates])
    first_entries = np.concatenate(
        [entries.take(first_indices), np.zeros_like(duplicates)]
    )
    needs_join = (shared_indices == first_indices) & np.repeat(totals > sizes, sizes)
    return pa.table(
        {
            "key": pa.array(
                output_entries["key"], mask=np.pad(~needs_join, (0, len(duplicates)))
            ),
            **{name: output_entries[name] for name in _LOCATION_COLUMNS},
            **{f"first_{name}": first_entries[name] for name in _LOCATION_COLUMNS},
            "tag": (output_entries["key"] >> 40).astype(np.int8),
            "n_occurrences": np.pad(np.repeat(totals, sizes), (0, len(duplicates))),
        }
    )
