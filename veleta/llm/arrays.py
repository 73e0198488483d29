"""Vectorised NumPy helpers for the bytes, words and shingles of Arrow text batches."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text that a task processes at a time. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2**20
# Per-row offset that maps positions from many rows onto one axis without their ranges touching.
ROW_STRIDE = np.int64(2**32)

# Odd 64-bit multipliers: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Lookup tables of word bytes: all but ASCII whitespace, or ASCII letters, digits and non-ASCII.
NON_SPACE_MASK = bytes(not bytes([b]).isspace() for b in range(256))
ALPHANUMERIC_MASK = bytes(b > 127 or bytes([b]).isalnum() for b in range(256))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate ``count`` odd 32-bit multipliers, each defining a permutation of token hashes."""
    random_bits = mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 20))
        * GOLDEN_RATIO_64
    )
    return random_bits.astype(np.uint32) | np.uint32(1)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of these sizes, plus the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    bounds = sizes_to_bounds(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def sizes_to_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each element, given the row sizes."""
    return np.repeat(np.arange(len(sizes)), sizes)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(values))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` values in about log2(width) passes."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return their sorted starts and ends."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    return starts[is_boundary[:-1]], ends[is_boundary[1:]]


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Split ``data`` at ``bounds`` into an Arrow binary array without copying it."""
    offsets = pa.py_buffer((bounds * data.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "utf8",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``max_bytes`` of ``column`` each. Rows are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, size in zip(*runs(sizes_to_bounds(sizes)[:-1] // max_bytes)):
            yield batch.slice(start, size)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows already sorted by ``key`` so that no group is split across batches."""
    pending_batches = []
    for batch in filter(len, batches):
        last_group_start = runs(batch[key].to_numpy())[0][-1]
        if last_group_start or (
            pending_batches and pending_batches[0][key][0] != batch[key][0]
        ):
            yield pa.concat_batches(
                [*pending_batches, batch.slice(0, last_group_start)]
            )
            pending_batches = []
        pending_batches.append(batch.slice(last_group_start))
    if pending_batches:
        yield pa.concat_batches(pending_batches)


def iter_struct_rows(column: pa.ListArray) -> Iterator[dict[str, np.ndarray]]:
    """Yield each list of numeric structs as one array per field, treating null lists as empty."""
    structs = column.flatten()
    fields = {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }
    bounds = sizes_to_bounds(column.value_lengths().fill_null(0).to_numpy()).tolist()
    for start, end in zip(bounds, bounds[1:]):
        yield {name: values[start:end] for name, values in fields.items()}


def flatten_structs(column: pa.ListArray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of integer structs into row indices and one int64 array per field."""
    structs = column.flatten()
    fields = {
        f.name: structs.field(f.name).to_numpy().astype(np.int64) for f in structs.type
    }
    return sizes_to_row_indices(column.value_lengths().fill_null(0).to_numpy()), fields


class RaggedArray(NamedTuple):
    """Variable-length rows in one flat array: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    def row(self, index: int) -> np.ndarray:
        """Return the values of one row."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def rows_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index for each of the given positions in ``values``."""
        return np.searchsorted(self.bounds, positions, side="right") - 1


def get_text_bytes(column: pa.Array) -> RaggedArray:
    """Return the bytes of a string or binary column, which must not contain nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class TokenizedWords(NamedTuple):
    """Tokenised texts: the 64-bit hash of each word and its byte offsets in ``lowered``."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    lowered: bytes


def split_words(
    texts: RaggedArray, word_mask: bytes = NON_SPACE_MASK
) -> TokenizedWords:
    """Lowercase ASCII letters and tokenise each text into maximal runs of ``word_mask`` bytes."""
    lowered = texts.values.tobytes().lower()
    in_word = np.frombuffer(b"\0" + lowered.translate(word_mask) + b"\0", bool)
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    hashes = hash_spans(np.frombuffer(lowered, np.uint8), starts, ends - starts)
    return TokenizedWords(
        RaggedArray(hashes, np.searchsorted(starts, texts.bounds)),
        starts,
        ends,
        lowered,
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash non-empty byte spans eight bytes at a time."""
    blocks = sliding_uint64(data)

    def hash_blocks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        unused_bits = (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
        return mix64(
            (blocks[positions] << unused_bits)
            + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_blocks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span_indices = np.repeat(long_spans, n_tail_blocks)
    block_offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail_hashes = hash_blocks(
        starts[span_indices] + block_offsets, lengths[span_indices] - block_offsets
    )
    hashes[long_spans] += np.add.reduceat(
        tail_hashes, sizes_to_bounds(n_tail_blocks)[:-1]
    )
    return hashes


def shingles(
    words: RaggedArray, width: int, whole_if_short: bool = False
) -> RaggedArray:
    """Hash every window of ``width`` consecutive words in each text, in text order.

    With ``whole_if_short``, a non-empty text with fewer than ``width`` words yields one shingle.
    """
    padded = np.concatenate([words.values, np.zeros(width, np.uint64)])
    rolling_hashes = words.values.copy()
    n_words = words.sizes
    for step in range(1, width):
        short_text_starts = words.bounds[:-1][(n_words > 0) & (n_words <= step)]
        short_text_hashes = rolling_hashes[short_text_starts]
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[step : step + len(rolling_hashes)]
        rolling_hashes[short_text_starts] = short_text_hashes
    counts = np.maximum(n_words - width + 1, (n_words > 0) & whole_if_short)
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(words.bounds[:-1], counts)]),
        sizes_to_bounds(counts),
    )
