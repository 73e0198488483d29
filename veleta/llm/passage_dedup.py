"""Near-duplicate passage removal using compact windows (Peng, Wang and Deng, 2023).

A passage is any run of ``passage_words`` words, represented as the set of its five-word shingles. A
text has as many passages as words, but far fewer min-hashes: in the Cartesian tree over its shingle
hashes, a node is the minimum of all passages that contain it and lie in its subtree. Those passages
form one compact window, and there are about two windows per passage length and hash function.

1. Each window is matched with the earliest window in the corpus that has the same min-hash.
2. An interval join selects the passages covered by matched windows of enough hash functions.
3. Each candidate is aligned with every source its windows refer to, and the similarity is computed.
4. A passage is *shadowed* if all of its min-hashes occurred earlier, but not in an exact copy of
   it: no window can refer to it as a source. Shadowed passages are deduplicated against each other
   by a 128-bit fingerprint.
5. Candidates from step 2 that still have no source are joined with all earlier texts that contain
   their min-hashes, using :mod:`veleta.llm.passage_join`.

Comparing with the earliest occurrence resolves most passages in linear time, however often they
are duplicated. Every exact duplicate is found. A near-duplicate is missed only if it shares too few
min-hashes with its source; with the defaults, this affects 0.4% of those at the threshold.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    ROW_STRIDE,
    RaggedArray,
    sizes_to_bounds,
    flatten_structs,
    merge_spans,
    mix64,
    generate_odd_multipliers,
    concat_ranges,
    sizes_to_row_indices,
    runs,
    shingles,
    slice_batches,
    split_words,
    iter_struct_rows,
    get_text_bytes,
)
from veleta.llm.collisions import Occurrences, find_shared_occurrences
from veleta.llm.corpus import (
    TEXT_KEY,
    select_keyed_texts,
    filter_by_doc_ids,
    total_bytes,
)
from veleta.llm.passage_join import (
    count_interval_coverage,
    lookup_occurrences,
    join_similar_passages,
    collect_per_text,
    with_occurrence_key,
)
from veleta.operators.skew import ROWS_PER_PART, lookup_join
from veleta.session import materialize

_BYTES_PER_WORD = 6
_ALIGNED_AT_ONCE = 2**16
_COMPARE_BATCH_SIZE = 2**15
# Break ties between equal hashes by hashed position, so that repeated words keep the tree shallow.
_HASH_MULTIPLIER = 0x9E3779B1
_HASH_MULTIPLIER_INVERSE = pow(_HASH_MULTIPLIER, -1, 2**32)
_CANDIDATE_COLUMNS = [
    *TEXT_KEY,
    "start",
    "end",
    "source_id",
    "source_variant",
    "lo",
    "hi",
    "n_occurrences",
]
_PASSAGE_FIELDS = dict.fromkeys(["start", "end", "source_id"], pa.int64()) | {
    "similarity": pa.float64()
}
_FINGERPRINT_COLUMNS = ["print_high", "print_low"]
_COMPARISON_FIELDS = (
    dict.fromkeys(TEXT_KEY, pa.int64())
    | _PASSAGE_FIELDS
    | dict.fromkeys(_FINGERPRINT_COLUMNS, pa.int64())
)
_RANGES_TYPE = pa.list_(pa.struct(dict.fromkeys(["start", "end"], pa.int64())))
_PENDING_FIELDS = dict.fromkeys(TEXT_KEY, pa.int64()) | {"wanted": _RANGES_TYPE}


@dataclass(frozen=True)
class PassageSearchConfig:
    """Passage size, similarity threshold and min-hash settings for duplicate detection.

    A candidate must match on at least ``min_shared`` of the ``n_hashes`` hash functions.
    """

    passage_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.75
    n_hashes: int = 8
    min_shared: int = 3
    seed: int = 0

    def __post_init__(self):
        if not 1 <= self.shingle_words <= self.passage_words:
            raise ValueError("A passage must hold at least one shingle")
        if (
            not 1 <= self.min_shared <= self.n_hashes < 256
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "Need 1 <= min_shared <= n_hashes < 256 and 0 < similarity <= 1"
            )

    @property
    def span(self) -> int:
        """Number of shingles in one passage."""
        return self.passage_words - self.shingle_words + 1


def remove_repeated_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Remove near-duplicate passages from documents, keeping the earliest occurrence.

    Each output row has ``doc_id``, ``n_words``, the removed ``passages`` and the remaining ``text``.

    A passage is removed if a document with a smaller id contains a similar one. Each entry of
    ``passages`` has a half-open word range, its ``source_id`` and the minimum ``similarity`` within
    the range. Entries with different sources may overlap. Words are split on ASCII whitespace, and
    only A to Z are lower-cased.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are excluded from matching.
    """
    texts = select_keyed_texts(docs)
    valid_texts = texts.filter(F.isnotnull("doc_id"))
    expected_windows = (
        2
        * search.n_hashes
        * total_bytes(valid_texts)
        // (_BYTES_PER_WORD * (search.span + 1))
    )
    windows, _ = find_shared_occurrences(
        valid_texts, partial(_compute_window_keys, search=search), expected_windows
    )
    comparisons = materialize(_compare_candidates(valid_texts, windows, search))
    shadowed = comparisons.filter(F.isnotnull("print_high")).drop("source_id")
    fingerprint_stats = shadowed.groupBy(_FINGERPRINT_COLUMNS).agg(
        F.min("doc_id").alias("source_id"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    duplicate_keys = materialize(
        fingerprint_stats.filter(F.col("last") > F.col("source_id"))
    )
    duplicates = lookup_join(
        shadowed, duplicate_keys, _FINGERPRINT_COLUMNS, sizes=duplicate_keys
    ).select(comparisons.columns)
    passage = F.struct(*_PASSAGE_FIELDS)
    has_source = F.col("doc_id") > F.col("source_id")
    unverified = F.when(F.isnull("similarity"), F.struct("start", "end"))
    first_pass = materialize(
        comparisons.union(duplicates)
        .filter(has_source | F.isnull("similarity"))
        .groupBy(TEXT_KEY)
        .agg(
            F.collect_set(F.when(has_source, passage)).alias("passages"),
            F.collect_set(unverified).alias("unverified"),
        )
    )
    passages = materialize(
        first_pass.select(*TEXT_KEY, F.inline("passages"))
        .unionByName(
            _compare_with_all_sources(
                valid_texts, with_occurrence_key(windows), first_pass, search
            )
        )
        .groupBy(TEXT_KEY)
        .agg(F.collect_set(passage).alias("passages"))
    )
    matched_texts = filter_by_doc_ids(texts, passages).join(passages, TEXT_KEY, "left")
    unmatched_texts = filter_by_doc_ids(texts, passages, "left_anti")
    return matched_texts.unionByName(
        unmatched_texts, allowMissingColumns=True
    ).mapInArrow(
        _remove_passages,
        "doc_id long, n_words long, "
        "passages array<struct<start long, end long, source_id long, similarity double>>, "
        "text string",
    )


def _compare_candidates(
    valid_texts: DataFrame, windows: DataFrame, search: PassageSearchConfig
) -> DataFrame:
    """Verify candidate passages against the earliest occurrences of their min-hashes.

    Returns one row per verified passage, and one row with a fingerprint but no source per shadowed
    passage. A row with a null similarity is a range of unverified passage start positions.
    """
    match = F.struct(*[name for name in windows.columns if name not in TEXT_KEY])
    candidates = (
        windows.filter(
            "(doc_id, variant, start) != (first_doc_id, first_variant, first_start)"
        )
        .groupBy(TEXT_KEY)
        .agg(F.collect_set(match).alias("matches"))
        .filter(F.size("matches") >= search.min_shared)
        .mapInArrow(
            partial(_join_intervals, search=search),
            ", ".join(f"{c} long" for c in _CANDIDATE_COLUMNS),
        )
    )
    # Salt frequently duplicated sources to split their excerpt requests into several groups.
    salt = F.pmod(F.xxhash64(*TEXT_KEY), F.ceil(F.col("n_occurrences") / ROWS_PER_PART))
    requests = (
        candidates.groupBy("source_id", "source_variant", salt)
        .agg(
            F.collect_list(F.struct(*TEXT_KEY, "start", "end", "lo", "hi")).alias(
                "requests"
            )
        )
        .selectExpr("source_id AS doc_id", "source_variant AS variant", "requests")
    )
    excerpts = (
        valid_texts.join(requests, TEXT_KEY)
        .mapInArrow(
            partial(_extract_excerpts, search=search),
            "doc_id long, variant long, start long, end long, source_id long, excerpt binary",
        )
        .groupBy(TEXT_KEY)
        .agg(
            F.collect_list(F.struct("start", "end", "source_id", "excerpt")).alias(
                "excerpts"
            )
        )
    )
    return valid_texts.join(excerpts, TEXT_KEY).mapInArrow(
        partial(_verify_passages, search=search),
        "doc_id long, variant long, start long, end long, source_id long, similarity double, "
        "print_high long, print_low long",
    )


def _compare_with_all_sources(
    valid_texts: DataFrame,
    windows: DataFrame,
    first_pass: DataFrame,
    search: PassageSearchConfig,
) -> DataFrame:
    """Match unverified passages against all earlier texts that share enough of their min-hashes."""
    pending = materialize(
        first_pass.filter(F.size("unverified") > 0).mapInArrow(
            partial(_find_pending_ranges, search=search),
            "doc_id long, variant long, wanted array<struct<start long, end long>>",
        )
    )
    start = F.col("start")
    end = F.col("start") + F.col("size")
    overlaps = F.exists(
        "wanted", lambda interval: (interval["start"] < end) & (start < interval["end"])
    )
    query_windows = (
        filter_by_doc_ids(windows, pending).join(pending, TEXT_KEY).filter(overlaps)
    )
    matched_windows = collect_per_text(
        lookup_occurrences(windows, query_windows), "windows", "start", "size"
    )
    matched_windows = materialize(
        matched_windows.filter(F.size("windows") >= search.min_shared)
    )
    shingled = materialize(
        filter_by_doc_ids(valid_texts, matched_windows)
        .join(matched_windows, TEXT_KEY)
        .mapInArrow(
            partial(_mask_unmatched_shingles, search=search),
            "doc_id long, variant long, n_shingles long, utf8 binary",
        )
    )
    matches = join_similar_passages(shingled, pending, search.span, search.similarity)
    return matches.withColumn("end", F.col("last") + search.shingle_words).drop("last")


def _find_pending_ranges(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield the start ranges of unverified passages that are not already fully removed."""
    width = search.passage_words
    for batch in batches:
        keys = batch.select(TEXT_KEY).to_pylist()
        rows = []
        struct_rows = (
            iter_struct_rows(batch[name]) for name in ("unverified", "passages")
        )
        for key, unverified, removed in zip(keys, *struct_rows):
            size = unverified["end"].max()
            cum_retained = sizes_to_bounds(
                count_interval_coverage(
                    removed["start"], removed["end"], size + width - 1
                )
                == 0
            )
            is_unverified = (
                count_interval_coverage(unverified["start"], unverified["end"], size)
                > 0
            )
            if spans := _mask_to_spans(
                is_unverified & (cum_retained[width:] > cum_retained[:-width])
            ).tolist():
                rows.append(
                    key | {"wanted": [{"start": a, "end": b} for a, b in spans]}
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows, pa.schema(_PENDING_FIELDS))


def _mask_unmatched_shingles(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each text's shingles, zeroed outside the passages covered by enough ``windows``."""
    for batch in slice_batches(batches):
        tokens = _compute_shingles(batch, search)
        keys = batch.select(TEXT_KEY).to_pylist()
        rows = []
        for row, windows in enumerate(iter_struct_rows(batch["windows"])):
            row_tokens = tokens.row(row)
            coverage = count_interval_coverage(
                windows["start"], windows["start"] + windows["size"], len(row_tokens)
            )
            if len(starts := np.flatnonzero(coverage >= search.min_shared)):
                in_passage = (
                    count_interval_coverage(
                        starts, starts + search.span, len(row_tokens)
                    )
                    > 0
                )
                packed = (row_tokens * in_passage).astype("<u8").tobytes()
                rows.append(
                    keys[row] | {"n_shingles": int(in_passage.sum()), "utf8": packed}
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def compact_windows(
    hashes: RaggedArray, span: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ``(left, centre, right)`` for Cartesian tree nodes covering at least ``span`` hashes.

    ``centre`` is the position of the minimum 32-bit hash in the half-open range. The trees of all
    rows are built together, one level at a time.
    """
    left = hashes.bounds[:-1]
    right = hashes.bounds[1:]
    row_start = np.repeat(left.astype(np.uint32), right - left)
    sort_keys = np.zeros(len(hashes.values) + 1, "<u8")
    halves = sort_keys.view("<u4").reshape(-1, 2)
    halves[:-1, 0] = (
        np.arange(len(row_start), dtype=np.uint32) - row_start
    ) * np.uint32(_HASH_MULTIPLIER)
    halves[:-1, 1] = hashes.values
    level = np.column_stack([left, right])
    nodes = [np.empty((0, 4), np.int64)]
    while len(level := level.compress(level[:, 1] - level[:, 0] >= span, axis=0)):
        min_keys = np.minimum.reduceat(sort_keys[: level[-1, 1] + 1], level.ravel())[
            ::2
        ]
        centre = row_start[level[:, 0]] + min_keys.astype(np.uint32) * np.uint32(
            _HASH_MULTIPLIER_INVERSE
        )
        nodes.append(np.column_stack([level[:, 0], centre, centre + 1, level[:, 1]]))
        level = nodes[-1].reshape(-1, 2)
    left, centre, _, right = np.concatenate(nodes).T
    return left, centre, right


def _compute_window_keys(
    texts: RaggedArray, search: PassageSearchConfig
) -> Occurrences:
    """Return each window's key and its range of passage start positions.

    The key is the window's min-hash, prefixed with the index of its hash function.
    """
    prefix_bits = search.n_hashes.bit_length()
    tokens = shingles(split_words(texts).hashes, search.shingle_words)
    tokens32 = tokens.values.astype(np.uint32)
    windows_per_hash = []
    for hash_index, multiplier in enumerate(
        generate_odd_multipliers(search.n_hashes, search.seed)
    ):
        hashes = RaggedArray(tokens32 * multiplier, tokens.bounds)
        left, centre, right = compact_windows(hashes, search.span)
        order = np.argsort(centre)
        starts = np.maximum(left, centre - search.span + 1)[order]
        sizes = np.minimum(centre, right - search.span)[order] - starts + 1
        keys = mix64(tokens.values[centre[order]]) >> np.uint64(
            prefix_bits
        ) | np.uint64(hash_index << 64 - prefix_bits)
        rows = tokens.rows_of(starts)
        windows_per_hash.append(
            Occurrences(rows, keys, starts - tokens.bounds[rows], sizes).joined()
        )
    windows = Occurrences(*map(np.concatenate, zip(*windows_per_hash)))
    row_order = np.argsort(windows.rows, kind="stable")
    return Occurrences(*(column[row_order] for column in windows))


def _mask_to_spans(mask: np.ndarray) -> np.ndarray:
    """Return the half-open ranges where ``mask`` is true, one range per row."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _join_intervals(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for starts, ends, *source_columns in _generate_candidates(batch, search):
            rows, start = np.divmod(starts, ROW_STRIDE)
            keys = (batch[name].take(rows) for name in TEXT_KEY)
            end = start + ends - starts + search.span - 1
            yield pa.record_batch(
                [*keys, start, end, *source_columns], names=_CANDIDATE_COLUMNS
            )


def _generate_candidates(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ranges of passage starts, each with the source shingle range it may duplicate.

    A range where at least ``min_shared`` min-hashes occurred earlier is also emitted with the text
    as its own source, and a range where all of them did is emitted that way a second time.
    Positions are offset by ``ROW_STRIDE`` per text.
    """
    rows, matches = flatten_structs(batch["matches"])
    doc_ids, variants = (batch[name].to_numpy() for name in TEXT_KEY)
    starts = rows * ROW_STRIDE + matches["start"]
    endpoints, ranks = np.unique(
        np.append(starts, starts + matches["size"]), return_inverse=True
    )
    start_ranks, end_ranks = np.split(ranks, 2)
    coverage = count_interval_coverage(start_ranks, end_ranks, len(endpoints))
    for threshold in (search.min_shared, search.n_hashes):
        start, end = endpoints[_mask_to_spans(coverage >= threshold)].T
        text_rows = start // ROW_STRIDE
        zeros = np.zeros_like(start)
        yield start, end, doc_ids[text_rows], variants[
            text_rows
        ], zeros, zeros, zeros + 1

    cum_covered = sizes_to_bounds(coverage >= search.min_shared)
    is_candidate = (cum_covered[end_ranks] > cum_covered[start_ranks]) & (
        matches["first_doc_id"] < doc_ids[rows]
    )
    if is_candidate.any():
        matches = {name: values[is_candidate] for name, values in matches.items()}
        yield _merge_aligned_ranges(rows[is_candidate], matches, search.span)


def _merge_aligned_ranges(
    rows: np.ndarray, matches: dict[str, np.ndarray], span: int
) -> tuple[np.ndarray, ...]:
    """Merge each text's adjacent or overlapping windows that map to the same source region."""
    source_ids, variants, lo = (
        matches[f"first_{name}"] for name in [*TEXT_KEY, "start"]
    )
    hi = lo + matches["first_size"]
    offsets = lo - matches["start"]
    order = np.lexsort([offsets, variants, source_ids, rows])
    # Windows of the same duplicated region have roughly the same offset from their source windows.
    group_breaks = (
        np.diff(rows[order]) | np.diff(source_ids[order]) | np.diff(variants[order])
    )
    group_breaks |= np.diff(offsets[order]) > span
    starts = sizes_to_bounds(group_breaks != 0) * ROW_STRIDE + matches["start"][order]
    start, end = merge_spans(starts, starts + matches["size"][order])
    start_order = np.argsort(starts)
    order = order[start_order]
    group_starts = np.searchsorted(starts[start_order], start)
    first_windows = order[group_starts]
    positions = rows[first_windows] * ROW_STRIDE + matches["start"][first_windows]
    return (
        positions,
        positions + end - start,
        source_ids[first_windows],
        variants[first_windows],
        np.minimum.reduceat(lo[order], group_starts),
        np.maximum.reduceat(hi[order], group_starts) + span - 1,
        np.maximum.reduceat(matches["n_occurrences"][order], group_starts),
    )


def _compute_shingles(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> RaggedArray:
    return shingles(
        split_words(get_text_bytes(batch["utf8"])).hashes, search.shingle_words
    )


def _truncate_hashes(tokens: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each shingle hash, which is enough to compare two passages."""
    return (tokens >> np.uint64(32)).astype("<u4")


def _hash_passages(tokens: np.ndarray, span: int) -> np.ndarray:
    """Return a 64-bit rolling hash of the shingles in each passage."""
    prefix_sums = np.concatenate(
        [[0], mix64(tokens.astype(np.uint64)).view(np.int64).cumsum()]
    )
    return prefix_sums[span:] - prefix_sums[:-span]


def _extract_excerpts(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens = _compute_shingles(batch, search)
        requests = pa.RecordBatch.from_struct_array(batch["requests"].flatten())
        rows = np.repeat(np.arange(len(batch)), batch["requests"].value_lengths())
        lo, hi = (
            requests[name].to_numpy() + tokens.bounds[rows] for name in ("lo", "hi")
        )
        excerpts = pa.array(
            [_truncate_hashes(tokens.values[a:b]).tobytes() for a, b in zip(lo, hi)]
        )
        result = requests.drop_columns(["lo", "hi"])
        result = result.append_column("source_id", batch["doc_id"].take(rows))
        yield result.append_column("excerpt", excerpts)


def _verify_passages(
    batches: Iterable[pa.RecordBatch], search: PassageSearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        tokens, results = _compute_shingles(batch, search), []
        for columns in _classify_passages(batch, tokens, search):
            rows = tokens.rows_of(columns["start"])
            columns |= {
                name: columns[name] - tokens.bounds[rows] for name in ("start", "end")
            }
            columns |= {name: batch[name].take(rows) for name in TEXT_KEY}
            nulls = {
                name: pa.nulls(len(rows), dtype)
                for name, dtype in _COMPARISON_FIELDS.items()
            }
            results.append(pa.record_batch(nulls | columns))
        yield pa.concat_batches(results)


def _classify_passages(
    batch: pa.RecordBatch, tokens: RaggedArray, search: PassageSearchConfig
) -> Iterator[dict[str, np.ndarray]]:
    """Yield a batch's verified, shadowed and unverified passages as positions in ``tokens``.

    Candidates are processed longest first, so shorter ones that are already removed can be skipped.
    """
    candidates = _sort_candidates_by_length(batch, tokens)
    tokens32 = _truncate_hashes(tokens.values)
    is_self_match = pc.field("source_id") == pc.field("doc_id")
    starts, ends = (
        candidates.filter(is_self_match)[name].to_numpy() for name in ("start", "end")
    )
    self_match_counts = count_interval_coverage(
        starts, ends - search.span + 1, len(tokens32)
    )
    is_removed, is_exact, is_verified = np.zeros((3, len(tokens32)), bool)
    for chunk in _batch_candidates(candidates.filter(~is_self_match)):
        ranges = zip(chunk["start"].to_pylist(), chunk["end"].to_pylist())
        if not len(
            chunk := chunk.filter([not is_removed[a:b].all() for a, b in ranges])
        ):
            continue
        starts, sizes, source_ids = (
            chunk[name].to_numpy() for name in ("start", "size", "source_id")
        )
        positions = concat_ranges(starts, sizes)
        excerpts = get_text_bytes(chunk["excerpt"].combine_chunks())
        own = RaggedArray(tokens32[positions], sizes_to_bounds(sizes))
        source = RaggedArray(excerpts.values.view("<u4"), excerpts.bounds // 4)
        exact_starts, similar_starts, (first, last, similarity) = _find_similar_spans(
            own, source, search
        )
        pairs, first, last = own.rows_of(first), positions[first], positions[last]
        is_needed = np.zeros(len(chunk), bool)
        for pair, a, b in zip(pairs.tolist(), first.tolist(), last.tolist()):
            if is_needed[pair] or not is_removed[starts[pair] :][: sizes[pair]].all():
                is_needed[pair] = is_removed[a : b + 1] = True
        for mask, match_starts in (
            (is_exact, exact_starts),
            (is_verified, similar_starts),
        ):
            mask[positions[match_starts[np.repeat(is_needed, sizes)[match_starts]]]] = (
                True
            )
        columns = first, last + search.shingle_words, source_ids[pairs], similarity
        yield {
            name: values[is_needed[pairs]]
            for name, values in zip(_PASSAGE_FIELDS, columns)
        }
    if len(shadowed := np.flatnonzero((self_match_counts > 1) & ~is_exact)):
        yield _fingerprint_passages(tokens, shadowed, search)
    unverified = np.flatnonzero((self_match_counts > 0) & ~is_verified)
    run_starts, run_lengths = runs(
        unverified + tokens.rows_of(unverified) - np.arange(len(unverified))
    )
    yield {"start": unverified[run_starts], "end": unverified[run_starts] + run_lengths}


def _sort_candidates_by_length(batch: pa.RecordBatch, tokens: RaggedArray) -> pa.Table:
    """Sort a batch's candidates longest first, with their ranges as positions in ``tokens``.

    Ties are broken deterministically.
    """
    excerpts = batch["excerpts"].flatten()
    rows = sizes_to_row_indices(batch["excerpts"].value_lengths())
    start, end = (
        excerpts.field(name).to_numpy() + tokens.bounds[rows]
        for name in ("start", "end")
    )
    columns = {"size": end - start, "start": start, "end": end}
    columns |= {name: excerpts.field(name) for name in ("source_id", "excerpt")}
    sort_keys = [
        (name, "descending" if name == "size" else "ascending") for name in columns
    ]
    return pa.table(columns | {"doc_id": batch["doc_id"].take(rows)}).sort_by(sort_keys)


def _batch_candidates(candidates: pa.Table) -> Iterator[pa.Table]:
    """Yield whole candidates in order, in chunks of about ``_ALIGNED_AT_ONCE`` shingles."""
    sizes = (
        candidates["size"].to_numpy()
        + pc.binary_length(candidates["excerpt"]).to_numpy() // 4
    )
    for offset, count in zip(*runs(sizes_to_bounds(sizes)[:-1] // _ALIGNED_AT_ONCE)):
        yield candidates.slice(offset, count)


def _fingerprint_passages(
    tokens: RaggedArray, starts: np.ndarray, search: PassageSearchConfig
) -> dict[str, np.ndarray]:
    """Fingerprint the passages at ``starts``, merging identical passages that overlap."""
    hash_inputs = tokens.values, ~tokens.values
    high, low = (_hash_passages(values, search.span)[starts] for values in hash_inputs)
    order = np.lexsort([low, high])
    starts, high, low = starts[order], high[order], low[order]
    group_breaks = np.diff(tokens.rows_of(starts)) | np.diff(high) | np.diff(low)
    group_breaks |= np.diff(starts) > search.passage_words
    group_starts, group_sizes = runs(sizes_to_bounds(group_breaks != 0))
    return {
        "start": starts[group_starts],
        "end": starts[group_starts + group_sizes - 1] + search.passage_words,
        "similarity": np.ones(len(group_starts)),
        "print_high": high[group_starts],
        "print_low": low[group_starts],
    }


def _find_similar_spans(
    own: RaggedArray, source: RaggedArray, search: PassageSearchConfig
) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Compare each row of ``own`` with the same row of ``source``.

    Returns the start positions of exact matches, the start positions of all similar passages, and
    the merged spans of the latter. Each span is given by its first and last shared shingle and its
    minimum similarity.
    """
    span = search.span
    pairs = sizes_to_row_indices(own.sizes)
    alignment, previous = _align_shingles(own, source)
    shared = np.flatnonzero(alignment >= 0)
    # A shingle only counts as distinct in passages that start after its previous occurrence.
    ends = np.arange(1, len(pairs) + 1)
    starts = np.maximum(previous + 1, ends - span)
    n_distinct = count_interval_coverage(starts, ends, len(pairs))
    n_shared = count_interval_coverage(starts[shared], ends[shared], len(pairs))
    candidates = np.flatnonzero(n_shared / n_distinct >= search.similarity)
    candidates = candidates[candidates + span <= own.bounds[1:][pairs[candidates]]]

    rows = pairs[candidates]
    cum_shared = sizes_to_bounds(alignment >= 0)
    anchors = shared[cum_shared[candidates]]
    source_starts = alignment[anchors] - (anchors - candidates)
    source_starts = np.clip(
        source_starts, source.bounds[rows], source.bounds[rows + 1] - span
    )
    is_exact = _contains_passages(
        source, rows, _hash_passages(own.values, span)[candidates], source_starts, span
    )
    similarity = np.ones(len(candidates))
    inexact = np.flatnonzero(~is_exact)
    own_passages, source_passages = (
        sliding_window_view(side.values, span) for side in (own, source)
    )
    for offset in range(0, len(inexact), _COMPARE_BATCH_SIZE):
        chunk = inexact[offset : offset + _COMPARE_BATCH_SIZE]
        left = own_passages[candidates[chunk]]
        right = source_passages[source_starts[chunk]]
        n_union = _count_distinct_per_row(np.hstack([left, right]))
        similarity[chunk] = (
            n_distinct[candidates[chunk]] + _count_distinct_per_row(right) - n_union
        ) / n_union

    is_similar = similarity >= search.similarity
    similar_starts = candidates[is_similar]
    padded_starts = (candidates + rows)[is_similar]
    start, end = merge_spans(padded_starts, padded_starts + span)
    group_starts = np.searchsorted(padded_starts, start)
    shared_lo = cum_shared[similar_starts[group_starts]]
    shared_hi = cum_shared[similar_starts[group_starts] + end - start]
    min_similarity = np.minimum.reduceat(similarity[is_similar], group_starts)
    return (
        candidates[is_exact],
        similar_starts,
        (shared[shared_lo], shared[shared_hi - 1], min_similarity),
    )


def _contains_passages(
    source: RaggedArray,
    rows: np.ndarray,
    passage_hashes: np.ndarray,
    expected_starts: np.ndarray,
    span: int,
) -> np.ndarray:
    """Return whether each of ``passage_hashes`` occurs in its row of ``source``.

    Checks ``expected_starts`` first, then searches the whole row.
    """
    source_hashes = _hash_passages(source.values, span)
    found = source_hashes[expected_starts] == passage_hashes
    # The hashes are well mixed, so adding the row index is enough to avoid cross-row collisions.
    source_hashes += sizes_to_row_indices(source.sizes)[: len(source_hashes)]
    source_hashes = np.sort(
        source_hashes[concat_ranges(source.bounds[:-1], source.sizes - span + 1)]
    )
    lookup_keys = (passage_hashes + rows)[~found]
    found[~found] = (
        source_hashes.take(np.searchsorted(source_hashes, lookup_keys), mode="clip")
        == lookup_keys
    )
    return found


def _align_shingles(
    own: RaggedArray, source: RaggedArray
) -> tuple[np.ndarray, np.ndarray]:
    """Align the shingles of ``own`` with those in the same row of ``source``.

    Returns each shingle's position in ``source`` and its previous position in its row of ``own``,
    with -1 where there is none. The n-th occurrence of a shingle is paired with the n-th occurrence
    in the source, or with the last if the source has fewer.
    """
    (order, own_keys), (source_order, source_keys) = _sort_by_shingle(
        own
    ), _sort_by_shingle(source)
    occurrence_index = concat_ranges(0, runs(own_keys)[1])
    lo = np.searchsorted(source_keys, own_keys)
    hi = np.searchsorted(source_keys, own_keys, side="right")
    alignment, previous = np.empty((2, len(own_keys)), np.int64)
    alignment[order] = np.where(
        hi > lo, source_order[np.minimum(lo + occurrence_index, hi - 1)], -1
    )
    previous[order] = np.where(occurrence_index > 0, np.roll(order, 1), -1)
    return alignment, previous


def _sort_by_shingle(tokens: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Sort 32-bit shingles by value and position; return the order and sorted (value, row) keys."""
    packed = tokens.values.view("<i4") * ROW_STRIDE + np.arange(len(tokens.values))
    packed.sort()
    order = packed & (ROW_STRIDE - 1)
    return order, packed - order + sizes_to_row_indices(tokens.sizes)[order]


def _count_distinct_per_row(rows: np.ndarray) -> np.ndarray:
    return 1 + np.count_nonzero(np.diff(np.sort(rows, axis=1), axis=1), axis=1)


def _remove_passages(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data = get_text_bytes(batch["utf8"])
        words, texts, removed_passages = (
            split_words(data),
            batch["utf8"].to_pylist(),
            [],
        )
        for row, passages in enumerate(iter_struct_rows(batch["passages"])):
            removed_passages.append(_merge_overlapping_passages(passages))
            if removed_passages[row]:
                word_offset = words.hashes.bounds[row]
                start, end = merge_spans(
                    word_offset + passages["start"], word_offset + passages["end"]
                )
                removed_ranges = (
                    np.array([words.starts[start], words.ends[end - 1]])
                    - data.bounds[row]
                )
                retained_ranges = zip(
                    [0, *removed_ranges[1]], [*removed_ranges[0], None]
                )
                texts[row] = b"".join(texts[row][a:b] for a, b in retained_ranges)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.hashes.sizes,
                "passages": pa.array(
                    removed_passages, pa.list_(pa.struct(_PASSAGE_FIELDS))
                ),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _merge_overlapping_passages(passages: dict[str, np.ndarray]) -> list[tuple]:
    """Return a text's passages in order, merging overlapping ones that have the same source."""
    merged = []
    fields = (
        passages[name].tolist() for name in ("source_id", "start", "end", "similarity")
    )
    for source_id, start, end, similarity in sorted(zip(*fields)):
        if merged and merged[-1][2] == source_id and merged[-1][1] > start:
            start, prev_end, _, prev_similarity = merged.pop()
            end = max(end, prev_end)
            similarity = min(similarity, prev_similarity)
        merged.append((start, end, source_id, similarity))
    return sorted(merged)
