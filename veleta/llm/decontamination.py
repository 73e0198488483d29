"""Benchmark decontamination using a prefix-filtered set join (Xiao, Wang, Lin and Yu, 2008).

Each sliding window of ``window`` words in a benchmark item is matched against every document; a
shorter item forms a single window. A window is a set of three-word shingles, all of which occur in
any document that contains it. With shingles ordered by corpus frequency, only the rarest one (the
prefix) is needed as a join key. Its positions in the window and the document give the candidate
span; if that span is in bounds, the match is verified by comparing the words.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Texts are
never shuffled. Tasks discard non-matching shingles with a Bloom filter of bounded size, so a larger
benchmark only raises its false positive rate. When the benchmark is too large to broadcast, the
joins salt the hot keys from passages that appear in many documents.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from veleta.llm.arrays import (
    ALPHANUMERIC_MASK,
    TokenizedWords,
    shingles,
    slice_batches,
    split_words,
    get_text_bytes,
)
from veleta.llm.corpus import covered_length, limit_arrow_batches, text_or_empty
from veleta.operators.skew import MAX_BROADCAST_GROUPS, lookup_join
from veleta.session import materialize

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# The Bloom filter uses one 64-bit cell per shingle, capped at 32 MB.
MAX_FILTER_CELLS = 2**22


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each document.

    ``benchmark`` has ``item_id`` and ``text`` columns. ``spans`` lists the half-open word ranges
    that match a window, ``n_hit`` counts the words they cover, and ``item_ids`` holds the sorted,
    distinct ids of the matching items. Each row is checked against its own text, regardless of its
    id. A null text has no words. Items with a null id are matched but omitted from ``item_ids``.
    """
    word_counts, windows, matches = _find_window_matches(docs, benchmark, window)
    window_spans = matches.groupBy("text_key", "words").agg(
        F.collect_set("span").alias("at")
    )
    hits = (
        lookup_join(
            materialize(window_spans),
            windows.select("words", "item_id").distinct(),
            ["words"],
        )
        .groupBy("text_key")
        .agg(
            F.sort_array(F.flatten(F.collect_set("at"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = F.coalesce("spans", F.array())
    return lookup_join(word_counts, materialize(hits), ["text_key"]).select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        covered_length(spans).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop rows of ``docs`` that contain a benchmark window, preserving all columns."""
    word_counts, _, matches = _find_window_matches(docs, benchmark, window)
    contaminated = materialize(
        matches.select("text_key", F.lit(True).alias("dirty")).distinct()
    )
    keyed_docs = docs.select(F.struct("*").alias("row"), _text_hash_key())
    if contaminated.count() <= MAX_BROADCAST_GROUPS // 4:
        return keyed_docs.join(
            F.broadcast(contaminated), "text_key", "left_anti"
        ).select("row.*")
    flagged = lookup_join(
        keyed_docs,
        contaminated,
        ["text_key"],
        sizes=word_counts.withColumn("count", F.lit(1)),
    )
    return flagged.filter(F.isnull("dirty")).select("row.*")


def _text_hash_key() -> Column:
    """Hash a row's id and text to a 128-bit key. The id keeps duplicate texts from sharing a key."""
    id_and_hash = F.concat_ws(
        ":", F.col("doc_id").cast("string"), F.xxhash64(text_or_empty()).cast("string")
    )
    return F.unhex(F.md5(id_and_hash)).alias("text_key")


def _find_window_matches(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return per-row word counts, the benchmark windows, and the ``span`` of each window match."""
    if window < 1:
        raise ValueError("A window needs at least one word")
    limit_arrow_batches(docs.sparkSession)
    utf8 = text_or_empty().cast("binary").alias("utf8")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), _text_hash_key(), utf8
    )
    windows = materialize(
        _build_item_windows(benchmark.select("item_id", utf8), window)
    )
    width = F.least(F.size("words"), F.lit(SHINGLE_WORDS))
    widths = windows.agg(F.collect_set(width)).first()[0]
    prefixes = materialize(_select_rarest_shingles(windows, texts, widths))
    probed = materialize(
        _probe_texts(texts, _ShingleBloomFilter(prefixes), widths, window)
    )

    start = F.col("position") - F.col("offset")
    length = F.size("words")
    candidate_words = F.slice("context", start - F.col("context_start") + 1, length)
    in_bounds = (start >= 0) & (start + length <= F.col("n_words"))
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    candidates = probed.filter(F.isnotnull("shingle")).drop("doc_id")
    verified = lookup_join(
        candidates,
        prefixes,
        ["shingle"],
        F.when(in_bounds, candidate_words == F.col("words")),
    )
    return (
        probed.filter(F.isnull("shingle")).select("doc_id", "text_key", "n_words"),
        windows,
        verified.filter(F.col("words").isNotNull()).select(
            "text_key", "words", span.alias("span")
        ),
    )


def _extract_words(words: TokenizedWords, first: int, end: int) -> list[bytes]:
    byte_ranges = zip(words.starts[first:end].tolist(), words.ends[first:end].tolist())
    return [words.lowered[start:stop] for start, stop in byte_ranges]


def _build_item_windows(items: DataFrame, window: int) -> DataFrame:
    """Return one row per window of each item, with its ``words`` and hashed ``shingles``."""

    def generate_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(get_text_bytes(batch["utf8"]), ALPHANUMERIC_MASK)
            shingles_by_width = {
                n: shingles(words.hashes, n) for n in range(1, SHINGLE_WORDS + 1)
            }
            row_indices = []
            window_words = []
            window_shingles = []
            for row in np.flatnonzero(words.hashes.sizes):
                item_words = _extract_words(words, *words.hashes.bounds[row : row + 2])
                length = min(window, len(item_words))
                width = min(SHINGLE_WORDS, length)
                item_shingles = shingles_by_width[width].row(row).view(np.int64)
                for start in range(len(item_words) - length + 1):
                    row_indices.append(row)
                    window_words.append(item_words[start : start + length])
                    window_shingles.append(
                        item_shingles[start : start + length - width + 1]
                    )
            if row_indices:
                ids = batch["item_id"].take(row_indices)
                yield pa.record_batch(
                    {"item_id": ids, "words": window_words, "shingles": window_shingles}
                )

    id_type = items.schema["item_id"].dataType.simpleString()
    return items.mapInArrow(
        generate_windows,
        f"item_id {id_type}, words array<binary>, shingles array<long>",
    )


class _ShingleBloomFilter:
    """A broadcast Bloom filter over a ``shingle`` column. Each shingle sets two bits in one cell."""

    def __init__(self, table: DataFrame):
        n_cells = min(2 ** table.count().bit_length(), MAX_FILTER_CELLS)
        bits = F.expr(
            "shiftleft(1L, int(shingle >>> 58)) | shiftleft(1L, int(shingle >> 52 & 63))"
        )
        cell = F.col("shingle").bitwiseAND(n_cells - 1).alias("cell")
        cell_bits = table.groupBy(cell).agg(F.bit_or(bits).alias("bits")).toArrow()
        cells = np.zeros(n_cells, np.int64)
        cells[cell_bits["cell"].to_numpy()] = cell_bits["bits"].to_numpy()
        self._cells = table.sparkSession.sparkContext.broadcast(cells)

    def passing(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the signed hashes that may be in the table."""
        cells = self._cells.value
        cell_bits = cells[hashes & (len(cells) - 1)]
        return np.flatnonzero(
            (cell_bits >> (hashes >> 58 & 63)) & (cell_bits >> (hashes >> 52 & 63)) & 1
        )


def _select_rarest_shingles(
    windows: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Select each distinct window's prefix: its rarest ``shingle`` and that shingle's ``offset``."""
    window_shingles = windows.select(
        "words", F.posexplode("shingles").alias("offset", "shingle")
    )
    bloom_filter = _ShingleBloomFilter(window_shingles)

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(get_text_bytes(batch["utf8"]), ALPHANUMERIC_MASK)
            for width in widths:
                hashes = shingles(words.hashes, width).values.view(np.int64)
                unique_hashes, counts = np.unique(
                    hashes[bloom_filter.passing(hashes)], return_counts=True
                )
                yield pa.record_batch({"shingle": unique_hashes, "n": counts})

    partial_counts = texts.select("utf8").mapInArrow(
        count_shingles, "shingle long, n long"
    )
    frequencies = partial_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    rarest = F.min(F.struct(F.zeroifnull("n").alias("n"), "shingle", "offset")).alias(
        "rarest"
    )
    prefixes = (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("words")
        .agg(rarest)
    )
    return prefixes.filter(F.col("rarest.n") > 0).select(
        "words", "rarest.shingle", "rarest.offset"
    )


def _probe_texts(
    texts: DataFrame, wanted: _ShingleBloomFilter, widths: Sequence[int], window: int
) -> DataFrame:
    """Return one row per text with a null ``shingle``, plus one per candidate prefix match.

    A candidate's ``context`` holds all the words that a window containing its shingle could cover.
    """
    candidate_schema = pa.schema(
        {
            "shingle": pa.int64(),
            "position": pa.int32(),
            "context_start": pa.int32(),
            "context": pa.list_(pa.binary()),
        }
    )

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            words = split_words(get_text_bytes(batch["utf8"]), ALPHANUMERIC_MASK)
            n_words = words.hashes.sizes
            row_indices = list(range(len(batch)))
            candidates = [{}] * len(batch)
            for width in widths:
                doc_shingles = shingles(words.hashes, width)
                hashes = doc_shingles.values.view(np.int64)
                hit_indices = wanted.passing(hashes)
                for index, row in zip(hit_indices, doc_shingles.rows_of(hit_indices)):
                    position = index - doc_shingles.bounds[row]
                    row_offset = words.hashes.bounds[row]
                    context_start = max(position + width - window, 0)
                    context_end = min(position + window, n_words[row])
                    context = _extract_words(
                        words, row_offset + context_start, row_offset + context_end
                    )
                    values = hashes[index], position, context_start, context
                    row_indices.append(row)
                    candidates.append(dict(zip(candidate_schema.names, values)))
            doc_batch = batch.drop_columns("utf8").append_column(
                "n_words", pa.array(n_words, pa.int32())
            )
            doc_batch = doc_batch.take(row_indices)
            hit_batch = pa.RecordBatch.from_pylist(candidates, candidate_schema)
            yield pa.record_batch(
                doc_batch.columns + hit_batch.columns,
                doc_batch.schema.names + hit_batch.schema.names,
            )

    return texts.mapInArrow(
        probe,
        "doc_id long, text_key binary, n_words int, "
        "shingle long, position int, context_start int, context array<binary>",
    )
