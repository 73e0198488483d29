"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the top character n-grams of a text or language in descending order of frequency.
Each document is assigned the language whose profile has the smallest out-of-place distance from
its own.

N-grams are one to three characters long and are extracted from lower-cased runs of letters, padded
with a space on each side. Frequency ties are broken by length, then by code points.
"""

from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from veleta.llm.arrays import concat_ranges, runs, slice_batches
from veleta.llm.corpus import broadcast_model, text_or_empty

PROFILE_SIZE = 400
UNDETERMINED = "und"
# More labels than this indicates the wrong column, and the profiles would be too large to broadcast.
MAX_LANGUAGES = 10_000

# Each n-gram is packed into a single integer, using 21 bits per code point.
_CODE_POINT_BITS = 21
_SEPARATOR = ord(" ")

Profiles = Mapping[str, Sequence[str]]


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[str]]:
    """Return the ``size`` most frequent n-grams per ``lang``, counted over all its texts in full.

    Rows with a null ``lang`` or ``text`` are ignored. Duplicate rows are counted each time.
    """
    counts = (
        docs.select("lang", "text")
        .dropna()
        .mapInArrow(_count_ngrams_by_language, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a language's n-grams.
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = counts.withColumn("rank", rank).filter(F.col("rank") <= size)
    ngrams_by_lang = top_ngrams.groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("rank", "gram"))).gram
    )
    profiles = ngrams_by_lang.orderBy("lang").take(MAX_LANGUAGES + 1)
    if len(profiles) > MAX_LANGUAGES:
        raise ValueError(f"The lang column has more than {MAX_LANGUAGES} values")
    return {
        lang: [_decode_ngram(ngram) for ngram in ngrams] for lang, ngrams in profiles
    }


def identify_language(
    docs: DataFrame, profiles: Profiles, size: int = PROFILE_SIZE
) -> DataFrame:
    """Predict each row's language from its text, returning ``doc_id``, ``lang_pred`` and ``score``.

    An n-gram's penalty is the difference between its document and language ranks, or ``size`` if it
    is missing from the language's profile. ``score`` is ``1 - total penalty / maximum penalty``.
    Ties are broken by language name. Texts that are null or contain no letters get ``und`` with a
    score of 0, as do all texts if ``profiles`` is empty. No shuffle is required.
    """
    rank_table = broadcast_model(docs.sparkSession, _RankTable(profiles, size))

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            predictions = [
                rank_table.value.nearest(code_points)
                for code_points in _to_code_points(batch["text"])
            ]
            languages, scores = zip(*predictions)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": list(languages),
                    "score": list(scores),
                }
            )

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(predict, "doc_id long, lang_pred string, score double")


class _RankTable:
    """Lookup table of the n-gram ranks in all language profiles, sorted by n-gram."""

    def __init__(self, profiles: Profiles, size: int):
        self.size = size
        self.languages = sorted(profiles)
        entries = sorted(
            (_encode_ngram(ngram), lang_index, rank)
            for lang_index, lang in enumerate(self.languages)
            for rank, ngram in enumerate(profiles[lang][:size])
        )
        self.grams, self.owners, self.ranks = (
            np.array(entries, np.int64).reshape(-1, 3).T.copy()
        )

    def nearest(self, code_points: np.ndarray) -> tuple[str, float]:
        """Return the language with the smallest out-of-place distance from a text, and its score."""
        ngrams, counts = _count_ngrams(code_points)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = ngrams[np.argsort(-counts, kind="stable")[: self.size]]
        starts = np.searchsorted(self.grams, top_ngrams)
        n_entries = np.searchsorted(self.grams, top_ngrams, side="right") - starts
        entry_indices = concat_ranges(starts, n_entries)
        rank_diffs = np.abs(
            self.ranks[entry_indices] - np.repeat(np.arange(len(top_ngrams)), n_entries)
        )
        similarities = np.bincount(
            self.owners[entry_indices], self.size - rank_diffs, len(self.languages)
        )
        return self.languages[similarities.argmax()], float(
            similarities.max() / (self.size * len(top_ngrams))
        )


def _count_ngrams_by_language(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for chunk in slice_batches([lang_batch], "text"):
                ngrams, counts = _count_ngrams(
                    np.concatenate(_to_code_points(chunk["text"]))
                )
                yield pa.record_batch(
                    {"lang": pa.repeat(lang, len(ngrams)), "gram": ngrams, "n": counts}
                )


def _to_code_points(texts: pa.Array) -> list[np.ndarray]:
    """Convert each text to lower-cased, space-padded code points, replacing non-letters with spaces."""
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_map = np.zeros(alphabet[-1] + 1, np.int64)
    char_map[alphabet] = [
        code_point if chr(code_point).isalpha() else _SEPARATOR
        for code_point in alphabet
    ]
    return np.split(
        char_map[code_points], np.cumsum([len(text) for text in padded])[:-1]
    )


def _count_ngrams(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct n-grams in ascending order, with their counts."""
    is_letter = code_points != _SEPARATOR
    bigrams = code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    trigrams = bigrams[:-1] << _CODE_POINT_BITS | code_points[2:]
    ngrams = np.concatenate(
        [
            code_points[is_letter],
            bigrams[is_letter[:-1] | is_letter[1:]],
            trigrams[is_letter[1:-1]],
        ]
    )
    ngrams.sort()
    starts, counts = runs(ngrams)
    return ngrams[starts], counts


def _encode_ngram(ngram: str) -> int:
    return sum(
        ord(char) << _CODE_POINT_BITS * i for i, char in enumerate(reversed(ngram))
    )


def _decode_ngram(ngram: int) -> str:
    code_points = (
        ngram >> _CODE_POINT_BITS * i & (1 << _CODE_POINT_BITS) - 1 for i in (2, 1, 0)
    )
    return "".join(chr(code_point) for code_point in code_points if code_point)
