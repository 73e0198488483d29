"""Test the NumPy helpers against pure-Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from veleta.llm import arrays

TEXTS = st.lists(st.text("aAb é\n\t.\x00", max_size=30), max_size=6)


@pytest.mark.parametrize(
    "word_bytes, pattern",
    [
        (arrays.NON_SPACE_MASK, rb"[^ \t-\r]+"),
        (arrays.ALPHANUMERIC_MASK, rb"[a-z0-9\x80-\xff]+"),
    ],
    ids=["non_space", "alphanumeric"],
)
@settings(max_examples=200)
@given(texts=TEXTS)
def test_shingle_hashes_match_iff_words_match(texts, word_bytes, pattern):
    column = pa.array(["skipped", *texts]).slice(1)
    words = arrays.split_words(arrays.get_text_bytes(column), word_bytes)
    shingle_hashes = arrays.shingles(words.hashes, 3, whole_if_short=True)
    pairs = set()
    for row, text in enumerate(texts):
        row_words = re.findall(pattern, text.encode().lower())
        expected = [
            tuple(row_words[i : i + 3])
            for i in range(max(len(row_words) - 2, bool(row_words)))
        ]
        pairs.update(zip(expected, shingle_hashes.row(row).tolist(), strict=True))
    assert (
        len(pairs)
        == len({shingle for shingle, _ in pairs})
        == len({value for _, value in pairs})
    )


def test_long_word_hashes_depend_on_every_byte():
    words = ["a" * i + "b" + "a" * (39 - i) for i in range(40)] + [
        "a" * n for n in range(1, 41)
    ]
    hashes = arrays.split_words(
        arrays.get_text_bytes(pa.array([" ".join(words)]))
    ).hashes
    assert len(set(hashes.values.tolist())) == len(words)


@settings(max_examples=100)
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6))))
def test_merge_spans_returns_maximal_runs(spans):
    covered = {pos for start, size in spans for pos in range(start, start + size)}
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + sizes)
    assert merged_starts.tolist() == sorted(
        pos for pos in covered if pos - 1 not in covered
    )
    assert merged_ends.tolist() == sorted(
        pos + 1 for pos in covered if pos + 1 not in covered
    )


@settings(max_examples=100)
@given(st.lists(st.integers(0, 5)), st.integers(1, 4))
def test_rebatch_by_key_never_splits_groups(keys, batch_size):
    table = pa.table({"key": pa.array(sorted(keys), pa.int64())})
    batches = arrays.rebatch_by_key(table.to_batches(batch_size), "key")
    keys_per_batch = [batch["key"].to_pylist() for batch in batches]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
