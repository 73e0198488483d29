"""Test suffix array construction against ``sorted`` and substring deduplication against brute force."""

import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from veleta.llm import collisions, queries
from veleta.llm.difference_cover import build_suffix_array
from veleta.llm.suffix_dedup import remove_repeated_strings


def brute_force_dedup(rows, length=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    for doc_id, text in encoded_docs:
        duplicate_mask = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if (
                doc_id is not None
                and first_doc_by_substring[text[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = True
        spans = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        yield doc_id, len(text), spans.tolist(), np.frombuffer(text, np.uint8)[
            ~duplicate_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, length=50, **options):
    actual = remove_repeated_strings(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(list, spans)), bytes(deduped))
        for doc_id, n_bytes, spans, deduped in actual
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, length))


@settings(max_examples=1000)
@given(st.lists(st.integers(1, 3), max_size=70), st.integers(1, 80))
def test_suffix_array_is_sorted_by_prefix(symbols, depth):
    suffix_array = build_suffix_array(np.array(symbols, np.int64), depth).tolist()
    prefixes = [symbols[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )


def test_suffix_array_handles_symbols_too_large_to_pack():
    symbols = np.random.default_rng(0).choice([1, 2**30, 2**31], 5_000)
    symbol_list = symbols.tolist()
    prefixes = [
        symbol_list[start : start + 30] for start in build_suffix_array(symbols, 30)
    ]
    assert prefixes == sorted(prefixes)


def test_handles_boundaries_and_edge_case_rows(spark):
    shared_text = "".join(random.Random(1).choices("abcdefgh", k=200))
    rows = [
        (1, shared_text[:50]),
        (2, f"<{shared_text[:49]}>"),
        (3, f"({shared_text[:50]})"),
        (4, shared_text[100:130]),
        (5, shared_text[130:160]),
        (6, shared_text[100:160]),
        (7, generate_text(7, 20) * 3),
        (8, "é" + shared_text[50:100] + "è"),
        (9, "©" + shared_text[50:100] + "é"),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows())


@pytest.mark.parametrize("length, hot_anchor", [(50, 10), (8, 1_000), (21, 5)])
def test_handles_hot_anchors_and_varying_lengths(
    spark, as_if_large, monkeypatch, length, hot_anchor
):
    monkeypatch.setattr(collisions, "KEYS_PER_BUCKET", 700)
    rng = random.Random(length)
    passage = generate_text(1, 30)
    rows = [
        (
            i,
            f"{generate_text(i, 5)} {replace_random_words(passage, i % 3, i)} {generate_text(-i, 5)}",
        )
        for i in range(2, 120)
    ]
    rows += [(i, "".join(rng.choices("ab", [9, 1], k=150))) for i in range(200, 240)]
    assert_matches_brute_force(
        spark, rng.sample(rows, len(rows)), length, hot_anchor=hot_anchor
    )


def test_removes_all_overlapping_occurrences(spark):
    rows = []
    for seed in range(400):
        # Synthetic data: a repeated 23-byte line, with a 50-byte excerpt in an earlier document.
        rng = random.Random(seed)
        line, prefix, suffix = (
            "".join(rng.choices("abcdefghijklmnop", k=23)) for _ in range(3)
        )
        text_with_excerpt = prefix + (line * 4)[seed % 23 :][:50] + suffix
        rows += [
            (3 * seed, text_with_excerpt),
            (3 * seed + 1, line * 12),
            (3 * seed + 2, text_with_excerpt),
        ]
    assert_matches_brute_force(spark, rows)


def test_handles_empty_table_and_rejects_length_below_minimum(spark):
    assert_matches_brute_force(spark, [])
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_strings(documents(spark, []), length=7)


def test_report_matches_brute_force_on_sample_corpus(spark, sample_dir):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, n_bytes, spans, deduped in brute_force_dedup(
            read_sample_rows(sample_dir)
        )
    ]
    actual = queries.repeated_strings(spark, sample_dir).collect()
    assert sort_rows(actual) == sort_rows(expected)
