"""Test compact windows and passage deduplication against brute-force MinHash and pairwise search."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    read_sample_rows,
)
from veleta.llm import passage_join, queries
from veleta.llm.arrays import RaggedArray, sizes_to_bounds
from veleta.llm.passage_dedup import (
    PassageSearchConfig,
    compact_windows,
    remove_repeated_passages,
)


def find_near_duplicate_words(rows):
    """Map each doc id to the word positions in its near-duplicate 50-word passages.

    A passage is a near duplicate if it is similar to a passage in a document with a lower id.
    """
    passages = []
    inverted_index = defaultdict(list)
    duplicate_positions = {}
    for doc_id, text in sorted(rows):
        words = text.encode().lower().split()
        shingles = list(zip(*(words[i:] for i in range(5))))
        doc_passages = [
            set(shingles[start : start + 46]) for start in range(len(words) - 49)
        ]
        duplicate_positions[doc_id] = set()
        for start, passage in enumerate(doc_passages):
            overlaps = Counter(
                passage_id
                for shingle in passage
                for passage_id in inverted_index[shingle]
            )
            if any(
                n / (len(passage) + len(passages[i]) - n) >= 0.75
                for i, n in overlaps.items()
            ):
                duplicate_positions[doc_id].update(range(start, start + 50))
        for passage in doc_passages:
            for shingle in passage:
                inverted_index[shingle].append(len(passages))
            passages.append(passage)
    return duplicate_positions


def find_exact_duplicate_words(rows):
    first_doc_ids, duplicate_positions = {}, {}
    for doc_id, text in sorted(rows):
        words, duplicate_positions[doc_id] = text.encode().lower().split(), set()
        for start in range(len(words) - 49):
            if (
                first_doc_ids.setdefault(hash(tuple(words[start : start + 50])), doc_id)
                < doc_id
            ):
                duplicate_positions[doc_id].update(range(start, start + 50))
    return duplicate_positions


def get_removed_positions(row):
    return {
        pos for passage in row.passages for pos in range(passage.start, passage.end)
    }


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.integers(0, 9), max_size=25), max_size=4), st.integers(1, 6)
)
def test_each_subsequence_maps_to_one_window_with_its_minhash(rows, span):
    hashes = RaggedArray(
        np.array(sum(rows, []), np.uint32), sizes_to_bounds(list(map(len, rows)))
    )
    windows = list(zip(*compact_windows(hashes, span)))
    for row_start, row_end in zip(hashes.bounds, hashes.bounds[1:]):
        for start in range(row_start, row_end):
            for end in range(start + span, row_end + 1):
                (centre,) = [
                    c for left, c, right in windows if left <= start <= c < end <= right
                ]
                assert hashes.values[centre] == hashes.values[start:end].min()


def test_removes_duplicate_passages_and_preserves_surrounding_text(spark):
    passage = generate_text(1, 120)
    prefix = generate_text(2, 70)
    suffix = generate_text(3, 70)
    words = passage.split()
    rows = [
        (1, f"{generate_text(4, 200)} {passage} {generate_text(5, 30)}"),
        (2, f"{prefix}\n{passage}\n{suffix}"),
        (3, " ".join([*words[:60], "inserted", *words[60:]]).replace("k", "K")),
        (4, " ".join(words[10:60])),
        (5, " ".join(words[10:59])),
        (6, f"{generate_text(6, 60)} {' '.join(words[:35])} {generate_text(7, 60)}"),
        (7, replace_random_words(passage, 40, seed=1)),
        (8, f"{generate_text(8, 60)} {generate_text(8, 60)}"),
    ]
    actual = {
        row.doc_id: row
        for row in remove_repeated_passages(documents(spark, rows)).collect()
    }
    assert actual[2].text == f"{prefix}\n\n{suffix}"
    assert [passage[:3] for passage in actual[2].passages] == [(70, 190, 1)]
    assert actual[3].text == "" and 0.75 <= actual[3].passages[0].similarity < 1
    assert list(map(tuple, actual[4].passages)) == [(0, 50, 1, 1.0)]
    assert all(
        actual[i].text == text and not actual[i].passages
        for i, text in rows[4:] + rows[:1]
    )


def test_removal_has_no_false_positives_and_high_recall(spark, as_if_large):
    originals = [generate_text(seed, 130) for seed in range(12)]
    rows = [
        (i, replace_random_words(originals[i % 12], i // 12, seed=i)) for i in range(60)
    ]
    expected = find_near_duplicate_words(rows)
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert all(get_removed_positions(row) <= expected[row.doc_id] for row in actual)
    n_removed = sum(len(get_removed_positions(row)) for row in actual)
    assert n_removed >= 0.97 * sum(map(len, expected.values())) > 0


def test_detects_frequent_passage_despite_earlier_partial_match(spark, as_if_large):
    words = generate_text(1, 60).split()
    rows = [
        (0, f"{generate_text(2, 40)} {' '.join(words[:30])} {generate_text(3, 40)}")
    ]
    rows += [
        (i, f"{generate_text(10 + i, 20)} {' '.join(words)}") for i in range(1, 1_200)
    ]
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert {row.doc_id for row in actual if not row.passages} == {0, 1}
    assert all(
        get_removed_positions(row) >= set(range(20, 80))
        for row in actual
        if row.doc_id > 1
    )


def test_detects_all_exact_duplicates_in_repetitive_corpus(spark):
    rng = random.Random(0)
    phrases = [generate_text(seed, 9) for seed in range(3)] + ["la " * 30]
    rows = [
        (i, " ".join(rng.choices(phrases, k=3 if i < 60 else 9))) for i in range(200)
    ]
    expected = find_exact_duplicate_words(rows)
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert sum(map(bool, expected.values())) > 50
    assert all(get_removed_positions(row) >= expected[row.doc_id] for row in actual)


@pytest.mark.parametrize("n_copies", [1, 30])
def test_removes_near_duplicates_despite_earlier_partial_matches(spark, n_copies):
    words = generate_text(1, 60).split()
    fragments = " ".join(words[25:]), " ".join(words[:35])
    # Embed the fragments in several contexts so all the passage's MinHashes occur in earlier rows.
    rows = [
        (
            i,
            f"{generate_text(50 + i, 30)} {fragments[i % 2]} {generate_text(90 + i, 30)}",
        )
        for i in range(-13, 3)
    ]
    rows.append((3, " ".join(words)))
    rows += [
        (4 + i, " ".join([*words[:30], f"edit{i}", *words[31:]]))
        for i in range(n_copies)
    ]
    expected = find_near_duplicate_words(rows)
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert expected[4] == set(range(60))
    assert all(
        get_removed_positions(row) == expected[row.doc_id]
        for row in actual
        if row.doc_id > 2
    )


def test_detects_all_similar_passages_across_candidate_blocks(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(passage_join, "ROWS_PER_BLOCK", 4)
    rng = random.Random(0)
    phrases = [generate_text(seed, 10) for seed in range(4)]
    texts = [" ".join(rng.choices(phrases, k=5)) for _ in range(250)] + [
        generate_text(9, 50)
    ] * 50
    rows = [
        (i, replace_random_words(text, (2 - i) % 3, i)) for i, text in enumerate(texts)
    ]
    expected = {
        doc_id
        for doc_id, positions in find_near_duplicate_words(rows).items()
        if positions
    }
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert 50 < len(expected) < 250
    assert {row.doc_id for row in actual if row.passages} == expected


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    actual = remove_repeated_passages(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in actual if row.passages) == [
        1010,
        1012,
        1012,
        1014,
    ]
    expected_unchanged = Counter(
        (i, text or "") for i, text in rows if i not in (1010, 1012, 1014)
    )
    assert (
        Counter((row.doc_id, row.text) for row in actual if not row.passages)
        == expected_unchanged
    )
    assert all(not row.text.strip() for row in actual if row.passages)


def test_handles_empty_input_and_rejects_invalid_config(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        PassageSearchConfig(n_hashes=2, min_shared=3)


def test_repeated_passages_covers_all_exact_duplicates_in_sample_corpus(
    spark, larger_dir
):
    actual = {
        row.doc_id: row
        for row in queries.repeated_passages(spark, larger_dir).collect()
    }
    rows = read_sample_rows(larger_dir)
    expected = find_exact_duplicate_words(rows)
    assert any(expected.values())
    for doc_id, text in rows:
        assert actual[doc_id].n_words == len(text.encode().split())
        assert actual[doc_id].n_removed >= len(expected[doc_id])
        assert all(source_id < doc_id for source_id in actual[doc_id].source_doc_ids)
