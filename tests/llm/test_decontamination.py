"""Test benchmark contamination detection against a brute-force n-gram search."""

import re

import pytest

from tests.comparing import assert_same_table
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    run_corpus_sql,
)
from veleta.llm import decontamination, queries, sql
from veleta.llm.decontamination import drop_contaminated, find_contamination

QUESTION = generate_text(1, 25).split()
ITEMS = [
    (1, " ".join(QUESTION)),
    (2, " ".join(QUESTION[5:18])),
    (2, "two words"),
    (3, "One!"),
    (4, "again " * 12),
    (5, "is it four words"),
    (6, "?!"),
    (7, None),
    (None, "an unnamed item"),
]
ROWS = [
    (
        1,
        f"{generate_text(2, 30)} {', '.join(QUESTION).replace('k', 'K')}. {generate_text(3, 30)}",
    ),
    (2, " ".join(QUESTION[:10])),
    (3, " ".join(QUESTION[:9])),
    (4, " ".join(QUESTION[16:])),
    (5, " ".join([*QUESTION[:5], "gap", *QUESTION[5:11]])),
    (6, " ".join(reversed(QUESTION))),
    (7, "two_words, two\nwords; twowords. Is it four? is-it-four-words"),
    (8, "here is an unnamed item"),
    *make_edge_case_rows(),
]


def brute_force_contamination(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in set(map(len, ngram_index)):
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(words[start : start + size]):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(hit_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize(
    "rows, items",
    [(ROWS, ITEMS), (ROWS, []), ([], ITEMS)],
    ids=["odd", "no_items", "no_rows"],
)
def test_contamination_matches_brute_force(spark, rows, items):
    actual_df = find_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).drop("spans")
    assert sort_rows(actual_df.collect()) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_saturated_filter_does_not_change_results(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_CELLS", 1)
    docs = documents(spark, ROWS)
    clean_df = drop_contaminated(docs, benchmark(spark, ITEMS))
    expected = [
        row
        for row, (_, _, n_hit, _) in zip(ROWS, brute_force_contamination(ROWS, ITEMS))
        if not n_hit
    ]
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(expected)


def test_benchmark_overlap_matches_reference_sql(spark, larger_dir):
    expected = run_corpus_sql(sql.BENCHMARK_OVERLAP, larger_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_table(queries.benchmark_overlap(spark, larger_dir), expected)


def test_salting_a_skewed_passage_loses_no_matches(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_GROUPS", 0)
    leaked_passage = generate_text(7, 12)
    clean_rows = [(i, generate_text(i, 20)) for i in range(10_000, 13_000)]
    contaminated_rows = [
        (i, f"page {i} {leaked_passage}") for i in [*range(1_500), *[0] * 1_500]
    ]
    docs = documents(spark, clean_rows + contaminated_rows)
    benchmark_df = spark.createDataFrame(
        [(1, leaked_passage), (2, leaked_passage)], "item_id long, text string"
    )
    actual = (
        find_contamination(docs, benchmark_df)
        .select("doc_id", "n_hit", "item_ids")
        .collect()
    )
    expected = [(i, 0, []) for i, _ in clean_rows] + [
        (i, 12, [1, 2]) for i, _ in contaminated_rows
    ]
    assert sort_rows(actual) == sort_rows(expected)
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        clean_rows
    )
