"""Test that the passage search steps are vectorized and treat each text in a batch independently."""

import cProfile
import pstats
import random
from functools import partial

import pyarrow as pa
import pytest

from tests.llm.corpora import replace_random_words, sort_rows, generate_text
from veleta.llm import passage_dedup, passage_join
from veleta.llm.passage_dedup import PassageSearchConfig

EXCERPT_FIELDS = dict.fromkeys(["start", "end", "source_id"], pa.int64()) | {
    "excerpt": pa.binary()
}


def make_batch(**columns):
    n_texts = len(next(iter(columns.values())))
    return pa.record_batch(
        {"doc_id": range(5, 5 + n_texts), "variant": [0] * n_texts} | columns
    )


def joining_intervals(n_texts, search):
    rng = random.Random(0)

    def make_match():
        source = {"first_doc_id": rng.randrange(2), "first_variant": 0, "first_size": 9}
        starts = {"start": rng.randrange(12), "first_start": rng.randrange(200)}
        return (
            source
            | starts
            | {"size": rng.randint(1, 20), "n_occurrences": rng.randint(2, 9)}
        )

    matches = [[make_match() for _ in range(10)] for _ in range(n_texts)]
    return partial(passage_dedup._join_intervals, search=search), make_batch(
        matches=matches
    )


def verifying(n_texts, search):
    # The synthetic texts share a few originals, so an adjacent row's source would often match too.
    rng = random.Random(0)
    originals = [generate_text(1, 70), generate_text(2, 70), "la " * 70]
    source_shingles = passage_dedup._compute_shingles(
        pa.record_batch({"utf8": originals}), search
    )
    texts = [
        replace_random_words(rng.choice(originals).strip(), row % 2, row)
        for row in range(n_texts)
    ]
    end, excerpts = len(source_shingles.row(0)), []
    for row in range(n_texts):
        source_id = rng.randrange(len(originals))
        excerpt = passage_dedup._truncate_hashes(
            source_shingles.row(source_id)
        ).tobytes()
        excerpts.append([(0, end, source_id, excerpt), *[(0, end, 5 + row, b"")] * 2])
    batch = make_batch(
        utf8=texts, excerpts=pa.array(excerpts, pa.list_(pa.struct(EXCERPT_FIELDS)))
    )
    return partial(passage_dedup._verify_passages, search=search), batch


def choosing_probes(n_texts, search):
    rng = random.Random(0)

    def make_repeat(start):
        key = rng.randrange(1_000)
        return {
            "key": key,
            "start": start,
            "size": search.span,
            "n_occurrences": 2 + key % 5,
        }

    repeats = [
        list(map(make_repeat, rng.sample(range(60), 54))) for _ in range(n_texts)
    ]
    batch = make_batch(repeats=repeats, wanted=[[{"start": 0, "end": 15}]] * n_texts)
    step = partial(
        passage_join._select_probes, span=search.span, similarity=search.similarity
    )
    return step, batch


def collect_step_rows(step, batches):
    return sort_rows(
        row.values()
        for output_batch in step(batches)
        for row in output_batch.to_pylist()
    )


def n_calls(step, batch):
    with cProfile.Profile() as profile:
        list(step([batch]))
    return pstats.Stats(profile).total_calls


STEPS = [joining_intervals, verifying, choosing_probes]


@pytest.mark.parametrize("prepare", STEPS)
def test_function_calls_per_text_are_bounded(prepare):
    step, batch = prepare(320, PassageSearchConfig())
    assert len(collect_step_rows(step, [batch])) >= len(batch)
    assert n_calls(step, batch) - n_calls(step, batch.slice(0, 20)) < 10 * 300


@pytest.mark.parametrize("prepare", STEPS)
@pytest.mark.parametrize("passage_words", [5, 50])
@pytest.mark.parametrize("at_once", [7, 500])
def test_batched_results_match_row_by_row_results(
    prepare, passage_words, at_once, monkeypatch
):
    monkeypatch.setattr(passage_dedup, "_ALIGNED_AT_ONCE", at_once)
    monkeypatch.setattr(passage_join, "_RANKED_AT_ONCE", at_once)
    step, batch = prepare(40, PassageSearchConfig(passage_words))
    expected = collect_step_rows(
        step, [batch.slice(row, 1) for row in range(len(batch))]
    )
    assert collect_step_rows(step, [batch]) == expected != []
