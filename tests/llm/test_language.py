"""Test rank-order n-gram profiles against brute-force counts, and check held-out accuracy."""

from collections import Counter

import pytest

from tests.llm.corpora import documents, make_edge_case_rows
from veleta.llm import queries
from veleta.llm.corpus import read_corpus_table
from veleta.llm.language import identify_language, learn_profiles

LABELLED_TEXTS = [
    ("en", "The weather is fine, and the children are playing in the garden."),
    ("en", "Then they thought that nothing was there."),
    ("es", "El niño está jugando en el jardín, y la mañana es cálida."),
    ("ru", "Дети играют в саду, и погода хорошая."),
    ("xx", "123 ..."),
    ("es", None),
    (None, "no label"),
]


def build_ngram_profile(texts, size):
    counts = Counter()
    for text in texts:
        for word in "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split():
            padded = f" {word} "
            counts.update(
                padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
            )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


def brute_force_language(text, profiles, size):
    doc_profile = build_ngram_profile([text or ""], size)
    if not doc_profile:
        return "und", 0.0

    def out_of_place_distance(profile):
        return sum(
            abs(profile.index(g) - rank) if g in profile else size
            for rank, g in enumerate(doc_profile)
        )

    distance, lang = min(
        (out_of_place_distance(profile), lang) for lang, profile in profiles.items()
    )
    return lang, 1 - distance / (size * len(doc_profile))


def test_profiles_and_scores_match_brute_force(spark):
    profiles = learn_profiles(
        spark.createDataFrame(LABELLED_TEXTS, "lang string, text string"), size=60
    )
    assert profiles == {
        lang: build_ngram_profile(
            [text for label, text in LABELLED_TEXTS if label == lang and text], 60
        )
        for lang in ("en", "es", "ru")
    }
    texts = ["the other thing", "la niña cálida", "хорошая", "ไทย", "4 + 4"]
    texts += [text for _, text in make_edge_case_rows()]
    predictions_df = identify_language(
        documents(spark, list(enumerate(texts))), profiles, size=60
    )
    for (_, lang, score), text in zip(
        sorted(predictions_df.collect()), texts, strict=True
    ):
        assert (lang, pytest.approx(score)) == brute_force_language(text, profiles, 60)


def test_language_is_undetermined_without_profiles(spark):
    profiles = learn_profiles(spark.createDataFrame([], "lang string, text string"))
    predictions = identify_language(
        documents(spark, make_edge_case_rows()), profiles
    ).collect()
    assert [row[1:] for row in predictions] == [("und", 0.0)] * len(
        make_edge_case_rows()
    )
    assert identify_language(documents(spark, []), {"en": ["e"]}).count() == 0


def test_held_out_documents_are_labelled_correctly(spark, larger_dir):
    predictions_df = queries.language_predictions(spark, larger_dir).filter("held_out")
    eval_pdf = predictions_df.join(
        read_corpus_table(spark, larger_dir), "doc_id"
    ).toPandas()
    assert len(eval_pdf) > 200 and eval_pdf.score.between(0, 1).all()
    assert (eval_pdf.lang_pred == eval_pdf.lang).mean() > 0.97
