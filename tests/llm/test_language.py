"""Test language identification on synthetic languages with held-out and handwritten cases."""

import random

import pytest

from tests.llm.corpus import to_multiset, documents, make_rows_with_edge_cases
from tidegauge.llm.language import (
    fit_language_model,
    identify_language,
    filter_identified_documents,
)

LABELLED_SCHEMA = "text STRING, lang STRING"
SYLLABLES = {
    "north": "sk ja ør en ta rum vi".split(),
    "south": "ci ña lo en ta que mi".split(),
    "east": "жи ва но ст ри ко да".split(),
}


def generate_text(language, seed, n_words, n_syllables=3):
    rng = random.Random(f"{language} {seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=n_syllables)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_text(language, n, 20), language)
        for language in SYLLABLES
        for n in range(60)
    ]
    rows += [
        ("ciñaloquemi", "north"),
        (None, "void"),
        ("123", "digits"),
        ("unlabelled", None),
    ]
    return fit_language_model(spark.createDataFrame(rows * 2, LABELLED_SCHEMA))


def test_training_ignores_rows_without_labels_or_letters(model):
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_unseen_words_fall_back_to_character_ngrams(spark, model):
    rows = [
        (generate_text(language, n, 2, 6).upper(), language)
        for language in SYLLABLES
        for n in range(100)
    ]
    rows.append(
        (
            generate_text("north", 0, 50) + " " + generate_text("south", 0, 300_000),
            "south",
        )
    )
    predictions_df = identify_language(
        spark.createDataFrame(rows, LABELLED_SCHEMA), model
    )
    assert (
        predictions_df.filter(
            "lang_pred != lang OR score NOT BETWEEN 0.5 AND 1"
        ).count()
        == 0
    )


def test_known_word_takes_precedence_over_character_ngrams(spark, model):
    docs_df = documents(spark, enumerate(["«Ciñaloquemi!»", "ciñaloquelo"]))
    assert [row.lang_pred for row in identify_language(docs_df, model).collect()] == [
        "north",
        "south",
    ]


def test_texts_without_letters_are_undetermined(spark, model):
    rows = make_rows_with_edge_cases(["skjaør", "漢字", "́ ٣"])
    predictions = identify_language(
        documents(spark, rows, ["score", "lang_pred"]), model
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in predictions) == to_multiset(
        rows
    )
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= (has_letter and row.text != "漢字")


def test_filter_returns_identified_rows_unchanged(spark, model):
    rows = list(enumerate(["skjaør", "enta", "漢字", "42", None]))
    docs_df = documents(spark, rows, ["score", "row"])
    assert filter_identified_documents(docs_df, model).collect() == docs_df.take(2)


def test_training_respects_sample_and_model_size_limits(spark):
    labelled_df = spark.createDataFrame(
        [(chr(0x4E00 + n), "one") for n in range(500)], LABELLED_SCHEMA
    )
    # A one-letter word yields five features: the word, a trigram, two bigrams and a unigram.
    assert len(fit_language_model(labelled_df, texts_per_language=7).gains) == 7 * 5
    assert len(fit_language_model(labelled_df, max_entries=11).gains) == 11


def test_empty_model_predicts_undetermined(spark):
    empty_model = fit_language_model(spark.createDataFrame([], LABELLED_SCHEMA))
    docs_df = documents(spark, [(0, "words"), (1, "42")])
    assert to_multiset(
        identify_language(docs_df, empty_model).select("lang_pred", "score")
    ) == {("und", 0): 2}
    assert filter_identified_documents(docs_df, empty_model).collect() == docs_df.take(
        1
    )
    assert identify_language(documents(spark, []), empty_model).collect() == []
