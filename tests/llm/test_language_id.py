"""Tests for language identification on synthetic languages."""

import random

import pytest

from tests.helpers import get_physical_plan
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_text, table
from trailhouse.llm.language_id import fit_language_identifier

SYLLABLES = {
    "aa": "ka lo mi ne su ta",
    "bb": "schö en ber ung ka ach",
    "cc": "при вет мир да ко",
}
LABELLED_SCHEMA = "lang string, text string"


def predict_languages(spark, model, texts):
    predictions_df = create_documents_df(spark, texts, clashing="lang score").select(
        model.predict("text")
    )
    assert "Exchange" not in get_physical_plan(predictions_df)
    return [tuple(prediction) for (prediction,) in predictions_df.collect()]


@pytest.mark.parametrize(
    "model_words", [100_000, 10], ids=["all words", "mostly n-grams"]
)
def test_predicts_language_of_unseen_texts(spark, model_words):
    rng = random.Random(0)
    languages = list(SYLLABLES) * 20
    train_records = [
        (lang, generate_text(rng, 30, SYLLABLES[lang])) for lang in languages
    ]
    model = fit_language_identifier(
        table(spark, LABELLED_SCHEMA, train_records, "count feature"), model_words
    )
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, 8, SYLLABLES[lang]).upper() for lang in languages],
    )
    assert len(model.words.gain) <= model_words
    assert [language for language, _ in predictions] == languages
    assert all(0.5 < score <= 1 for _, score in predictions)


def test_backs_off_from_words_to_long_then_short_ngrams(spark):
    train_records = [
        ("word", "abcd"),
        ("grams", "abcdx yabcd " * 9),
        ("letters", "z q " * 99),
    ]
    train_records += [
        ("grams", "zqzq"),
        (None, "abcd " * 99),
        ("wordless", "123"),
        ("wordless", None),
    ]
    model = fit_language_identifier(table(spark, LABELLED_SCHEMA, train_records))
    predictions = predict_languages(
        spark, model, ["abcd", "yabcdx", "mzqzqm", "mzmqm", "中文"]
    )
    assert [language for language, _ in predictions] == [
        "word",
        "grams",
        "grams",
        "letters",
        "letters",
    ]
    assert predictions[-1][1] == pytest.approx(1 / 3)

    for text, (language, score) in zip(
        EDGE_CASE_TEXTS, predict_languages(spark, model, EDGE_CASE_TEXTS)
    ):
        assert (
            (language == "und")
            == (score == 0)
            == (not any(map(str.isalpha, text or "")))
        )
    assert predict_languages(spark, model, [None]) == [("und", 0)]


def test_predicts_undetermined_without_training_data(spark):
    model = fit_language_identifier(table(spark, LABELLED_SCHEMA, [("aa", None)]))
    assert predict_languages(spark, model, ["text", None]) == [("und", 0)] * 2
