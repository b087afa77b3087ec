"""Test language identification on known mixtures of synthetic languages and held-out documents."""

import random

import pytest

from starmart.llm import queries
from starmart.llm.language_id import identify_languages, train_language_model
from starmart.session import create_literal_df
from tests.helpers import assert_rows
from tests.llm.corpora import EDGE_CASE_ROWS, SYLLABLES, generate_text, read_table

LANGUAGES = {
    "aa": SYLLABLES,
    "bb": "sch ter ung ein ach de ri".split(),
    "cc": "ció ñez qua llo ba so".split(),
}
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(12)
    rows = [
        {"text": generate_text(rng, 3000, syllables), "lang": lang}
        for lang, syllables in LANGUAGES.items()
    ]
    rows += [
        {"text": None, "lang": "dd"},
        {"text": "ba", "lang": None},
        {"text": "", "lang": "aa"},
    ]
    return train_language_model(create_literal_df(spark, rows, LABELLED_SCHEMA))


def test_identifies_languages_and_their_proportions(corpus, model):
    rng = random.Random(13)
    mixtures = [{"bb": 300}, {"aa": 210, "cc": 90}, {"cc": 150, "aa": 90, "bb": 60}]
    mixtures.append({"aa": 299, "bb": 1})
    texts = [
        " ".join(generate_text(rng, n, LANGUAGES[lang]) for lang, n in mixture.items())
        for mixture in mixtures
    ]
    predictions = identify_languages(corpus(list(enumerate(texts))), model).collect()
    for row, mixture in zip(predictions, mixtures, strict=True):
        proportions = {
            lang: count / 300 for lang, count in mixture.items() if count > 1
        }
        assert [entry.language for entry in row.languages] == list(proportions)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.04)
        assert row.language_score == pytest.approx(proportions[row.language], abs=0.04)


def test_texts_without_letters_are_undetermined(corpus, model):
    rows = [*EDGE_CASE_ROWS, (1, "12 -- 😀 ²"), (2, "“ж” …")]
    predictions = identify_languages(corpus(rows), model).collect()
    for row, (_, text) in zip(predictions, rows, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row.language in LANGUAGES and 0 < row.language_score <= 1
        else:
            assert (row.language, row.language_score, row.languages) == ("und", 0, [])


def test_empty_tables(spark, corpus, model):
    empty_model = train_language_model(create_literal_df(spark, [], LABELLED_SCHEMA))
    assert_rows(
        identify_languages(corpus([(1, "ba")]), empty_model).select("language"),
        [("und",)],
    )
    assert identify_languages(corpus([]), model).isEmpty()


def test_accuracy_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in read_table(sample_dir, "documents")}
    predictions = (
        queries.language_mixtures(spark, sample_dir).filter("held_out").collect()
    )
    assert (
        sum(row.lang_pred == labels[row.doc_id] for row in predictions)
        >= 0.98 * len(predictions)
        > 100
    )
