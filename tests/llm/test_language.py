"""Tests for language identification."""

import re
from collections import Counter
from random import Random
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from stocklens.llm import language, queries
from stocklens.llm.language import (
    TextVectorizer,
    fit_language_model,
    identify_language,
    filter_known_languages,
)
from tests.helpers import column, make_df
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    collect_sorted_by_id,
    make_document,
    make_documents_df,
    read_input_rows,
    write_documents,
)

LABELLED_DOCUMENTS = [
    make_document(
        1, "the house is on the hill and the children are playing with their friends"
    ),
    make_document(
        2, "das Haus steht auf dem Hügel und die Kinder spielen mit Freunden", lang="de"
    ),
    make_document(3, "дом стоит на холме и дети играют со своими друзьями", lang="ru"),
    make_document(4, "12345", lang="digits"),
    make_document(5, "ohne Sprache", lang=None),
]


def reference_language_profile(vectorizer: TextVectorizer, text: str) -> np.ndarray:
    normalized = re.sub(
        " +", " ", "".join(c.lower()[0] if c.isalpha() else " " for c in f" {text} ")
    )
    n = vectorizer.n
    profile = np.zeros(vectorizer.dimensions)
    for ngram, count in Counter(
        normalized[i : i + n] for i in range(len(normalized) - n + 1)
    ).items():
        signs = 1.0 - 2.0 * vectorizer.letter_bits(list(ngram))
        rotated = [np.roll(vector, n - 1 - pos) for pos, vector in enumerate(signs)]
        profile += count.bit_length() * np.prod(rotated, axis=0)
    return profile


@pytest.mark.parametrize("n", [2, 3, 5])
def test_ngram_profiles_match_reference(monkeypatch, n):
    monkeypatch.setattr(language, "NGRAMS_PER_PRODUCT", 7)
    texts = ["", "Banana, banana! BANANA", "a", "42", "Größe дом 日本語", ""]
    vectorizer = TextVectorizer(dimensions=100, n=n)
    expected = [reference_language_profile(vectorizer, text) for text in texts]
    assert np.array_equal(vectorizer.profiles(pa.array(texts)), expected)
    assert not vectorizer.profiles(pa.array([""])).any()


def test_classifies_unseen_sentences_and_texts_without_letters(spark):
    model = fit_language_model(make_df(spark, LABELLED_DOCUMENTS, DOCUMENTS_SCHEMA))
    assert model.languages == ("de", "en", "ru")
    texts = [
        "THE FRIENDS ARE THERE",
        "die Freunde und das Kind",
        "друзья дома",
        None,
        "",
        "1 + 1",
    ]
    docs_df = make_documents_df(spark, [*texts, "これは別の文字で書かれた文章です"])
    rows = collect_sorted_by_id(identify_language(docs_df, model))
    assert [row.lang_pred for row in rows[:6]] == [
        "en",
        "de",
        "ru",
        "und",
        "und",
        "und",
    ]
    assert rows[6].lang_pred in model.languages and all(
        0 <= row.score <= 1 for row in rows
    )
    assert sorted(column(filter_known_languages(docs_df, model), "doc_id")) == [0, 1, 2]


def test_filter_drops_unknown_languages_and_gibberish_but_keeps_short_texts(
    spark, medium_dir
):
    # The sentences and random strings are synthetic test data.
    rng = Random(0)
    noise = [
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9))) for _ in range(2000)
    ]
    unknown_texts = [
        "La casa si trova sulla collina e i bambini giocano con i loro amici nel giardino",
        "Talo on mäellä ja lapset leikkivät ystäviensä kanssa koulun pihalla joka päivä",
        " ".join(noise[:300]),
        " ".join(noise),
    ]
    short_texts = ["And that is the end.", "Der und die.", "The."]
    corpus_df = queries.read_documents(spark, medium_dir)
    model = fit_language_model(corpus_df)
    docs_df = make_documents_df(spark, unknown_texts + short_texts)
    assert min(column(identify_language(docs_df, model), "score")) > model.chance_score
    assert sorted(column(filter_known_languages(docs_df, model), "text")) == short_texts
    assert filter_known_languages(corpus_df, model).count() == corpus_df.count()


def test_language_ties_are_broken_alphabetically(spark):
    docs_df = make_df(
        spark,
        [make_document(1, "same", lang=lang) for lang in ("zz", "aa")],
        DOCUMENTS_SCHEMA,
    )
    assert column(
        identify_language(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == ["aa", "aa"]


def test_model_without_labels_rejects_only_texts_without_letters(spark):
    docs_df = make_documents_df(spark, ["words", "123"]).withColumn("lang", lit(None))
    assert column(
        filter_known_languages(docs_df, fit_language_model(docs_df)), "lang_pred"
    ) == ["und"]


def test_fit_raises_when_max_languages_is_exceeded(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 2)
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(make_df(spark, LABELLED_DOCUMENTS, DOCUMENTS_SCHEMA))


def test_held_out_accuracy_is_high_without_label_leakage(spark, medium_dir, tmp_path):
    docs = read_input_rows(medium_dir)
    rows = collect_sorted_by_id(queries.document_languages(spark, medium_dir))
    is_correct = [
        row.lang_pred == doc["lang"] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert 0.2 < len(is_correct) / len(docs) < 0.3 and np.mean(is_correct) > 0.98

    masked = [
        doc | {"lang": "xx"} if row.held_out else doc for row, doc in zip(rows, docs)
    ]
    assert (
        collect_sorted_by_id(
            queries.document_languages(spark, write_documents(tmp_path, masked[::-1]))
        )
        == rows
    )


def test_prototypes_predictions_and_scores_match_reference(spark, small_dir):
    def cosine_similarity(a: np.ndarray, b: np.ndarray) -> float:
        return a @ b / np.linalg.norm(a) / np.linalg.norm(b)

    vectorizer = TextVectorizer(dimensions=128)
    rows = read_input_rows(small_dir)[:60]
    profiles = [reference_language_profile(vectorizer, row["text"]) for row in rows]
    languages = sorted({row["lang"] for row in rows[:40]} - {None})
    prototypes = [
        sum(p for p, row in zip(profiles, rows[:40]) if row["lang"] == lang)
        for lang in languages
    ]
    model = language.fit_prototypes(
        make_df(spark, rows[:40], DOCUMENTS_SCHEMA).repartition(3), vectorizer
    )
    assert list(model.languages) == languages and np.array_equal(
        model.prototypes, prototypes
    )

    predictions = collect_sorted_by_id(
        identify_language(make_df(spark, rows, DOCUMENTS_SCHEMA), model)
    )
    for row, profile in zip(predictions, profiles, strict=True):
        score, label = max(
            (cosine_similarity(profile, prototype), label)
            for prototype, label in zip(prototypes, languages)
        )
        assert (row.lang_pred, row.score) == (label, pytest.approx(max(score, 0)))
