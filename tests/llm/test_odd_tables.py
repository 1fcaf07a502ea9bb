"""Operator and stage edge cases: nulls, empty or long texts, duplicates, no rows, name collisions."""

from collections import Counter
from functools import cache
from random import Random

import pytest
from pyspark.sql.functions import col, concat, lit, unhex

import corpus_pipeline
from stocklens.llm import (
    backoff,
    bpe,
    jaccard,
    language,
    licenses,
    merkle,
    mixing,
    pii,
    urls,
)
from stocklens.llm.decontamination import find_contamination
from stocklens.llm.queries import URL_RULES, default_tokenizer
from stocklens.llm.repetition import judge_quality
from tests.helpers import make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_document,
    generate_words,
)

SENTENCE = "the quick brown fox jumps over the lazy dog and then it sleeps"
EDGE_CASE_DOCUMENTS = [
    *(make_document(i, text) for i, text in enumerate(EDGE_CASE_TEXTS)),
    make_document(20, " ".join(generate_words(Random(0), 160_000))),
    make_document(21, "ab" * 50_000),
    *[make_document(22, SENTENCE)] * 3,
    make_document(22, "another text under the same id"),
    make_document(None, SENTENCE),
    make_document(23, SENTENCE, lang=None, source=None, n_chars=None),
    *[dict.fromkeys(DOCUMENTS_SCHEMA.names)] * 2,
]
INTERNAL_COLUMN_NAMES = [
    "row",
    "key",
    "band",
    "digest",
    "node",
    "file",
    "address",
    "count",
    "a.b c",
]


@cache
def encoder() -> bpe.Encoder:
    return bpe.load_tokenizer(default_tokenizer())[0]


def judge_urls(docs):
    pages = docs.withColumns(
        {"url": concat(lit("http://"), "text"), "html": col("text")}
    )
    rules = urls.build_rule_table(docs.sparkSession, URL_RULES)
    return urls.filter_urls(pages, rules, urls.build_page_vocabulary(pages)).drop(
        "url", "html"
    )


def scan_files(docs):
    files = docs.withColumn("path", concat("source", lit("/LICENSE")))
    return licenses.scan_licenses(files).drop("path")


def find_sentence(docs):
    return find_contamination(
        docs, make_benchmark_df(docs.sparkSession, [(1, SENTENCE)])
    )


# Name -> (operator, an output column, expected value of that column for an all-null row).
OPERATORS = {
    "language": (
        lambda df: language.identify_language(df, language.fit_language_model(df)),
        "score",
        0,
    ),
    "quality": (judge_quality, "kept", False),
    "urls": (judge_urls, "verdict", "allow"),
    "tokens": (lambda df: bpe.encode_documents(df, encoder()), "token_ids", []),
    "personal": (
        lambda df: pii.detect_pii(df, pii.fit_on_synthetic_examples(df, 400)),
        "spans",
        [],
    ),
    "mix": (lambda df: mixing.plan_mix(df, [3, 1]), "taken", 0),
    "fingerprints": (merkle.fingerprint_documents, "sections", []),
    "groups": (jaccard.near_duplicate_groups, "n_shingles", 0),
    "members": (lambda df: jaccard.similarity_join(df)[1], "n_shingles", 0),
    "licences": (scan_files, "license", None),
    "contamination": (find_sentence, "contaminated", False),
}


@pytest.fixture(scope="module")
def odd(spark):
    return make_df(spark, EDGE_CASE_DOCUMENTS, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(INTERNAL_COLUMN_NAMES, lit("mine"))
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_input_rows_and_columns(spark, odd, name):
    operator, output_col, expected_for_nulls = OPERATORS[name]
    result_df = operator(odd.withColumn(output_col.upper(), lit("stale")))
    table = result_df.toArrow()
    assert Counter(collect_tuples(table.select(odd.columns))) == Counter(
        collect_tuples(odd)
    )
    assert [c for c in table.column_names if c.lower() == output_col] == [output_col]
    null_row_values = [
        row[output_col]
        for row in table.to_pylist()
        if row["text"] is row["source"] is None
    ]
    assert null_row_values == [expected_for_nulls] * 2

    empty_df = operator(odd.where(col("doc_id") < 0))
    assert empty_df.dtypes == result_df.dtypes and empty_df.collect() == []


def test_backoff_scores_every_row(spark, odd):
    scores = backoff.backoff_scores(
        odd.withColumns({"n_words": lit(-1), "block": lit(-1)})
    )
    counts = Counter(collect_tuples(scores.select("doc_id", "n_words")))
    assert counts.total() == len(EDGE_CASE_DOCUMENTS)
    assert (counts[20, 160_000], counts[22, 13], counts[None, 13], counts[None, 0]) == (
        1,
        3,
        1,
        2,
    )
    empty_df = backoff.backoff_scores(odd.limit(0))
    assert empty_df.dtypes == scores.dtypes and empty_df.collect() == []


def test_similarity_join_pairs_only_distinct_nonblank_texts(spark, odd):
    near_duplicate_df = make_df(
        spark, [make_document(30, f"{SENTENCE} well")], DOCUMENTS_SCHEMA
    )
    pairs, _ = jaccard.similarity_join(
        odd.unionByName(near_duplicate_df, allowMissingColumns=True)
    )
    assert collect_tuples(pairs) == [(22, 30, 0.9)]
    assert jaccard.similarity_join(odd.limit(0))[0].collect() == []


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The invalid byte sequence is synthetic.
    docs = spark.range(1).select(unhex(lit("61FF2062")).cast("string").alias("text"))
    assert collect_tuples(judge_quality(docs).select("n_words", "word_chars")) == [
        (2, 3)
    ]


@pytest.mark.parametrize(
    ("stage", "null_texts", "copies_of_the_sentence"),
    [
        (corpus_pipeline.keep_known_languages, 0, {5}),
        (corpus_pipeline.drop_near_duplicates, 2, {1}),
        (corpus_pipeline.redact_personal_data, 3, {5}),
        (corpus_pipeline.mix_sources, 0, set(range(6, 11))),
    ],
)
def test_stages_return_documents(spark, odd, stage, null_texts, copies_of_the_sentence):
    conflicting_cols = dict.fromkeys(
        ["score", "spans", "redacted", "copies", "epoch"], lit("stale")
    )
    result_df = stage(spark, odd.withColumns(conflicting_cols), "")
    assert result_df.dtypes == make_df(spark, [], DOCUMENTS_SCHEMA).dtypes
    text_counts = Counter(row.text for row in result_df.collect())
    assert (
        text_counts[None] == null_texts
        and text_counts[SENTENCE] in copies_of_the_sentence
    )
    assert text_counts[EDGE_CASE_DOCUMENTS[len(EDGE_CASE_TEXTS)]["text"]] > 0


def test_tokenization_stage_encodes_every_row(spark, odd):
    encoded_df = corpus_pipeline.encode_tokens(
        spark, odd.withColumn("token_ids", lit(0)), ""
    )
    rows = encoded_df.collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        row.n_tokens == len(row.token_ids) for row in rows
    )
