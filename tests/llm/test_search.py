"""Tests for BM25 search against a brute-force reference. All texts are synthetic."""

from collections import Counter, defaultdict
from math import floor, log
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, explode, lit, when

from stocklens.llm.interval_search import MAX_DOCUMENTS, POSITION_BITS, PostingLists
from stocklens.llm.search import (
    Bm25,
    build_index,
    build_incremental_index,
    remove_from_index,
    search,
)
from tests.helpers import assert_rows_equal, make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    make_document,
    make_documents_df,
    generate_words,
    terms,
)


def reference_bm25_ranking(
    docs: list[tuple], items: list[tuple], k=10, k1=8, b=90
) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(tf: Counter, query_terms: set) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        return sum(
            floor(1000 * log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in query_terms & tf.keys()
        )

    rows = []
    for item_id, query_terms in terms_by_item.items():
        ranked = sorted(
            (-score(tf, query_terms), doc is None, doc or 0, doc)
            for doc, tf in term_freqs
        )
        rows += [
            (item_id, rank, hit[3], -hit[0])
            for rank, hit in enumerate(ranked[:k], 1)
            if hit[0] < 0
        ]
    return rows


def make_posting_lists(impacts: np.ndarray) -> PostingLists:
    term_ids, positions = np.nonzero(impacts)
    return PostingLists(np.bincount(term_ids), positions, impacts[term_ids, positions])


@given(
    st.lists(
        st.lists(st.integers(1, 9), min_size=1, max_size=20), min_size=1, max_size=4
    )
)
def test_sparse_tables_return_maximum_of_every_range(impacts):
    positions = np.concatenate(
        [np.arange(len(term_impacts)) for term_impacts in impacts]
    )
    postings = PostingLists(
        np.array([*map(len, impacts)]), positions, np.concatenate(impacts)
    )
    for start, term_impacts in zip(postings.starts, impacts):
        low, high = np.triu_indices(len(term_impacts) + 1, 1)
        actual = postings.maxima(start + low, start + high) >> POSITION_BITS
        assert actual.tolist() == [max(term_impacts[a:b]) for a, b in zip(low, high)]


@pytest.mark.parametrize(
    ("n_docs", "n_values"), [(1, 5), (40, 1), (5000, 2), (5000, 10**9)]
)
def test_interval_search_returns_top_k_documents(n_docs, n_values):
    rng = np.random.default_rng(n_docs)
    has_term = rng.random((8, n_docs)) < rng.random((8, 1)) ** 2
    has_term[:, 0] = True
    impacts = has_term * rng.integers(1, n_values + 1, has_term.shape)
    tiebreakers = rng.random(n_docs)
    postings = make_posting_lists(impacts)
    for k in (1, 10, 100):
        query_terms = rng.permutation(8)[: rng.integers(1, 9)]
        scores = impacts[query_terms].sum(axis=0)
        expected = [
            pos for pos in np.lexsort((tiebreakers, -scores))[:k] if scores[pos]
        ]
        positions, top_scores = postings.best(query_terms, k, tiebreakers)
        assert (
            positions.tolist() == expected
            and top_scores.tolist() == scores[expected].tolist()
        )


def test_search_prunes_most_documents_and_resolves_ties_in_few_steps(monkeypatch):
    interval_counts = []
    original_split = PostingLists._split

    def spy_split(postings, intervals):
        interval_counts.append(len(intervals.peak))
        return original_split(postings, intervals)

    monkeypatch.setattr(PostingLists, "_split", spy_split)
    impacts = (np.random.default_rng(0).pareto(2, (3, 50_000)) * 1000).astype(np.int64)
    make_posting_lists(impacts).best(np.arange(3), 10, np.arange(50_000))
    assert sum(interval_counts) < 1000
    interval_counts.clear()
    positions, _ = make_posting_lists(np.ones_like(impacts)).best(
        np.arange(3), 10, np.arange(50_000)
    )
    assert positions.tolist() == list(range(10)) and len(interval_counts) < 60


@pytest.mark.parametrize(
    ("segment_bytes", "terms_per_block"), [(1 << 24, 10**6), (2000, 20_000)]
)
def test_edge_case_ranking_is_independent_of_segment_and_block_size(
    spark, segment_bytes, terms_per_block
):
    rng = Random(0)
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 40), 60)) for _ in range(300)
    ]
    long_text = " ".join(generate_words(rng, 160_000, 70_000))
    duplicates = ["Same, text!"] * 25
    docs = [
        *enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                *duplicates,
                f"{long_text} ending",
                "ab" * 50_000,
            ]
        )
    ]
    docs += [
        (None, "same text"),
        (None, None),
        (-1, "twice"),
        (-1, "twice"),
        (None, "twice"),
    ]
    rng.shuffle(docs)
    items = [
        *enumerate(
            [
                *texts[:9],
                *EDGE_CASE_TEXTS,
                "SAME_same",
                "ending",
                "twice",
                "absent",
                long_text,
            ]
        )
    ]
    items += [(0, texts[0]), (1, "x"), (None, "w1 w2"), (None, None)]

    conflicting_cols = dict.fromkeys(
        ["term", "score", "rank", "segment", "block"], lit("mine")
    )
    docs_df = make_df(
        spark, (make_document(*doc) for doc in docs), DOCUMENTS_SCHEMA
    ).withColumns(conflicting_cols)
    index = build_index(docs_df.repartition(3), segment_bytes)
    queries_df = make_benchmark_df(spark, items).withColumns(conflicting_cols)
    assert_rows_equal(
        search(index, queries_df, terms_per_block=terms_per_block),
        reference_bm25_ranking(docs, items),
    )


def test_saved_index_supports_new_queries_and_bm25_parameters(spark, tmp_path):
    docs = [
        ("b", "red fish"),
        ("a", "red fish"),
        ("c", "blue blue fish and more"),
        ("d", "bird"),
    ]
    items = [("q", "blue fish"), ("r", "red")]
    build_index(spark.createDataFrame(docs, ["doc_id", "text"])).write.parquet(
        f"{tmp_path}/index"
    )
    queries_df = spark.createDataFrame(items, ["item_id", "text"])
    result_df = search(
        spark.read.parquet(f"{tmp_path}/index"), queries_df, 2, Bm25(12, 75)
    )
    assert_rows_equal(result_df, reference_bm25_ranking(docs, items, 2, 12, 75))


def test_indexes_partition_exceeding_segment_capacity(spark):
    text = (
        when(col("id") % 30_000 == 7, "rare common").otherwise("common").alias("text")
    )
    docs = spark.range(0, MAX_DOCUMENTS + 30_000, 1, 1).select(
        col("id").alias("doc_id"), text
    )
    result_df = search(
        build_index(docs), make_benchmark_df(spark, [(0, "rare common"), (1, "common")])
    )
    expected = [(0, rank + 1, 7 + 30_000 * rank) for rank in range(4)]
    assert_rows_equal(result_df.drop("score"), expected)


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(0, "a")]), ([None], [(0, "a")]), (["a"], [])]
)
def test_empty_corpus_or_query_set_returns_no_rows(spark, texts, items):
    result_df = search(
        build_index(make_documents_df(spark, texts)), make_benchmark_df(spark, items)
    )
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert collect_tuples(result_df) == []


def test_length_norms_do_not_overflow_on_a_huge_corpus():
    norms = Bm25().length_norms(np.array([10**7]), 10**11, 10**14)
    assert norms.tolist() == [10 + 90 * 10**4]


def test_incremental_index_matches_full_corpus_ranking(spark, tmp_path):
    rng = Random(9)
    index_dir = str(tmp_path / "index")
    texts = [" ".join(generate_words(rng, rng.randrange(30), 25)) for _ in range(90)]
    docs = make_documents_df(spark, texts)
    items = [(1, "w1 w2 w3"), (2, "w4 w20")]
    build_index(docs.limit(0)).write.parquet(index_dir)
    for batch in range(3):
        new_segments = build_incremental_index(
            spark.read.parquet(index_dir), docs.where(col("doc_id") % 3 == batch), 200
        )
        new_segments.write.parquet(index_dir, mode="append")
    result_df = search(spark.read.parquet(index_dir), make_benchmark_df(spark, items))
    assert_rows_equal(result_df, reference_bm25_ranking(list(enumerate(texts)), items))


@pytest.mark.parametrize(
    "removed", [[], [*range(25), 40, 40, 999, None], [*range(70), None]]
)
def test_index_after_deletes_matches_remaining_documents(spark, tmp_path, removed):
    rng = Random(10)
    items = [(1, "w1 w2 w3"), (2, "w4 withdrawn")]
    rows = [
        (i % 70, " ".join(generate_words(rng, rng.randrange(30), 25)))
        for i in range(80)
    ]
    rows += [(40, "withdrawn"), (None, "w1 w1"), (3, None), (60, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    removed_ids = spark.createDataFrame(
        [(i, 0) for i in removed], "doc_id long, segment long"
    )
    remove_from_index(build_index(docs, 300), removed_ids).write.parquet(
        str(tmp_path / "index")
    )
    index = spark.read.parquet(str(tmp_path / "index"))

    remaining = [row for row in rows if row[0] not in removed]
    assert_rows_equal(
        search(index, make_benchmark_df(spark, items)),
        reference_bm25_ranking(remaining, items),
    )
    assert_rows_equal(index.select(explode("doc_ids")), [row[:1] for row in remaining])
    expected_terms = {(term,) for _, text in remaining for term in terms(text)}
    assert_rows_equal(index.select("term").dropna().distinct(), expected_terms)
