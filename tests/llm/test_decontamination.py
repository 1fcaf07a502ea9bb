"""Tests for benchmark decontamination, checked against brute-force n-gram matching on synthetic data."""

import re
from collections import defaultdict
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from stocklens.llm import words
from stocklens.llm.decontamination import (
    SPAN_TYPE,
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    count_leaks_per_item,
    remove_spans,
)
from stocklens.llm.terms import TERM_PATTERN, TermBatch, extract_terms
from tests.helpers import assert_rows_equal, column, get_executed_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    collect_sorted_by_id,
    make_documents_df,
    generate_words,
    terms,
)

QUESTION = "Which of these rivers flows through the old town of Évry in spring?"


def reference_ngram_overlap(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    item_ids_by_ngram = defaultdict(set)
    for item_id, tokens in (
        (item_id, terms(item)) for item_id, item in items if terms(item)
    ):
        for start in range(max(len(tokens) - ngram_size + 1, 1)):
            item_ids_by_ngram[tuple(tokens[start : start + ngram_size])].add(item_id)
    tokens, hit_positions, matched_ids = terms(text), set(), set()
    for width in {len(ngram) for ngram in item_ids_by_ngram}:
        for start in range(len(tokens) - width + 1):
            if ids := item_ids_by_ngram.get(tuple(tokens[start : start + width])):
                hit_positions.update(range(start, start + width))
                matched_ids |= ids
    offsets = [match.span() for match in re.finditer(TERM_PATTERN, text or "")]
    runs = [
        [*run]
        for is_hit, run in groupby(range(len(tokens)), hit_positions.__contains__)
        if is_hit
    ]
    spans = [
        (offsets[run[0]][0], offsets[run[-1]][1], run[0], len(run)) for run in runs
    ]
    return (
        len(tokens),
        len(hit_positions),
        sorted(matched_ids, key=lambda i: -1 if i is None else i),
        spans,
    )


def generate_texts(
    rng: Random, n_texts: int, min_words: int, max_words: int
) -> list[str]:
    vocabulary = ["a", "A", "b", "é", "É", "7", "😀x"]
    separators = [" ", ", ", "_", "\n-"]
    sizes = (rng.randint(min_words, max_words) for _ in range(n_texts))
    fragments = [word + separator for word in vocabulary for separator in separators]
    return ["".join(rng.choices(fragments, k=size)) for size in sizes]


def test_spark_and_numpy_tokenization_match(spark):
    texts = [*EDGE_CASE_TEXTS[1:], "".join(map(chr, range(300))), "don't_stop 3.14"]
    assert column(make_documents_df(spark, texts).select(extract_terms("text")), 0) == [
        *map(terms, texts)
    ]
    assert TermBatch(pa.array(["skipped", *texts])[1:]).strings.to_pylist() == terms(
        " ".join(texts)
    )


@pytest.mark.parametrize("max_bytes", [1 << 20, 700])
def test_contamination_matches_reference_with_single_or_sharded_index(spark, max_bytes):
    rng = Random(0)
    items = [*enumerate([*generate_texts(rng, 20, 3, 12), *EDGE_CASE_TEXTS])]
    items += [items[0], (1, "7 7 7"), (None, "b b b"), (99, items[2][1])]
    long_text = " ".join([*generate_words(rng, 160_000), items[3][1]])
    texts = [*generate_texts(rng, 300, 0, 60), *EDGE_CASE_TEXTS, long_text, "7", "7 7"]
    contamination_df = find_contamination(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), 4, max_bytes
    )
    rows = collect_sorted_by_id(contamination_df)
    for row, text in zip(rows, texts, strict=True):
        actual = (
            row.n_words,
            row.n_hit,
            row["items"],
            [tuple(span) for span in row.spans],
        )
        assert actual == reference_ngram_overlap(
            text, items, 4
        ) and row.contaminated == bool(row.spans)
    assert 50 < sum(row.contaminated for row in rows) < len(rows) - 20


def test_hash_collisions_cause_no_false_positives_or_negatives(monkeypatch):
    monkeypatch.setattr(
        words, "roll", lambda hashes, next_hashes: (hashes + next_hashes) % 3
    )
    rng = Random(1)
    items = generate_texts(rng, 10, 2, 8)
    texts = generate_texts(rng, 100, 0, 20)
    index = BenchmarkIndex(pa.array(range(len(items))), pa.array(items), 3)
    result = index.scan(
        pa.array(texts), pa.array([[]] * len(texts), pa.list_(SPAN_TYPE))
    )
    expected = [
        reference_ngram_overlap(text, [*enumerate(items)], 3)[1:3] for text in texts
    ]
    assert [(row["n_hit"], row["items"]) for row in result.to_pylist()] == expected


def test_removes_contaminated_spans_or_documents_and_keeps_clean_documents(spark):
    nine_words = " ".join(QUESTION.split()[:9])
    filler = " ".join(generate_words(Random(2), 300))
    texts = [
        f"Quiz 😀: {QUESTION.title()} Guess.",
        f"{filler} {QUESTION}",
        nine_words,
        "",
        None,
    ]
    benchmark_df = make_benchmark_df(spark, [(1, QUESTION)])
    contamination_df = find_contamination(make_documents_df(spark, texts), benchmark_df)
    cleaned_df = remove_spans(contamination_df)
    expected = ["Quiz 😀: [removed]? Guess.", f"{filler} [removed]?", *texts[2:]]
    assert [row.text for row in collect_sorted_by_id(cleaned_df)] == expected
    assert not any(column(find_contamination(cleaned_df, benchmark_df), "contaminated"))
    assert [
        row.doc_id for row in collect_sorted_by_id(drop_contaminated(contamination_df))
    ] == [2, 3, 4]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(drop_contaminated(contamination_df, 0.1))
    ] == [1, 2, 3, 4]


def test_empty_benchmark_flags_no_documents(spark):
    contamination_df = find_contamination(
        make_documents_df(spark, [QUESTION, None]), make_benchmark_df(spark, [])
    )
    assert [
        (row.n_words, row.contaminated, row["items"])
        for row in collect_sorted_by_id(contamination_df)
    ] == [
        (13, False, []),
        (0, False, []),
    ]


def test_documents_are_scanned_once_and_not_shuffled(spark):
    contamination_df = find_contamination(
        make_documents_df(spark, [QUESTION]), make_benchmark_df(spark, [(1, QUESTION)])
    )
    plan = get_executed_plan(contamination_df.where(col("contaminated")))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_counts_matching_documents_per_distinct_benchmark_item(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, "red fox"),
        (2, "blue owl"),
        (3, None),
    ]
    docs_df = make_documents_df(
        spark, ["nothing", f"{QUESTION} {QUESTION}", None, f"A red fox. {QUESTION}"]
    )
    contamination_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert_rows_equal(
        count_leaks_per_item(contamination_df, make_benchmark_df(spark, items)),
        [(1, 2, 1), (None, 1, 3), (2, 0, None), (3, 0, None)],
    )
