"""Tests for the Jaccard similarity join, checked against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from stocklens.llm import jaccard, ngram_counts, queries
from stocklens.llm.shingles import SimilarityConfig
from stocklens.operators.components import contract_to_stars
from tests.helpers import assert_rows_equal, column, make_df, collect_tuples
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    make_documents_df,
    tokenize_lowercase,
    generate_words,
    read_input_rows,
)


def shingles(text: str | None, n: int) -> set:
    tokens = tokenize_lowercase(text)
    return {tuple(tokens[i : i + n]) for i in range(max(len(tokens) - n + 1, 1))} - {()}


def brute_force_similar_pairs(texts: list, config: SimilarityConfig) -> list[tuple]:
    shingle_sets = enumerate(shingles(text, config.words) for text in texts)
    overlapping = (
        (i, j, a, b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
        if not a.isdisjoint(b)
    )
    scored_pairs = (
        (i, j, Fraction(len(a & b), len(a | b))) for i, j, a, b in overlapping
    )
    return [
        (i, j, float(score)) for i, j, score in scored_pairs if score >= config.ratio
    ]


def brute_force_clusters(
    texts: list, config: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    labels = np.arange(len(texts))
    for i, j, _ in brute_force_similar_pairs(texts, config):
        labels[labels == labels[[i, j]].max()] = labels[[i, j]].min()
    return [
        (i, len(shingles(t, config.words)), int(labels[i])) for i, t in enumerate(texts)
    ]


def generate_near_duplicates(seed: int) -> list[str | None]:
    """Generate texts near the similarity threshold through repeated small edits.

    Some texts start with a shared boilerplate prefix.
    """
    rng, texts = Random(seed), list(EDGE_CASE_TEXTS)
    boilerplate = generate_words(rng, 40)
    for _ in range(14):
        body = generate_words(rng, rng.choice([3, 12, 50, 120]), rng.choice([4, 10**6]))
        versions = [rng.choice([[], boilerplate]) + body]
        for _ in range(rng.choice([1, 5, 40])):
            edited = list(rng.choice(versions))
            pos = rng.randrange(len(edited) + 1)
            edited[pos : pos + rng.randrange(3)] = generate_words(
                rng, rng.randrange(3), 5
            )
            versions.append(edited)
        texts += [" ".join(version) for version in versions]
    texts += ["A  b\nC", "a b c", "a b", "É", "é", None, ""]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("seed", "similarity"),
    [
        (1, SimilarityConfig()),
        (2, SimilarityConfig(2, 0.55, verify_cost=9.0)),
        (3, SimilarityConfig(max_matches=1)),
    ],
)
def test_pairs_and_groups_match_brute_force(spark, monkeypatch, seed, similarity):
    monkeypatch.setattr(ngram_counts, "BLOCK_BYTES", 5000)
    monkeypatch.setattr(jaccard, "ENTRIES_PER_SALT", 4)
    texts = generate_near_duplicates(seed)
    docs_df = make_documents_df(spark, texts)
    expected_groups = brute_force_clusters(texts, similarity)
    groups_df = jaccard.near_duplicate_groups(docs_df, similarity)
    assert_rows_equal(
        groups_df.select("doc_id", "n_shingles", "component_id"), expected_groups
    )

    pairs_df, members_df = jaccard.similarity_join(docs_df, similarity)
    representatives = [
        texts.index(text) if size else i
        for text, (i, size, _) in zip(texts, expected_groups)
    ]
    assert_rows_equal(
        members_df.select("doc_id", "representative_id"), enumerate(representatives)
    )
    similar_pairs = brute_force_similar_pairs(texts, similarity)
    assert_rows_equal(
        pairs_df,
        [
            (i, j, score)
            for i, j, score in similar_pairs
            if (i, j) == (representatives[i], representatives[j])
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = generate_words(Random(5), 104)
    docs_df = make_documents_df(
        spark, (" ".join(part) for part in (tokens, tokens[:84], tokens[21:]))
    )
    assert collect_tuples(jaccard.similarity_join(docs_df)[0]) == [(0, 1, 0.8)]


def test_near_duplicates_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_clusters(
        [doc["text"] for doc in read_input_rows(medium_dir)]
    )
    assert_rows_equal(queries.near_duplicates(spark, medium_dir), expected)


def test_candidate_count_is_linear_for_large_near_duplicate_group(spark, monkeypatch):
    rng = Random(6)
    candidate_counts = []
    generate_candidates = jaccard._candidates

    def spy_on_candidates(*args):
        candidate_counts.append(generate_candidates(*args).count())
        return generate_candidates(*args)

    monkeypatch.setattr(jaccard, "_candidates", spy_on_candidates)
    original = generate_words(rng, 200)
    edit_positions = enumerate(rng.randrange(200) for _ in range(1500))
    texts = [
        " ".join([*original[:pos], f"new{i}", *original[pos + 1 :]])
        for i, pos in edit_positions
    ]
    assert column(
        jaccard.drop_near_duplicates(make_documents_df(spark, texts)), "doc_id"
    ) == [0]
    assert sum(candidate_counts) < 5 * len(texts)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [
        (7, "a b"),
        (7, "a b"),
        (7, "A b"),
        (None, "a b"),
        (9, "a b"),
        (7, "c"),
        (None, "d"),
    ]
    docs_df = make_df(
        spark,
        (make_document(*row) for row in [*rows, (1, ""), (2, ""), (2, "")]),
        DOCUMENTS_SCHEMA,
    )
    deduplicated = [
        (row.doc_id, row.text.lower())
        for row in jaccard.drop_near_duplicates(docs_df).collect()
    ]
    assert_rows_equal(
        deduplicated, [(7, "a b"), (7, "c"), (None, "d"), (1, ""), (2, "")]
    )


def test_prefix_is_extended_while_cost_decreases():
    config = SimilarityConfig()
    assert config.cheapest_matches(np.array([2] * 12 + [10**6] * 88), 100) == 1
    assert config.cheapest_matches(np.array([2] * 15 + [10**6] * 85), 100) == 4
    assert config.cheapest_matches(np.array([10**6] * 85), 100) == 1
    assert config.cheapest_matches(np.array([50] * 1000), 1000) == config.max_matches
    assert config.cheapest_matches(np.array([50]), 1) == 1


def test_contracts_long_chains_to_star_graphs(spark):
    nodes = Random(7).sample(range(300), 300)
    chains = nodes[:200], nodes[200:]
    edges = [(max(pair), min(pair)) for chain in chains for pair in pairwise(chain)]
    star_edges_df = contract_to_stars(
        spark.createDataFrame(edges * 2, "high long, low long")
    )
    assert_rows_equal(
        star_edges_df, [(node, min(c)) for c in chains for node in c if node != min(c)]
    )
