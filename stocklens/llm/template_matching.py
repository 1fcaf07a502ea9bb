"""Match passages to templates by cosine similarity of sparse unigram and bigram TF-IDF vectors.

Everything runs as DataFrame operations. Before passages are exploded into terms, bounds derived
from the templates prune those that cannot reach the similarity threshold, with no false negatives.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    lit,
    log,
    lower,
    map_from_arrays,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from stocklens.llm.steps import as_table
from stocklens.operators.joins import broadcast_if_small, lookup

# Similarities are rounded, so upper-bound checks allow this tolerance.
ROUNDING_TOLERANCE = 1e-6
SAMPLED_SHARE = 0.005
LICENSE_KEYWORD_STEM = "licen"


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often it is referenced."""
    return transform(array(value), func)[0]


def _normalise_text(text: Column) -> Column:
    """Lowercase the text and normalise versions: "v3", "version 3" and "3.0" all become "3"."""
    text = replace(lower(text), lit("licence"), lit("license"))
    return regexp_replace(text, r"v(?:ersion |\.? ?)(?=[0-9])|\.(?<=[0-9]\.)0\b", " ")


def _unigrams_and_bigrams(text: Column) -> Column:
    """Tokenise the text into an array of word unigrams and bigrams."""

    def append_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        bigrams = zip_with(words, next_words, lambda a, b: concat(a, lit(" "), b))
        return concat(words, F.filter(bigrams, lambda bigram: bigram.isNotNull()))

    words = regexp_extract_all(
        _normalise_text(text), lit(r"\p{L}+|[0-9]+(?:\.[0-9]+)?"), 0
    )
    return _evaluate_once(words, append_bigrams)


def _any_term_pattern(terms: set[str]) -> str:
    """Build a regex to detect any of ``terms`` in normalised text; cheaper than tokenising."""

    def suffix_regex(term: str) -> str:
        pattern = r"[^\p{L}0-9]*+".join(map(re.escape, term[1:].split(" ")))
        return pattern + ("(?![a-z])" if term[-1].isalpha() else "")

    by_initial = groupby(sorted(terms), lambda term: term[0])
    branches = [
        f"{char}(?:{'|'.join(map(suffix_regex, group))})" for char, group in by_initial
    ]
    return f"(?<![a-z](?![0-9]))(?:{'|'.join(branches)})"


def _term_frequencies(texts: DataFrame, *keys: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` of each unigram and bigram in each ``text``."""
    return (
        texts.select(*keys, explode(_unigrams_and_bigrams(col("text"))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(count("*"))).alias("tf"))
    )


def _l2_norm(partition_col: str) -> Column:
    return sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy(partition_col)))


def _with_template_id(templates: DataFrame) -> DataFrame:
    return templates.distinct().withColumn("template", xxhash64("license", "text"))


def build_template_index(templates: DataFrame) -> DataFrame:
    """Build an inverted index of each term's ``idf`` across licences and per-template weights."""
    n_licenses = templates.select("license").distinct().count()
    doc_frequency = size(collect_set("license").over(Window.partitionBy("term")))
    return as_table(
        _term_frequencies(_with_template_id(templates), "license", "template")
        .withColumn("idf", 1 + log(n_licenses / doc_frequency))
        .withColumn("weight", col("tf") * col("idf"))
        .withColumn("length", _l2_norm("template"))
        .groupBy("term", "idf")
        .agg(
            collect_list(struct("license", "template", "length", "weight")).alias(
                "entries"
            )
        )
    )


def _required_terms(index: list[Row], min_similarity: float) -> set[str]:
    """Select terms such that any matching passage without a licence keyword has at least one.

    This is prefix filtering. Cosine similarity is bounded by the norm of the template's unit vector
    over the shared terms, so terms can be skipped, in ``index`` order, while their combined norm
    stays below the threshold. The first term of a multi-term template can always be skipped, since
    a single shared word is not enough for such a passage to match.
    """
    skipped_squared_norms = defaultdict(float)
    required = set()
    for row in index:
        for entry in row.entries:
            sum_squares = (
                skipped_squared_norms[entry.template]
                + (entry.weight / entry.length) ** 2
            )
            is_first = (
                not skipped_squared_norms[entry.template]
                and entry.weight < entry.length
            )
            if is_first or sum_squares**0.5 < min_similarity - ROUNDING_TOLERANCE:
                skipped_squared_norms[entry.template] = sum_squares
            else:
                required.add(row.term)
    return {
        term
        for term in required
        if " " not in term or required.isdisjoint(term.split())
    }


def _prefilter_patterns(
    files: DataFrame, index: list[Row], min_similarity: float
) -> list[str]:
    """Build two regexes that a normalised passage must both satisfy to match a template.

    The first skips the most frequent terms in a sample of the files. The second skips those that
    the first had to keep. The sample affects the filter's selectivity but never the results.
    """
    sampled_terms = files.sample(SAMPLED_SHARE, 0).select(
        explode(_unigrams_and_bigrams(col("text"))).alias("term")
    )
    indexed_terms = sampled_terms.where(col("term").isin([row.term for row in index]))
    counts = Counter(dict(indexed_terms.groupBy("term").count().collect()))
    by_frequency = sorted(
        index, key=lambda r: (-counts[r.term], len(r.term) * r.idf, r.term)
    )
    first_terms = _required_terms(by_frequency, min_similarity)
    reordered = sorted(
        by_frequency, key=lambda r: not (counts[r.term] and r.term in first_terms)
    )
    second_terms = _required_terms(reordered, min_similarity)
    return [_any_term_pattern(terms) for terms in (first_terms, second_terms)]


def _similarity_upper_bound(terms: Column, index: list[Row]) -> Column:
    """Return an upper bound on the similarity between ``terms`` and any template.

    Each term uses its maximum normalised weight across templates. Out-of-vocabulary terms count
    once each, which can only underestimate the norm of the passage's vector.
    """
    vocabulary = [row.term for row in index]
    max_weights = [
        max(entry.weight / entry.length for entry in row.entries) for row in index
    ]
    map_keys = lit(vocabulary).cast("array<string>")
    idf, max_weight = (
        map_from_arrays(map_keys, lit(values).cast("array<double>"))
        for values in ([row.idf for row in index], max_weights)
    )

    def compute_bound(known: Column) -> Column:
        def tf_idf(term: Column) -> Column:
            return (1 + log(size(known) - size(array_remove(known, term)))) * idf[term]

        def sum_by(func: Callable[[Column], Column]) -> Column:
            return aggregate(
                array_distinct(known), lit(0.0), lambda acc, t: acc + func(t)
            )

        sum_squares = size(array_except(terms, known)) + sum_by(
            lambda t: tf_idf(t) ** 2
        )
        return try_divide(
            sum_by(lambda t: tf_idf(t) * max_weight[t]), sqrt(sum_squares)
        )

    return _evaluate_once(
        F.filter(terms, lambda term: term.isin(vocabulary)), compute_bound
    )


class PassagePrefilter:
    """Cheap necessary conditions for a passage to match a template in ``index``."""

    def __init__(self, files: DataFrame, index: DataFrame, min_similarity: float):
        self.entries = index.collect()
        self.min_similarity = min_similarity
        self.first, self.second = _prefilter_patterns(
            files, self.entries, min_similarity
        )

    def may_hold_match(self, text: Column) -> Column:
        """Return a predicate that is false only if no part of the text can match."""

        def passes_filters(text: Column) -> Column:
            return text.contains(LICENSE_KEYWORD_STEM) | (
                text.rlike(self.first) & text.rlike(self.second)
            )

        return _evaluate_once(_normalise_text(text), passes_filters)

    def may_match(self, text: Column) -> Column:
        """Return a predicate that is false only if the text as a whole cannot match."""
        upper_bound = _evaluate_once(
            _unigrams_and_bigrams(text),
            lambda terms: _similarity_upper_bound(terms, self.entries),
        )
        return upper_bound >= self.min_similarity - ROUNDING_TOLERANCE


def match_passages(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """Find the most similar template for each ``(passage, text)``, subject to ``min_similarity``.

    Returns ``passage``, ``license``, ``similarity`` and ``evidence``, which is the similarity times
    the norm of the template's vector. An out-of-vocabulary term gets the same IDF as a term found
    in every template, so an author's name in a notice barely lowers the similarity.
    """
    index = build_template_index(templates)
    return nearest(passages, index, min_similarity, lit(True)).drop("template")


def nearest(
    passages: DataFrame,
    index: DataFrame,
    min_similarity: Column | float,
    allow_single_term: Column,
) -> DataFrame:
    """Match like :func:`match_passages` using a prebuilt index, and also return ``template``.

    ``index`` comes from :func:`build_template_index`. Unless ``allow_single_term`` is true, a match
    must contain at least two of the template's terms, or its only term. ``min_similarity`` may
    reference ``length``, the norm of the template's vector.
    """
    index = broadcast_if_small(index)
    has_enough_terms = (count("*") > 1) | bool_or(
        col("entry.weight") >= col("entry.length")
    )
    product = (
        col("weight") / col("own_length") * col("entry.weight") / col("entry.length")
    )
    evidence = F.round(col("similarity") * col("length"), 6).alias("evidence")
    vectors = (
        lookup(_term_frequencies(passages, "passage"), index.drop("entries"), "term")
        .withColumn("weight", col("tf") * coalesce("idf", lit(1.0)))
        .withColumn("own_length", _l2_norm("passage"))
    )
    return (
        lookup(vectors, index.drop("idf"), "term", "inner")
        .withColumn("entry", explode("entries"))
        .groupBy("passage", "entry.template", "entry.license", "entry.length")
        .agg(
            F.round(F.sum(product), 9).alias("similarity"),
            has_enough_terms.alias("is_wording"),
        )
        .where(
            (col("similarity") >= min_similarity)
            & (col("is_wording") | allow_single_term)
        )
        .groupBy("passage")
        .agg(
            min_struct_by(
                -col("similarity"), "license", "similarity", evidence, "template"
            )
        )
        .select(
            "passage",
            "first.license",
            "first.similarity",
            "first.evidence",
            "first.template",
        )
    )


def with_shared_terms(
    matches: DataFrame, passages: DataFrame, templates: DataFrame
) -> DataFrame:
    """Add the ``terms`` shared by passage and template to the output of :func:`nearest`."""
    template_terms = _with_template_id(templates).select(
        "template", _unigrams_and_bigrams(col("text")).alias("wording")
    )
    shared_terms = sort_array(
        array_intersect("wording", _unigrams_and_bigrams(col("text")))
    ).alias("terms")
    joined = lookup(matches.join(passages, "passage"), template_terms, "template")
    return joined.select(*matches.columns, shared_terms)


def min_struct_by(*sort_cols: Column | str) -> Column:
    """Aggregate to the lexicographically smallest struct of ``sort_cols``, aliased as ``first``."""
    return F.min(struct(*sort_cols)).alias("first")
