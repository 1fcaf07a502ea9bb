"""Stupid backoff using DataFrame joins: one row per n-gram, one join per order, a sum per document.

Backoff is usually defined recursively for each word, but in log space it reduces to a sum. Every
word starts with the out-of-vocabulary score. Each n-gram found in the corpus then adds its *gain*:
its own score minus the score of backing off to its suffix. Each order can therefore be joined
independently, and a document's word order never has to be reconstructed.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from math import log10

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    try_divide,
    xxhash64,
    zeroifnull,
)

from stocklens.llm.columns import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    sanitize_text,
    iter_slices,
)
from stocklens.llm.steps import as_table
from stocklens.llm.words import WordBatch, roll
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Row limits for broadcasting a count table and for each task's hash table in a shuffle hash join.
MAX_BROADCAST_ROWS = 500_000
MAX_HASH_JOIN_ROWS = 1_000_000

# Counts used to compute a gain, mapped to how many words each trims from the n-gram's (start, end).
COUNT_FIELDS = {
    "count": (0, 0),
    "context": (0, 1),
    "suffix_count": (1, 0),
    "suffix_context": (1, 1),
}


def _distinct_ngrams(row_ids: np.ndarray, words: WordBatch, n: int) -> list[np.ndarray]:
    """Compute the output columns of :func:`explode_ngrams` for one slice of texts."""
    doc_counts = {0: words.counts[words.owner]}
    for length in range(max(n - 2, 1), n + 1):
        starts, ngrams = words.ngrams(length)
        codes, _ = pd.factorize(roll(ngrams, words.owner[starts]))
        doc_counts[length] = np.zeros(len(words.owner), np.int64)
        doc_counts[length][starts] = np.bincount(codes)[codes]
    first_starts = starts[np.diff(np.maximum.accumulate(codes), prepend=-1) > 0]
    hashes = [words.hashes[first_starts + offset] for offset in range(n)]
    counts = [
        doc_counts[n - head - tail][first_starts + head]
        for head, tail in _count_fields_for_order(n).values()
    ]
    return [row_ids[words.owner[first_starts]], *hashes, *counts]


def _count_fields_for_order(n: int) -> dict[str, tuple[int, int]]:
    return COUNT_FIELDS if n > 1 else {"count": COUNT_FIELDS["count"]}


def _word_columns(n: int) -> list[str]:
    return [f"word_{offset}" for offset in range(n)]


def _ngram_hash(word_cols: list[str]) -> Column:
    """Compute an n-gram's hash recursively from the hashes of its prefix and suffix."""
    return (
        xxhash64(_ngram_hash(word_cols[:-1]), _ngram_hash(word_cols[1:]))
        if word_cols[1:]
        else col(word_cols[0])
    )


def explode_ngrams(texts_df: DataFrame, n: int) -> DataFrame:
    """Return one row per distinct n-gram in each text.

    Each row holds the text's row ID (``number``), the word hashes, and the text's own contribution
    to each count.
    """
    col_names = [
        "number",
        *_word_columns(n),
        *(f"own_{field}" for field in _count_fields_for_order(n)),
    ]

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(
                batch["text"], MAX_SLICE_BYTES, MAX_SLICE_ROWS
            ):
                words = WordBatch(pc.ascii_lower(batch["text"][row_slice]))
                columns = _distinct_ngrams(
                    batch["number"][row_slice].to_numpy(), words, n
                )
                yield pa.record_batch(columns, col_names)

    schema = ", ".join(f"{name} long" for name in col_names)
    return texts_df.select("number", "text").mapInArrow(explode_batches, schema)


def _with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a broadcast, shuffle hash or sort-merge join based on a materialized table's size."""
    n_rows = df.count()
    if n_rows <= MAX_BROADCAST_ROWS:
        return broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash" if n_rows <= MAX_HASH_JOIN_ROWS * n_partitions else "merge"
    )


def build_count_tables(
    texts_df: DataFrame, order: int, min_count: int = 1
) -> list[DataFrame]:
    """Materialize one count table per order, with the ``COUNT_FIELDS`` of every ``ngram``.

    All unigrams are kept; longer n-grams must occur at least ``min_count`` times.
    """
    total_count = F.sum("own_count").alias("count")
    unigrams_df = as_table(
        explode_ngrams(texts_df, 1)
        .groupBy(col("word_0").alias("ngram"))
        .agg(total_count)
    )
    n_words = unigrams_df.agg(F.sum("count")).first()[0]
    count_tables = [unigrams_df.withColumn("context", lit(n_words).cast("long"))]
    for n in range(2, order + 1):
        word_cols = _word_columns(n)
        lower_order_df = _with_join_hint(count_tables[-1])
        group_keys = [
            _ngram_hash(word_cols[:-1]).alias("prefix"),
            _ngram_hash(word_cols[1:]).alias("suffix"),
        ]
        counts_df = explode_ngrams(texts_df, n).groupBy(group_keys).agg(total_count)
        prefixes_df = lower_order_df.select("ngram", "count").toDF("prefix", "context")
        suffixes_df = lower_order_df.select("ngram", "count", "context")
        joined_df = (
            as_table(counts_df.where(col("count") >= min_count))
            .join(prefixes_df, "prefix")
            .join(
                suffixes_df.toDF("suffix", "suffix_count", "suffix_context"), "suffix"
            )
            .select(xxhash64("prefix", "suffix").alias("ngram"), *COUNT_FIELDS)
        )
        count_tables.append(as_table(joined_df))
    return count_tables


def sum_ngram_gains(
    texts_df: DataFrame, counts_df: DataFrame, n: int, own_corpus: bool
) -> DataFrame:
    """Return each text's number of n-gram matches (``seen_<n>``) and their total ``gain``.

    The gain excludes backoff penalties, which are derived from the match counts. N-grams are
    deduplicated per text before the join, and adaptive query execution splits partitions skewed by
    very frequent n-grams.
    """
    net_counts = {
        field: col(field) - col(f"own_{field}") * int(own_corpus)
        for field in _count_fields_for_order(n)
    }
    ratio = net_counts["count"]
    if n > 1:
        ratio = (
            ratio
            / net_counts["context"]
            * net_counts["suffix_context"]
            / net_counts["suffix_count"]
        )
    n_occurrences = col("own_count")
    return (
        explode_ngrams(texts_df, n)
        .withColumn("ngram", _ngram_hash(_word_columns(n)))
        .join(_with_join_hint(counts_df), "ngram")
        .where(net_counts["count"] > 0)
        .groupBy("number")
        .agg(
            F.sum(n_occurrences).alias(f"seen_{n}"),
            F.sum(n_occurrences * F.log10(ratio)).alias("gain"),
        )
    )


def _assign_row_ids(docs: DataFrame) -> DataFrame:
    """Materialize the texts with word counts and unique row IDs that distinguish duplicate rows."""

    def add_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(
                batch["text"], MAX_SLICE_BYTES, MAX_SLICE_ROWS
            ):
                word_counts = WordBatch(batch["text"][row_slice]).counts
                yield batch[row_slice].append_column("n_words", pa.array(word_counts))

    texts_df = docs.select("doc_id", sanitize_text("text")).toDF("doc_id", "text")
    with_counts_df = texts_df.mapInArrow(
        add_word_counts, f"doc_id {texts_df.dtypes[0][1]}, text string, n_words long"
    )
    return as_table(with_counts_df.withColumn("number", monotonically_increasing_id()))


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Compute :func:`backoff.backoff_scores` with native Spark joins, including its edge cases.

    No step loads a whole group into Python, at the cost of several times the compute and shuffle
    space.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    own_corpus = corpus is None
    orders = range(1, order + 1)
    texts_df = _assign_row_ids(docs)
    corpus_df = texts_df if own_corpus else _assign_row_ids(corpus)
    # Leave-one-out scoring can prune singleton n-grams, since they appear in no other row.
    count_tables = build_count_tables(corpus_df, order, min_count=1 + own_corpus)
    gain_dfs = [
        as_table(sum_ngram_gains(texts_df, count_tables[n - 1], n, own_corpus))
        for n in orders
    ]
    sum_cols = ["gain", *(f"seen_{n}" for n in orders)]
    unioned_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), gain_dfs
    )
    totals_df = unioned_df.groupBy("number").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )

    n_words, (gain, *match_counts) = col("n_words"), map(zeroifnull, sum_cols)
    corpus_size = (corpus_df.agg(F.sum("n_words")).first()[0] or 0) - n_words * int(
        own_corpus
    )
    n_penalties = sum(greatest(n_words - n + 1, lit(0)) for n in orders) - sum(
        match_counts
    )
    log_normalizer = n_words * F.log10(greatest(corpus_size, lit(1)))
    words_by_order = array(
        [lower - higher for lower, higher in pairwise([n_words, *match_counts, 0])]
    )
    return (
        texts_df.join(totals_df, "number", "left")
        .select(
            *("doc_id", "n_words"),
            (gain + n_penalties * log10(penalty) - log_normalizer).alias("log10_score"),
            words_by_order.alias("words_by_order"),
        )
        .withColumn("perplexity", F.pow(10.0, -try_divide("log10_score", "n_words")))
    )
