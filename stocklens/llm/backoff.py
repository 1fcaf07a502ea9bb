"""Language model scoring with stupid backoff, using corpus-wide n-gram counts.

A word's score is the relative frequency of the longest n-gram ending in it that occurs in the
corpus, multiplied by a fixed penalty for each dropped context word (Brants et al., "Large Language
Models in Machine Translation", 2007).
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide

from stocklens.llm.columns import list_array, sanitize_text
from stocklens.llm.ngram_counts import (
    Blocks,
    compute_corpus_counts,
    map_blocks,
    pack_blocks,
    expand_counts,
)
from stocklens.llm.words import WordBatch, occurrences
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)


def _hash_ngrams(n: int, texts: pa.Array) -> np.ndarray:
    return WordBatch(pc.ascii_lower(texts)).ngrams(n)[1]


def _score_block(
    rows: pa.RecordBatch,
    counts: list[np.ndarray],
    n_words: int,
    penalty: float,
    own_corpus: bool,
) -> pa.Table:
    """Score every word at increasing n-gram orders; a higher-order match overwrites the score."""
    words = WordBatch(pc.ascii_lower(rows["text"]))
    scores = np.zeros(len(words.owner))
    matched_order = np.zeros(len(words.owner), np.int64)
    context_counts = None
    for n, distinct_counts in enumerate(counts, start=1):
        starts, ngrams = words.ngrams(n)
        ngram_counts = expand_counts(ngrams, distinct_counts)
        if own_corpus:
            nonzero_idx = np.flatnonzero(ngram_counts)
            ngram_counts[nonzero_idx] -= occurrences(
                ngrams[nonzero_idx], words.owner[starts[nonzero_idx]]
            )
        is_match, ends = ngram_counts > 0, starts + n - 1
        if n == 1:
            corpus_size = n_words - own_corpus * words.counts[words.owner]
            scores = np.log10(
                np.where(is_match, ngram_counts, penalty) / np.maximum(corpus_size, 1)
            )
        else:
            scores[ends] += np.log10(penalty)
            scores[ends[is_match]] = np.log10(
                ngram_counts[is_match] / context_counts[starts[is_match]]
            )
        matched_order[ends[is_match]] = n
        context_counts = np.zeros(len(words.owner), np.int64)
        context_counts[starts] = ngram_counts

    n_bins = len(counts) + 1
    words_by_order = np.bincount(
        words.owner * n_bins + matched_order, minlength=len(rows) * n_bins
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "log10_score": pa.array(words.total(scores), pa.float64()),
            "words_by_order": list_array(np.full(len(rows), n_bins), words_by_order),
        }
    )


def _pack_documents(docs: DataFrame) -> Blocks:
    return pack_blocks(
        docs.select("doc_id", sanitize_text("text")).toDF("doc_id", "text")
    )


def backoff_scores(
    docs: DataFrame,
    corpus: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
) -> DataFrame:
    """Score each ``text`` against the n-gram counts of the entire ``corpus``.

    Without a corpus, each row is scored against all *other* rows of ``docs`` (leave-one-out), since
    it would never back off if its own n-grams were counted. Duplicate texts and rows therefore
    raise each other's scores. Text is split on ASCII whitespace, with A-Z lowercased. The first
    words of a text use whatever context is available, and an out-of-vocabulary word gets a
    pseudo-count of ``penalty``.

    Returns one row per input row, even for null or duplicate IDs, with only these columns:
    ``doc_id``, ``n_words``, ``log10_score`` (summed over words), ``words_by_order`` (the
    out-of-vocabulary count, then the match count at each order) and ``perplexity``. Null or empty
    text gets a score of 0 and a null perplexity. Long texts are not truncated, and empty input
    produces an empty result.

    Orders are counted and joined sequentially, so only one order is in shuffle files at a time.
    """
    if order < 1 or not 0 < penalty <= 1:
        raise ValueError("order must be at least 1, and penalty above 0 and at most 1")
    blocks = _pack_documents(docs)
    corpus_blocks = None if corpus is None else _pack_documents(corpus)
    counts = [
        compute_corpus_counts(blocks, partial(_hash_ngrams, n), corpus_blocks)
        for n in range(order, 0, -1)
    ]
    score_fn = partial(
        _score_block,
        n_words=(corpus_blocks or blocks).n_words,
        penalty=penalty,
        own_corpus=corpus is None,
    )
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, n_words long, log10_score double, words_by_order array<long>"
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words"))
    return map_blocks(blocks, counts[::-1], score_fn, schema).withColumn(
        "perplexity", perplexity
    )
