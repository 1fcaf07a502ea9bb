"""Repetition-based text quality filters.

Metrics and thresholds follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, size, try_divide, when

from stocklens.llm.columns import apply_text_udf, struct_array, with_struct_fields
from stocklens.llm.words import WordBatch, occurrences, roll
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5

# Maximum fraction of a text's word characters that each kind of repetition may cover. Short
# n-grams repeat in any long text, so only the most frequent one is counted for those lengths.
MAX_COVERAGE = {
    "dup_line": 0.20,
    "top_2gram": 0.20,
    "top_3gram": 0.18,
    "top_4gram": 0.16,
    "dup_5gram": 0.15,
    "dup_6gram": 0.14,
    "dup_7gram": 0.13,
    "dup_8gram": 0.12,
    "dup_9gram": 0.11,
    "dup_10gram": 0.10,
}
LONGEST_NGRAM = 10

_COUNT_FIELDS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
)
METRICS_TYPE = pa.struct(
    (name, pa.int64())
    for name in (*_COUNT_FIELDS, *(f"{kind}_chars" for kind in MAX_COVERAGE))
)


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. A value exactly at its threshold passes."""

    min_words: int = 10
    max_repeat_words_percent: int = 20
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    max_coverage: dict[str, float] = field(default_factory=MAX_COVERAGE.copy)

    def base_failed(self) -> Column:
        """Flag texts that are too short or have too many words in repeated windows."""
        n_words = col("n_words")
        is_repetitive = (
            100 * col("n_repeat_words") > self.max_repeat_words_percent * n_words
        )
        return (n_words < self.min_words) | is_repetitive

    def broken(self) -> Column:
        """Return the names of the rules a text violates, excluding the base checks."""
        ratio_rules = {
            "symbols": ("n_symbols", "n_words", self.max_symbols_per_word),
            "dup_line_count": ("n_dup_lines", "n_lines", self.max_dup_line_share),
        }
        for kind, threshold in self.max_coverage.items():
            ratio_rules[kind] = (f"{kind}_chars", "word_chars", threshold)
        violations = [
            when(try_divide(numerator, denominator) > threshold, name)
            for name, (numerator, denominator, threshold) in ratio_rules.items()
        ]
        return array_compact(array(*violations))


def _repeated_ngrams(
    words: WordBatch,
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(n, starts, hashes, counts)`` for n-grams repeated within a text, starting at n = 2.

    An n-gram can only repeat if its prefix does, so only hashes of repeated prefixes are extended.
    """
    starts, hashes = words.ngrams(1)
    for n in range(2, LONGEST_NGRAM + 1):
        in_bounds = words.room[starts] >= n
        starts = starts[in_bounds]
        hashes = roll(hashes[in_bounds], words.hashes[starts + n - 1])
        counts = occurrences(hashes, words.owner[starts])
        is_repeated = counts > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        yield n, starts, hashes, counts[is_repeated]


def _top_ngram_mask(
    text_idx: np.ndarray, hashes: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return a mask selecting each text's most frequent n-gram. Ties go to the earliest."""
    top_idx = pd.Series(counts).groupby(text_idx).transform("idxmax").to_numpy(np.int64)
    return hashes == hashes[top_idx]


def _line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    text_idx = pc.list_parent_indices(line_lists)
    has_word = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    lines = lines.filter(has_word)
    text_idx = text_idx.filter(has_word).to_numpy()
    codes = pc.dictionary_encode(lines).indices.to_numpy()
    is_dup = pd.Index(text_idx * len(lines) + codes).duplicated()
    dup_words = WordBatch(lines.filter(is_dup))
    return {
        "n_lines": np.bincount(text_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(text_idx[is_dup], minlength=len(texts)),
        "dup_line_chars": np.bincount(
            text_idx[is_dup], dup_words.total(dup_words.lengths), len(texts)
        ),
    }


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute the ``METRICS_TYPE`` fields for each text."""
    words = WordBatch(texts)
    encoded = texts.cast(pa.binary()).to_pylist()
    metrics = _line_metrics(texts) | {
        "n_words": words.counts,
        "word_chars": words.total(words.lengths),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
    }
    for n, starts, hashes, counts in _repeated_ngrams(words):
        kind = f"dup_{n}gram"
        if kind not in MAX_COVERAGE:
            kind = f"top_{n}gram"
            starts = starts[_top_ngram_mask(words.owner[starts], hashes, counts)]
        is_covered = np.zeros(len(words.owner), bool)
        for offset in range(n):
            is_covered[starts + offset] = True
        text_idx = words.owner[is_covered]
        metrics[f"{kind}_chars"] = np.bincount(
            text_idx, words.lengths[is_covered], len(texts)
        )
        if n == REPEAT_WINDOW:
            metrics["n_repeat_words"] = np.bincount(text_idx, minlength=len(texts))
    return struct_array(METRICS_TYPE, **metrics)


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add repetition metrics and quality flags for each ``text``, without a shuffle.

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols``.
    - ``n_lines`` (non-blank lines), ``n_dup_lines`` (those that duplicate an earlier line) and
      ``dup_line_chars`` (word characters in the duplicate lines).
    - ``dup_<n>gram_chars``: characters in words covered by any occurrence of a repeated n-gram,
      counting each word once. ``top_<n>gram_chars`` is the same for only the most frequent repeated
      n-gram (the earliest on a tie). ``n_repeat_words`` is the word count for ``dup_5gram_chars``.
    - ``base_failed``, ``broken_rules`` (other violations) and ``kept`` (all checks passed).

    Null or empty texts get 0 for every metric and fail as too short. Long texts, duplicate rows,
    empty tables and extra columns are handled according to the package conventions.
    """
    return (
        with_struct_fields(
            docs, apply_text_udf(measure, METRICS_TYPE, "text"), METRICS_TYPE
        )
        .drop("base_failed", "broken_rules", "kept")
        .withColumns(
            {"base_failed": rules.base_failed(), "broken_rules": rules.broken()}
        )
        .withColumn("kept", ~col("base_failed") & (size("broken_rules") == 0))
    )
