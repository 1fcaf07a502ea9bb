"""Word shingle sets, sorted by ascending frequency, for prefix-filtered similarity joins."""

from dataclasses import dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    lit,
    monotonically_increasing_id,
    sha2,
    shiftleft,
    substring,
    try_divide,
    unhex,
)

from stocklens.llm.columns import sanitize_text
from stocklens.llm.ngram_counts import (
    compute_corpus_counts,
    map_blocks,
    pack_blocks,
    expand_counts,
)
from stocklens.llm.steps import as_table
from stocklens.llm.words import WordBatch, roll
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching texts whose ``words``-word shingles reach the Jaccard ``threshold``.

    The other fields only affect performance. ``max_matches`` caps the prefix matches a text may
    require; ``verify_cost`` is the cost of verifying a shingle relative to reading an index entry.
    """

    words: int = 5
    threshold: float = 0.8
    max_matches: int = 16
    verify_cost: float = 0.1

    def __post_init__(self):
        if self.words < 1 or self.max_matches < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "words and max_matches must be positive, and threshold in (0, 1]"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that all comparisons use integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000)

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and their text indices."""
        words = WordBatch(pc.ascii_lower(texts))
        starts, hashes = words.ngrams(self.words)
        text_idx = words.owner[starts]
        is_first = ~pd.Index(roll(hashes, text_idx)).duplicated()
        hashes = hashes[is_first]
        text_idx = text_idx[is_first]

        short_idx = np.flatnonzero((words.counts > 0) & (words.counts < self.words))
        short_starts = np.searchsorted(words.owner, short_idx)
        short_hashes = np.zeros(len(short_idx), np.int64)
        for offset in range(self.words - 1):
            in_bounds = words.counts[short_idx] > offset
            short_hashes[in_bounds] = roll(
                short_hashes[in_bounds], words.hashes[short_starts[in_bounds] + offset]
            )
        insert_at = np.searchsorted(text_idx, short_idx)
        return np.insert(hashes, insert_at, short_hashes), np.insert(
            text_idx, insert_at, short_idx
        )

    def cheapest_matches(self, frequencies: np.ndarray, size: int) -> int:
        """Choose the lowest-cost number of required prefix matches from shared shingle frequencies.

        A set that shares ``overlap`` shingles must match one outside the last ``overlap - 1``, plus
        one more for each shingle added to that prefix. Each added shingle costs a posting list
        scan, but with ``m`` required matches at most one in ``m`` entries yields a candidate that
        needs verification. Assumes that matching sets are the same size.
        """
        overlap = ceil(2 * self.ratio / (1 + self.ratio) * size)
        matches = np.arange(1, min(self.max_matches, ceil(self.ratio * size)) + 1)
        prefix_lengths = np.maximum(len(frequencies) - overlap + matches, 0)
        n_entries = np.append(0, np.cumsum(frequencies - 1))[prefix_lengths]
        n_candidates = np.minimum(n_entries[0], n_entries / matches)
        return int(
            matches[
                np.argmin(
                    n_entries + self.verify_cost * len(frequencies) * n_candidates
                )
            ]
        )

    def describe(self, batch: pa.RecordBatch, counts: list[np.ndarray]) -> pa.Table:
        """Compute the :func:`build_shingle_sets` rows for one block of texts."""
        hashes, text_idx = self.shingles(batch["text"])
        sizes = np.bincount(text_idx, minlength=len(batch))
        frequencies = expand_counts(hashes, counts[0])
        is_shared = frequencies > 1
        hashes = hashes[is_shared]
        frequencies = frequencies[is_shared]
        offsets = np.searchsorted(text_idx[is_shared], np.arange(len(batch) + 1))

        ratio, n_shared = self.ratio, np.diff(offsets)
        is_candidate = (sizes > 0) & (
            n_shared * ratio.denominator >= sizes * ratio.numerator
        )
        shared, (matches, prefix_lengths) = [None] * len(batch), np.zeros(
            (2, len(batch)), np.int32
        )
        for i in np.flatnonzero(is_candidate):
            text_slice = slice(offsets[i], offsets[i + 1])
            size = int(sizes[i])
            sort_order = np.lexsort((hashes[text_slice], frequencies[text_slice]))
            shared[i] = hashes[text_slice][sort_order]
            matches[i] = self.cheapest_matches(
                frequencies[text_slice][sort_order], size
            )
            prefix_lengths[i] = n_shared[i] - ceil(ratio * size) + matches[i]
        return pa.table(
            {
                "digest": batch["digest"],
                "first_id": batch["first_id"],
                "size": sizes,
                "shared": pa.array(shared, pa.list_(pa.int64())),
                "matches": matches,
                "prefix": prefix_lengths,
            }
        )


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 digest of the sanitized text, truncated to 128 bits."""
    return unhex(substring(sha2(sanitize_text(text), 256), 1, 32))


def build_shingle_sets(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Materialize one row per distinct text: ``digest``, minimum id, ``node`` id and set ``size``.

    ``shared`` lists the shingles that also occur in another text, sorted by corpus-wide document
    frequency; the rest cannot be in an intersection. It is null if there are too few to reach the
    threshold, which prunes most texts early. A candidate must contain ``matches`` of the first
    ``prefix`` shingles. Texts with a smaller fraction of unshared shingles get lower node ids.
    """
    distinct_texts = docs.groupBy(sanitize_text("text").alias("text")).agg(
        F.min("doc_id").alias("first_id")
    )
    blocks = pack_blocks(distinct_texts.withColumn("digest", text_digest("text")))
    frequencies = compute_corpus_counts(blocks, lambda texts: config.shingles(texts)[0])
    schema = (
        f"digest binary, first_id {dict(distinct_texts.dtypes)['first_id']}, size long, "
        "shared array<long>, matches int, prefix int"
    )
    shingle_sets = map_blocks(blocks, [frequencies], config.describe, schema)
    unshared_percent = F.ceil(100 - 100 * try_divide(array_size("shared"), "size"))
    node_id = (
        shiftleft(coalesce(unshared_percent, lit(100)), 56)
        + monotonically_increasing_id()
    )
    return as_table(shingle_sets.withColumn("node", node_id))
