"""Top-k retrieval within one index segment, pruning most documents without scoring them.

A sparse table over a posting list returns the maximum impact of any range in constant time.
Summed over a query's lists, these maxima give an upper bound on the score of every document in an
interval. The intervals with the highest bounds are split at their maximum-impact document (the
pivot), which is scored during the split, until no bound reaches the current top-k threshold.
"""

from typing import NamedTuple

import numpy as np

from stocklens.llm.terms import concat_ranges
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# A table entry packs an impact (high bits) with the document's position in the segment (low bits).
# The position is hashed so that a run of equal impacts splits in its interior, not always at one end.
POSITION_BITS = 16
MAX_DOCUMENTS = 1 << POSITION_BITS
HASH_MULTIPLIER = 40_503
HASH_MULTIPLIER_INVERSE = pow(HASH_MULTIPLIER, -1, MAX_DOCUMENTS)

# Each iteration splits the top half of the pending intervals by bound, but at least this many.
MIN_SPLITS = 256


class Intervals(NamedTuple):
    """A batch of document intervals, each with ``n_lists`` posting ranges ``[low, high)``."""

    bound: np.ndarray
    peak: np.ndarray
    n_lists: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, mask: np.ndarray) -> "Intervals":
        range_mask = np.repeat(mask, self.n_lists)
        return Intervals(
            *(field[mask] for field in self[:3]),
            self.low[range_mask],
            self.high[range_mask],
        )


class PostingLists:
    """Concatenated posting lists of the given ``sizes``, each sorted by position (``places``).

    Lists are reordered by descending length, so level ``j`` of the sparse table (the maxima over
    ``2**j`` postings) can be truncated after the last list that is long enough to need it.
    """

    def __init__(self, sizes: np.ndarray, places: np.ndarray, impacts: np.ndarray):
        longest_first = np.argsort(-sizes)
        sorted_sizes = sizes[longest_first]
        order = concat_ranges((np.cumsum(sizes) - sizes)[longest_first], sorted_sizes)
        self.sizes = sizes
        self.starts = np.empty_like(sizes)
        self.starts[longest_first] = np.cumsum(sorted_sizes) - sorted_sizes
        keys = (
            np.repeat(np.arange(len(sizes)) << POSITION_BITS, sorted_sizes)
            | places[order]
        )
        self.keys = np.append(keys, np.iinfo(np.int64).max)
        self.impacts = np.append(impacts[order], 0)

        levels = [
            impacts[order] << POSITION_BITS
            | places[order] * HASH_MULTIPLIER % MAX_DOCUMENTS
        ]
        while n_postings := sorted_sizes[
            sorted_sizes >= (width := 1 << len(levels))
        ].sum():
            prev_level = levels[-1]
            n_entries = n_postings - width + 1
            levels.append(
                np.maximum(prev_level[:n_entries], prev_level[width // 2 :][:n_entries])
            )
        self.table = np.concatenate(levels)
        level = np.log2(np.maximum(np.arange(sizes.max(initial=0) + 1), 1)).astype(
            np.int64
        )
        self._from_low = np.cumsum([0, *map(len, levels)])[level]
        self._from_high = self._from_low - (1 << level)

    def maxima(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the maximum table entry in each range ``[low, high)``. Ranges must not span lists."""
        size = high - low
        window_maxima = (
            self.table[self._from_low[size] + low],
            self.table[self._from_high[size] + high],
        )
        return np.maximum(*window_maxima)

    def _bounded(
        self, n_lists: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> Intervals:
        """Build intervals with their score upper bounds, dropping empty ranges and intervals."""
        non_empty = low < high
        n_lists = np.add.reduceat(non_empty, np.cumsum(n_lists) - n_lists)
        n_lists = n_lists[n_lists > 0]
        low = low[non_empty]
        high = high[non_empty]
        entries = self.maxima(low, high)
        offsets = np.cumsum(n_lists) - n_lists
        pivots = (
            np.maximum.reduceat(entries, offsets)
            % MAX_DOCUMENTS
            * HASH_MULTIPLIER_INVERSE
            % MAX_DOCUMENTS
        )
        return Intervals(
            np.add.reduceat(entries >> POSITION_BITS, offsets),
            pivots,
            n_lists,
            low,
            high,
        )

    def _split(self, intervals: Intervals) -> tuple[np.ndarray, Intervals]:
        """Split each interval at its pivot (``peak``); return the pivot scores and subintervals."""
        _, pivots, n_lists, low, high = intervals
        pivot_keys = self.keys[low] & -MAX_DOCUMENTS | np.repeat(pivots, n_lists)
        split_points = np.searchsorted(self.keys, pivot_keys)
        has_pivot = self.keys[split_points] == pivot_keys
        scores = np.add.reduceat(
            self.impacts[split_points] * has_pivot, np.cumsum(n_lists) - n_lists
        )
        child_ranges = (
            (n_lists, n_lists),
            (low, split_points + has_pivot),
            (split_points, high),
        )
        return scores, self._bounded(*map(np.concatenate, child_ranges))

    def best(
        self, list_ids: np.ndarray, k: int, tie_breakers: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top ``k`` documents, summing over ``list_ids``.

        Only positive scores are returned. Equal scores are ordered by ascending ``tie_breakers``.
        """
        low = self.starts[list_ids]
        pending = self._bounded(
            np.array([len(list_ids)]), low, low + self.sizes[list_ids]
        )
        positions = scores = np.empty(0, np.int64)
        while len(pending.bound):
            n_deferred = max(
                min(len(pending.bound) // 2, len(pending.bound) - MIN_SPLITS), 0
            )
            should_split = (
                pending.bound >= np.partition(pending.bound, n_deferred)[n_deferred]
            )
            pivot_scores, children = self._split(pending.where(should_split))
            positions = np.append(positions, pending.peak[should_split])
            scores = np.append(scores, pivot_scores)
            top_k = np.lexsort((tie_breakers[positions], -scores))[:k]
            positions = positions[top_k]
            scores = scores[top_k]
            threshold = max(scores[-1], 1) if len(scores) == k else 1
            deferred = pending.where(~should_split & (pending.bound >= threshold))
            field_pairs = zip(deferred, children.where(children.bound >= threshold))
            pending = Intervals(*map(np.concatenate, field_pairs))
        return positions[scores > 0], scores[scores > 0]
