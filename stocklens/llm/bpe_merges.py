"""Linear-time byte pair encoding of a single word using backtracking.

A token sequence is a valid BPE encoding if and only if every adjacent pair is *compatible*:
encoding the pair's symbols in isolation yields exactly those two tokens. Each prefix of a word
therefore has at most one valid encoding, so a longest-match-first search never has to revisit a
position it has backtracked from.
"""

from collections.abc import Iterable
from functools import cached_property
from math import inf

import ahocorasick

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHED_PAIRS = 1 << 18


class PairCompatibilityCache(dict):
    """Cache of token pair compatibility, populated lazily because few possible pairs occur."""

    def __init__(self, merges: Iterable[tuple[int, int, int]]):
        self.rank_of_pair, self.origin = {}, {}
        for rank, (left, right, merged) in enumerate(merges):
            self.rank_of_pair[left, right] = rank
            self.origin[merged] = rank, left, right

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= MAX_CACHED_PAIRS:
            self.clear()
        self[pair] = is_compatible = self.stay_apart(*pair)
        return is_compatible

    def stay_apart(self, left: int, right: int, until: float = inf) -> bool:
        """Return True if no merge ranked before ``until`` crosses the boundary between two tokens.

        Undoes their merges in reverse order. At each step, the pair at the boundary must not have a
        merge that precedes the one just undone. For equal ranks, the leftmost merge applies first.
        """
        base_origin = (-1, None, None)
        while self.rank_of_pair.get((left, right), inf) >= until:
            left_rank, _, left_tail = self.origin.get(left, base_origin)
            right_rank, right_head, _ = self.origin.get(right, base_origin)
            if left_rank > right_rank:
                left, until = left_tail, left_rank
            elif right_rank >= 0:
                right, until = right_head, right_rank + 1
            else:
                return True
        return False


class BpeMerger:
    """Encodes symbol strings using a symbol-to-token map and ``(left, right, merged)`` rules."""

    def __init__(self, symbols: dict[str, int], merges: list[tuple[int, int, int]]):
        self.compatible = PairCompatibilityCache(merges)
        token_texts = {token: s for s, token in symbols.items()}
        reachable = set(symbols.values())
        for rank, (left, right, merged) in enumerate(merges):
            if (
                merged in token_texts
                or left not in token_texts
                or right not in token_texts
            ):
                raise ValueError(
                    f"merge {rank} must make a new token out of two earlier ones"
                )
            token_texts[merged] = token_texts[left] + token_texts[right]
            if {left, right} <= reachable and self.compatible.stay_apart(
                left, right, until=rank
            ):
                reachable.add(merged)

        self.tokens = {token_texts[token]: token for token in reachable}
        self.sizes = [0] * (max(token_texts) + 1)
        self.next_shorter = [None] * (max(token_texts) + 1)
        for token_text, token in self.tokens.items():
            prefixes = (token_text[:size] for size in range(len(token_text) - 1, 0, -1))
            prefix_tokens = (
                self.tokens[prefix] for prefix in prefixes if prefix in self.tokens
            )
            self.sizes[token], self.next_shorter[token] = len(token_text), next(
                prefix_tokens, None
            )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token_text, token in self.tokens.items():
            automaton.add_word(token_text, (len(token_text) - 1, token))
        automaton.make_automaton()
        return automaton

    def encode(self, word: str) -> list[int]:
        """Return the token ids for a non-empty word."""
        # Matches are ordered by end index, so the last one for each start index is the longest.
        longest_match = {
            last - offset: token for last, (offset, token) in self._automaton.iter(word)
        }
        sizes = self.sizes
        next_shorter = self.next_shorter
        compatible = self.compatible
        tokens, dead_ends, start, token = [], set(), 0, longest_match[0]
        while True:
            end = start + sizes[token]
            if end not in dead_ends and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                if end == len(word):
                    return tokens
                start, token = end, longest_match[end]
            elif next_shorter[token] is not None:
                token = next_shorter[token]
            else:
                dead_ends.add(start)
                token = tokens.pop()
                start -= sizes[token]
