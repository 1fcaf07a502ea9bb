"""Tokenise text into terms: runs of alphanumeric or non-ASCII characters, lowercasing only A-Z."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from stocklens.llm.columns import sanitize_text
from stocklens.llm.words import WordBatch
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
CASE_FOLD_TABLE = bytes.maketrans(SEPARATORS, b" " * len(SEPARATORS)).lower()


def extract_terms(text: Column | str) -> Column:
    """Return the terms of a text as an array, preserving order and duplicates."""
    lowercased = translate(
        sanitize_text(text), string.ascii_uppercase, string.ascii_lowercase
    )
    return regexp_extract_all(lowercased, lit(TERM_PATTERN), 0)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


class TermBatch(WordBatch):
    """The flattened terms of a batch of texts. Case folding preserves byte offsets."""

    def __init__(self, texts: pa.Array):
        raw = texts.cast(pa.large_binary()).to_pylist()
        self._text_starts = np.cumsum([0, *map(len, raw)])
        super().__init__(
            pa.array([t.translate(CASE_FOLD_TABLE) for t in raw], pa.large_binary())
        )

    @cached_property
    def strings(self) -> pa.LargeStringArray:
        offsets = np.append(0, np.cumsum(self._sizes))
        buffers = map(pa.py_buffer, (offsets, self._data[self._data != ord(" ")]))
        return pa.LargeStringArray.from_buffers(len(self._sizes), *buffers)

    def extent(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each term span within its text, in code points."""
        continuation_offsets = np.flatnonzero(self._data >> 6 == 0b10)
        text_start = self._text_starts[self.owner[first]]
        offsets = np.array(
            [text_start, self._starts[first], self._starts[last] + self._sizes[last]]
        )
        origin, start, end = offsets - np.searchsorted(continuation_offsets, offsets)
        return start - origin, end - origin
