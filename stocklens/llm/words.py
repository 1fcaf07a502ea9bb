"""Vectorised word tokenisation and rolling n-gram hashes for batches of texts, using NumPy."""

from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The base is odd so that multiplication is invertible modulo 2**64.
HASH_BASE = np.int64(0x5851F42D4C957F2D)

BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)
LONG_WORD_BYTES = 64


def roll(hashes: np.ndarray, next_values: np.ndarray) -> np.ndarray:
    """Extend each 64-bit polynomial rolling hash by one element."""
    return hashes * HASH_BASE + next_values


def occurrences(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Return each key's occurrence count within its ``owner`` group."""
    codes, _ = pd.factorize(roll(keys, owner))
    return np.bincount(codes)[codes]


def _splitmix64_mix(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function with full avalanche."""
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return bits ^ (bits >> 31)


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash byte spans to 64 bits in 8-byte blocks. Very long spans are hashed individually."""
    blocks = np.ndarray(
        len(data), "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = _splitmix64_mix(blocks[starts] & BYTE_PREFIX_MASKS[np.minimum(sizes, 8)])
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, LONG_WORD_BYTES, 8):
        mask = BYTE_PREFIX_MASKS[np.minimum(sizes[pending] - offset, 8)]
        hashes[pending] = _splitmix64_mix(
            hashes[pending] ^ (blocks[starts[pending] + offset] & mask)
        )
        pending = pending[sizes[pending] > offset + 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + sizes[idx]]
        )
    return _splitmix64_mix(hashes + sizes.view(np.uint64)).view(np.int64)


class WordBatch:
    """The flattened words of a batch of texts, split on ASCII whitespace.

    ``counts`` has one entry per text. The other arrays have one per word: ``owner`` (the index of
    its text), ``hashes``, ``lengths`` and ``room`` (words remaining in its text, including itself).
    """

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self._data = data = np.frombuffer(data or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]

        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        self._starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self._sizes = np.flatnonzero(in_word & ~continues_word[1:]) + 1 - self._starts
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.owner = np.repeat(np.arange(len(texts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return _hash_spans(self._data, self._starts, self._sizes)

    @cached_property
    def lengths(self) -> np.ndarray:
        """Word lengths in code points: the byte count minus UTF-8 continuation bytes."""
        continuation_offsets = np.flatnonzero(self._data >> 6 == 0b10)
        word_indices = np.searchsorted(self._starts, continuation_offsets) - 1
        return self._sizes - np.bincount(word_indices, minlength=len(self._sizes))

    @cached_property
    def room(self) -> np.ndarray:
        return np.cumsum(self.counts)[self.owner] - np.arange(len(self.owner))

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each word n-gram that lies within a single text."""
        hashes = self.hashes
        for offset in range(1, n):
            hashes = roll(hashes[:-1], self.hashes[offset:])
        starts = np.flatnonzero(self.room >= n)
        return starts, hashes[starts]

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        return np.bincount(self.owner, values, len(self.counts))
