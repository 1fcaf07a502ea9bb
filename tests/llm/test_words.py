"""Tests for word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from stocklens.llm.words import WordBatch
from tests.llm.corpus import words

FRAGMENT_STRATEGY = st.sampled_from(
    [*" \t\n\r\x0b\x0c\x00\x08\x0eabé😀", "a" * 7, "a" * 31]
)


@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join), min_size=1, max_size=6
    )
)
def test_hashes_match_iff_words_are_equal(texts):
    batch = WordBatch(pa.array(["before", *texts, "after"])[1:-1])
    expected = [word for text in texts for word in words(text)]
    assert batch.counts.tolist() == [len(words(text)) for text in texts]
    assert batch.lengths.tolist() == list(map(len, expected))
    assert (
        len(set(zip(expected, batch.hashes)))
        == len(set(expected))
        == len(set(batch.hashes))
    )
