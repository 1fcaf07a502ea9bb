"""Tests for Merkle tree fingerprints and diffs."""

from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, struct

from stocklens.llm import merkle, queries
from stocklens.sources.formats import stored
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    read_input_rows,
)


def diff_texts(old: str, new: str) -> dict:
    trees = merkle.build_trees(pa.array([new, old, new]))
    return merkle.compare_tree_arrays(trees[:2], trees[1:])[1].as_py()


def extract_spans(text: str, spans: list) -> list[str]:
    return [text[span["start"] : span["end"]] for span in spans]


def test_root_hash_combines_section_paragraph_and_sentence_hashes():
    def hash_node(*children: bytes) -> bytes:
        return sha256(b"".join(children)).digest()

    root = hash_node(
        hash_node(hash_node(hash_node(b"One. "), hash_node(b"Two.\n\n"))),
        hash_node(hash_node(hash_node(b"Three"))),
    )
    tree = merkle.build_trees(pa.array(["One. Two.\n\nThree"]))[0].as_py()
    assert tree["fingerprint"] == root.hex()
    sizes = [[node["size"] for node in tree[level]] for level in merkle.LEVELS]
    assert sizes == [[1, 1], [2, 1], [5, 6, 5]]


def test_insertion_leaves_other_sections_unchanged():
    lines = [f"Line {number} begins. Line {number} ends.\n" for number in range(400)]
    old = "".join(lines)
    new = "".join([*lines[:150], "Né 😀.\n", *lines[150:]])
    old_sections, new_sections = (
        merkle.build_trees(pa.array([old, new])).field("sections").to_pylist()
    )
    assert (
        len(old_sections) > 20
        and sum(section not in new_sections for section in old_sections) <= 1
    )
    diff = diff_texts(old, new)
    assert diff["removed"] == [] and extract_spans(new, diff["added"]) == ["Né 😀.\n"]


TEXT_STRATEGY = st.lists(
    st.sampled_from(["a. ", "b!", "é", "\n", "\n\n", " ", "c?\n"])
).map("".join)


@settings(deadline=None, max_examples=150)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_tree_diff_matches_brute_force_sentence_comparison(
    shared, old_suffix, new_prefix
):
    def count_sentences(text: str) -> Counter:
        paragraphs = merkle.PARAGRAPH_PATTERN.findall(text)
        return Counter(
            s
            for paragraph in paragraphs
            for s in merkle.SENTENCE_PATTERN.findall(paragraph)
        )

    old = shared + old_suffix
    new = new_prefix + shared
    diff = diff_texts(old, new)
    shared_chars = len(
        "".join((count_sentences(old) & count_sentences(new)).elements())
    )
    assert diff["equal"] == (old == new)
    assert len("".join(extract_spans(old, diff["removed"]))) == len(old) - shared_chars
    assert len("".join(extract_spans(new, diff["added"]))) == len(new) - shared_chars
    assert diff["likeness"] == pytest.approx(
        2 * shared_chars / len(old + new) if old + new else 1
    )


def test_fingerprints_match_if_and_only_if_texts_are_equal(spark):
    texts = [*EDGE_CASE_TEXTS, "a\nb", "b\na", "a\nb\n", "a\nb"]
    rows = collect_sorted_by_id(
        merkle.fingerprint_documents(make_documents_df(spark, texts))
    )
    fingerprints = [row.fingerprint for row in rows]
    assert fingerprints[0] == fingerprints[1] and fingerprints[-4] == fingerprints[-1]
    assert len(set(fingerprints)) == len(texts) - 2


def test_stored_tree_locates_edits_without_original_text(spark, tmp_path):
    old = "Stays. Goes away.\nStays too."
    new = "Stays. Is new.\nStays too."
    trees_df = make_documents_df(spark, [old]).select(
        merkle.merkle_tree("text").alias("tree")
    )
    diff_col = merkle.compare_trees("tree", merkle.merkle_tree(lit(new)))
    ((diff,),) = stored(trees_df, str(tmp_path)).select(diff_col).collect()
    assert extract_spans(old, diff.removed) == ["Goes away.\n"]
    assert extract_spans(new, diff.added) == ["Is new.\n"]


def test_similarity_to_updated_documents_matches_sentence_overlap(spark, small_dir):
    def count_sentences(text: str) -> Counter:
        paragraphs = merkle.PARAGRAPH_PATTERN.findall(text)
        return Counter(
            s
            for paragraph in paragraphs
            for s in merkle.SENTENCE_PATTERN.findall(paragraph)
        )

    # Simulate edits by replacing the second half of each text with the start of the previous one.
    old_texts = [doc["text"] for doc in read_input_rows(small_dir)]
    new_texts = [
        text[: len(text) // 2] + old_texts[i - 1][: len(text) // 2]
        for i, text in enumerate(old_texts)
    ]
    ids = [doc["doc_id"] for doc in read_input_rows(small_dir)]
    updated_df = spark.createDataFrame(zip(ids, new_texts), ["doc_id", "text"])
    joined_df = queries.document_fingerprints(spark, small_dir).join(
        updated_df, "doc_id"
    )
    diff_col = merkle.compare_trees(
        struct(merkle.TREE_TYPE.names), merkle.merkle_tree("text")
    )
    for row, old, new in zip(
        collect_sorted_by_id(joined_df.select("doc_id", diff_col)),
        old_texts,
        new_texts,
        strict=True,
    ):
        shared_chars = sum(
            map(len, (count_sentences(old) & count_sentences(new)).elements())
        )
        assert row[1].likeness == pytest.approx(
            2 * shared_chars / (len(old) + len(new))
        )


def test_diff_from_null_tree_reports_all_text_as_added(spark):
    trees_df = make_documents_df(spark, ["Some text."]).select(
        merkle.merkle_tree("text").alias("tree")
    )
    null_tree = lit(None).cast(trees_df.schema["tree"].dataType)
    (diff,) = trees_df.select(merkle.compare_trees(null_tree, "tree")).first()
    assert tuple(diff) == (None, 0, [], [(0, 10)])
