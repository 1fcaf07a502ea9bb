"""Merkle tree document fingerprints: root hashes detect equal texts, and subtrees locate edits.

The root hashes a text's sections, a section hashes its paragraphs, and a paragraph hashes its
sentences. Each line is a paragraph. A section ends at a blank line, or after any paragraph whose
hash is a multiple of ``PARAGRAPHS_PER_SECTION``. With this content-defined chunking, inserting a
paragraph leaves the other sections unchanged.
"""

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from stocklens.llm.columns import (
    list_array,
    apply_text_udf,
    struct_array,
    with_struct_fields,
)
from stocklens.llm.words import roll
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

PARAGRAPHS_PER_SECTION = 8

# Both patterns keep their terminators, so concatenating the leaves reproduces the text.
PARAGRAPH_PATTERN = re.compile(r"[^\n]*+\n+|[^\n]+")
SENTENCE_PATTERN = re.compile(r"[^.!?。]*+[.!?。]+\s*|[^.!?。]+")

# Node hashes are truncated to 64 bits. Size is the child count, or code points for a sentence.
NODE_TYPE = pa.struct([("hash", pa.int64()), ("size", pa.int32())])
LEVELS = ("sections", "paragraphs", "sentences")
TREE_TYPE = pa.struct(
    [("fingerprint", pa.string()), *((level, pa.list_(NODE_TYPE)) for level in LEVELS)]
)

SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
COMPARISON_TYPE = pa.struct(
    [
        ("equal", pa.bool_()),
        ("likeness", pa.float64()),
        ("removed", pa.list_(SPAN_TYPE)),
        ("added", pa.list_(SPAN_TYPE)),
    ]
)

Level = tuple[list[bytes], list[int]]


def _hash_levels(text: str) -> tuple[Level, Level, Level]:
    """Compute the SHA-256 hashes and sizes of a text's nodes for each of the ``LEVELS``."""
    sections = ([], [])
    paragraphs = ([], [])
    sentences = ([], [])

    def add_parent(level: Level, child_hashes: list[bytes]) -> bytes:
        level[0].append(sha256(b"".join(child_hashes)).digest())
        level[1].append(len(child_hashes))
        return level[0][-1]

    section = []
    for paragraph in PARAGRAPH_PATTERN.findall(text):
        sentence_texts = SENTENCE_PATTERN.findall(paragraph)
        leaf_hashes = [
            sha256(sentence.encode()).digest() for sentence in sentence_texts
        ]
        sentences[0].extend(leaf_hashes)
        sentences[1].extend(map(len, sentence_texts))
        section.append(add_parent(paragraphs, leaf_hashes))
        if paragraph.endswith("\n\n") or section[-1][-1] % PARAGRAPHS_PER_SECTION == 0:
            add_parent(sections, section)
            section = []
    if section:
        add_parent(sections, section)
    return sections, paragraphs, sentences


def build_trees(texts: pa.Array) -> pa.StructArray:
    """Build each text's Merkle tree as a ``TREE_TYPE`` struct."""
    trees = [_hash_levels(text) for text in texts.to_pylist()]
    fields = {
        "fingerprint": [
            sha256(b"".join(sections[0])).hexdigest() for sections, _, _ in trees
        ]
    }
    for name, levels in zip(LEVELS, zip(*trees)):
        hashes = np.frombuffer(
            b"".join(b"".join(hashes) for hashes, _ in levels), "<i8"
        )[::4]
        nodes = struct_array(
            NODE_TYPE, hash=hashes, size=[n for _, sizes in levels for n in sizes]
        )
        fields[name] = list_array([len(sizes) for _, sizes in levels], nodes)
    return struct_array(TREE_TYPE, **fields)


def _flatten_nodes(trees: pa.StructArray, level: str) -> pd.DataFrame:
    node_lists = trees.field(level)
    nodes = node_lists.flatten()
    tree_ids = pc.list_parent_indices(node_lists).to_numpy()
    keys = roll(nodes.field("hash").to_numpy(), tree_ids)
    return pd.DataFrame(
        {"tree": tree_ids, "key": keys, "size": nodes.field("size").to_numpy()}
    )


def _find_unmatched_nodes(nodes: pd.DataFrame, other_nodes: pd.DataFrame) -> pd.Index:
    """Return the indices of nodes left after one-to-one matching by key with the other tree."""
    other_counts = (
        nodes["key"].map(other_nodes["key"].value_counts(sort=False)).fillna(0)
    )
    return nodes.index[nodes.groupby("key", sort=False).cumcount() >= other_counts]


def _find_diff_spans(sentences: pd.DataFrame, n_trees: int) -> pa.ListArray:
    """Merge each tree's consecutive changed sentences into spans of code point offsets."""
    tree_ids, sizes, differs = (
        sentences[name].to_numpy() for name in ("tree", "size", "differs")
    )
    ends = sentences.groupby("tree")["size"].cumsum().to_numpy()
    continues_span = np.zeros(len(tree_ids) + 1, bool)
    continues_span[1:-1] = differs[1:] & differs[:-1] & (tree_ids[1:] == tree_ids[:-1])
    is_start = differs & ~continues_span[:-1]
    is_end = differs & ~continues_span[1:]
    spans = struct_array(SPAN_TYPE, start=(ends - sizes)[is_start], end=ends[is_end])
    return list_array(np.bincount(tree_ids[is_start], minlength=n_trees), spans)


def compare_tree_arrays(old: pa.StructArray, new: pa.StructArray) -> pa.StructArray:
    """Return a ``COMPARISON_TYPE`` struct per tree pair, descending only into changed subtrees."""
    parents = None
    for level in LEVELS:
        sides = candidates = [_flatten_nodes(old, level), _flatten_nodes(new, level)]
        if parents:
            masks = [np.repeat(p["differs"].to_numpy(), p["size"]) for p in parents]
            candidates = [side[mask] for side, mask in zip(sides, masks)]
        parents = [
            side.assign(
                differs=side.index.isin(_find_unmatched_nodes(nodes, other_nodes))
            )
            for side, nodes, other_nodes in zip(sides, candidates, candidates[::-1])
        ]
    leaves = pd.concat(parents)
    total_chars = np.bincount(leaves["tree"], leaves["size"], len(old))
    changed_chars = np.bincount(
        leaves["tree"], leaves["size"] * leaves["differs"], len(old)
    )
    return struct_array(
        COMPARISON_TYPE,
        equal=pc.equal(old.field("fingerprint"), new.field("fingerprint")),
        likeness=1 - changed_chars / np.maximum(total_chars, 1),
        removed=_find_diff_spans(parents[0], len(old)),
        added=_find_diff_spans(parents[1], len(old)),
    )


def merkle_tree(text: Column | str) -> Column:
    """Build a text's Merkle tree: its ``fingerprint`` (hex root hash) and three levels of nodes."""
    return apply_text_udf(build_trees, TREE_TYPE, text)


def compare_trees(old: Column | str, new: Column | str) -> Column:
    """Compare two :func:`merkle_tree` values without reading the original texts.

    ``equal`` compares the root hashes. ``removed`` and ``added`` are the unmatched spans of the old
    and new text, as end-exclusive code point offsets. Duplicate passages are matched in order, so
    any unmatched ones are the later occurrences. ``likeness`` is the fraction of both texts outside
    those spans. It is 1 for two empty texts, and when passages are only reordered. A null tree,
    e.g. from an outer join, has no passages and makes ``equal`` null.
    """

    def compare_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for old_trees, new_trees in batches:
            yield compare_tree_arrays(old_trees, new_trees)

    return arrow_udf(compare_batches, from_arrow_type(COMPARISON_TYPE))(old, new)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add the fields of each ``text``'s :func:`merkle_tree` as columns, without a shuffle.

    Null and empty texts have the same fingerprint and no nodes. Long texts, duplicate rows, empty
    tables and extra columns follow the package conventions.
    """
    return with_struct_fields(docs, merkle_tree("text"), TREE_TYPE)
