"""Detect and remove passages in training documents that overlap with a benchmark.

The benchmark's windows (n-grams of normalized words) are broadcast as a hash set. Each task hashes
every window of its documents, verifies hits word by word, and merges them into spans. Documents are
never shuffled. A benchmark too large for one broadcast is split into chunks, with one scan each.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    arrow_udf,
    coalesce,
    col,
    count,
    explode,
    expr,
    octet_length,
    sort_array,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from stocklens.llm import columns
from stocklens.llm.columns import (
    list_array,
    sanitize_text,
    restore_columns,
    stash_columns,
    struct_array,
)
from stocklens.llm.steps import as_table
from stocklens.llm.terms import TermBatch, concat_ranges
from stocklens.operators.joins import lookup
from stocklens.operators.ordering import with_running_totals
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
# The hash set is about 10x the size of its items. Row size is text bytes plus ROW_OVERHEAD_BYTES.
MAX_BENCHMARK_BYTES = 8 << 20
ROW_OVERHEAD_BYTES = 32

SPAN_TYPE = pa.struct(
    dict.fromkeys(["start", "end", "first_word", "n_words"], pa.int64())
)


def _group_offsets(groups: np.ndarray) -> np.ndarray:
    """Return each group's start offset and the final end offset, for values sorted by group."""
    return np.append(0, np.cumsum(np.bincount(groups)))


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group member's index into ``groups`` and its position in the sorted values."""
    sizes = offsets[groups + 1] - offsets[groups]
    return np.repeat(np.arange(len(groups)), sizes), concat_ranges(
        offsets[groups], sizes
    )


class _WindowIndex:
    """Hash index from distinct benchmark windows of one ``width`` to the items containing them."""

    def __init__(self, items: TermBatch, width: int, item_mask: np.ndarray):
        starts, hashes = items.ngrams(width)
        window_mask = item_mask[items.owner[starts]]
        starts = starts[window_mask]
        hashes = hashes[window_mask]
        word_ids = items.strings.dictionary_encode().indices.to_numpy()
        buckets, distinct_hashes = pd.factorize(hashes)
        window_keys = np.column_stack(
            [buckets.astype(np.int32), word_ids[starts[:, None] + range(width)]]
        )
        _, first_idx, window_ids = np.unique(
            window_keys, return_index=True, return_inverse=True, axis=0
        )
        postings = np.unique(np.column_stack([window_ids, items.owner[starts]]), axis=0)

        self.width = width
        self.words = items.strings
        self.starts = starts[first_idx]
        self.hashes = pd.Index(distinct_hashes)
        self.windows_by_hash = _group_offsets(buckets[first_idx])
        self.items = postings[:, 1].copy()
        self.items_by_window = _group_offsets(postings[:, 0])

    def occurrences(self, words: TermBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and window id of each match in ``words``, excluding hash collisions."""
        starts, hashes = words.ngrams(self.width)
        buckets = self.hashes.get_indexer(hashes)
        hit_idx, window_ids = _expand_groups(
            self.windows_by_hash, buckets[buckets >= 0]
        )
        starts = starts[buckets >= 0][hit_idx]
        for offset in range(self.width if len(starts) else 0):
            doc_words = words.strings.take(starts + offset)
            benchmark_idx = self.starts[window_ids] + offset
            is_match = pc.equal(doc_words, self.words.take(benchmark_idx)).to_numpy(
                zero_copy_only=False
            )
            starts = starts[is_match]
            window_ids = window_ids[is_match]
        return starts, window_ids

    def holders(self, texts: np.ndarray, window_ids: np.ndarray) -> np.ndarray:
        """Return ``(text, item)`` index pairs for items containing a window matched in the text."""
        texts, window_ids = np.unique(np.column_stack([texts, window_ids]), axis=0).T
        match_idx, posting_idx = _expand_groups(self.items_by_window, window_ids)
        return np.column_stack([texts[match_idx], self.items[posting_idx]])


class BenchmarkIndex:
    """Searchable index of the windows in a set of benchmark items."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_size: int):
        items = TermBatch(texts)
        widths = np.minimum(items.counts, window_size)
        self.item_ids = item_ids
        self.sets = [
            _WindowIndex(items, w, widths == w) for w in np.unique(widths[widths > 0])
        ]
        self.findings = pa.struct(
            {
                "n_words": pa.int64(),
                "n_hit": pa.int64(),
                "spans": pa.list_(SPAN_TYPE),
                "items": pa.list_(item_ids.type),
            }
        )

    def scan(self, texts: pa.Array, prior_spans: pa.ListArray) -> pa.StructArray:
        """Find benchmark matches in each text. Spans and hit counts include ``prior_spans``."""
        words = TermBatch(texts)
        flat_spans = prior_spans.flatten()
        text_offsets = np.cumsum(words.counts) - words.counts
        base_offsets = np.repeat(text_offsets, prior_spans.value_lengths().to_numpy())
        is_hit = np.zeros(len(words.owner), bool)
        span_starts, span_lengths = (
            flat_spans.field(name).to_numpy() for name in ("first_word", "n_words")
        )
        is_hit[concat_ranges(base_offsets + span_starts, span_lengths)] = True

        text_item_pairs = [np.empty((0, 2), np.int64)]
        for window_index in self.sets:
            starts, window_ids = window_index.occurrences(words)
            is_hit[starts[:, None] + range(window_index.width)] = True
            text_item_pairs.append(
                window_index.holders(words.owner[starts], window_ids)
            )
        text_idx, item_idx = np.unique(np.concatenate(text_item_pairs), axis=0).T
        items = list_array(
            np.bincount(text_idx, minlength=len(texts)), self.item_ids.take(item_idx)
        )
        n_hit = np.bincount(words.owner[is_hit], minlength=len(texts))
        fields = [
            pa.array(words.counts),
            pa.array(n_hit),
            _find_hit_spans(words, is_hit),
            items,
        ]
        return pa.StructArray.from_arrays(fields, fields=list(self.findings))


def _find_hit_spans(words: TermBatch, is_hit: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of matched words in each text."""
    hits = np.flatnonzero(is_hit)
    # Adding the text index leaves a gap between texts, so spans never cross a text boundary.
    shifted = hits + words.owner[hits]
    first = hits[np.diff(shifted, prepend=-2) != 1]
    last = hits[np.diff(shifted, append=-2) != 1]
    start, end = words.extent(first, last)
    text_idx = words.owner[first]
    word_offset = first - (np.cumsum(words.counts) - words.counts)[text_idx]
    spans = struct_array(
        SPAN_TYPE,
        start=start,
        end=end,
        first_word=word_offset,
        n_words=last - first + 1,
    )
    return list_array(np.bincount(text_idx, minlength=len(words.counts)), spans)


def _split_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Split the deduplicated items into chunks that exceed ``max_bytes`` by less than one item."""
    items = benchmark.select("item_id", sanitize_text("text").alias("text")).distinct()
    sized_df = items.withColumn("size", octet_length("text") + ROW_OVERHEAD_BYTES)
    n_chunks = -(-(sized_df.agg(F.sum("size")).first()[0] or 0) // max_bytes)
    if n_chunks <= 1:
        return [items]
    cumulative_df = with_running_totals(sized_df, [col("item_id"), col("text")], "size")
    chunk_col = expr(f"(running_size - size) div {max_bytes}").alias("part")
    chunked_df = as_table(cumulative_df.select("item_id", "text", chunk_col))
    return [
        chunked_df.where(col("part") == chunk_id).drop("part")
        for chunk_id in range(n_chunks)
    ]


def _scan_benchmark_part(items: DataFrame, window_size: int) -> Column:
    """Match ``text`` against one benchmark chunk, merging in the existing ``spans``."""
    item_ids, texts = (column.combine_chunks() for column in items.toArrow().columns)
    index = BenchmarkIndex(item_ids, texts, window_size)
    broadcast = columns.broadcast_model(items.sparkSession, index)

    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            for row_slice in columns.iter_slices(
                texts, columns.MAX_SLICE_BYTES, columns.MAX_SLICE_ROWS
            ):
                yield broadcast.value.scan(texts[row_slice], spans[row_slice])

    return arrow_udf(scan_batches, from_arrow_type(index.findings))("text", "spans")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_size: int = WINDOW_WORDS,
    max_benchmark_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``benchmark`` items ``(item_id, text)``.

    Words are tokenized by :mod:`stocklens.llm.terms`, so matching ignores case and punctuation. A
    window is ``window_size`` consecutive words of an item, or the whole item if it is shorter. A
    document word counts as a hit if it falls within any matching window.

    Adds ``n_words``, ``n_hit``, ``contaminated``, ``items`` (matched item ids, ascending) and
    ``spans`` (runs of hits, as code point offsets with inclusive ``start`` and exclusive ``end``).

    Documents and items that are null or have no words never match, and an empty benchmark flags no
    documents. Rows with the same ``item_id``, including null, form one item, but windows never
    cross rows. Long texts, duplicate documents, empty DataFrames and other columns follow the
    package conventions.
    """
    if window_size < 1:
        raise ValueError("a window must have at least one word")
    empty_spans = array().cast(from_arrow_type(pa.list_(SPAN_TYPE)))
    df = stash_columns(
        docs, text=sanitize_text("text"), spans=empty_spans, items=array()
    )
    for chunk_id, items in enumerate(_split_benchmark(benchmark, max_benchmark_bytes)):
        # Materialize the previous scan so a worker never holds two chunks at once.
        df = (as_table(df) if chunk_id else df).withColumn(
            "found", _scan_benchmark_part(items, window_size)
        )
        # The generator expression prevents a filter on the results from re-running the scan.
        df = df.withColumn("found", explode(array("found")))
        result_cols = {
            name: col("found")[name] for name in ("n_words", "n_hit", "spans")
        }
        result_cols["items"] = sort_array(array_union("items", "found.items"))
        df = df.withColumns(result_cols).drop("found")
    df = df.withColumn("contaminated", col("n_hit") > 0)
    return restore_columns(df, "n_words", "n_hit", "contaminated", "items", "spans")


def count_leaks_per_item(
    contamination_df: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Count the :func:`find_contamination` rows that match each ``item_id``, including null.

    ``first_doc_id`` is the lowest matching document id. Items with no matches remain safe for
    evaluating a model trained on the unmodified documents.
    """
    leaks_df = (
        contamination_df.select("doc_id", explode("items").alias("item_id"))
        .groupBy("item_id")
        .agg(count("*").alias("n_documents"), F.min("doc_id").alias("first_doc_id"))
    )
    return lookup(benchmark.select("item_id").distinct(), leaks_df, "item_id").fillna(
        0, "n_documents"
    )


def drop_contaminated(
    contamination_df: DataFrame, max_hit_ratio: float = 0.0
) -> DataFrame:
    """Keep :func:`find_contamination` rows where at most ``max_hit_ratio`` of the words match."""
    return contamination_df.where(col("n_hit") <= col("n_words") * max_hit_ratio)


def remove_spans(
    contamination_df: DataFrame, replacement: str = "[removed]"
) -> DataFrame:
    """Replace each :func:`find_contamination` span with ``replacement``. Clean texts are unchanged.

    The default counts as a separate word, so the words around a span cannot form a new match.
    """

    def redact_text(text: str | None, spans: list[dict]) -> str | None:
        clean_ranges = zip(
            [0, *(s["end"] for s in spans)], [*(s["start"] for s in spans), None]
        )
        return text and replacement.join(text[start:end] for start, end in clean_ranges)

    def redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(redact_text, texts.to_pylist(), spans.to_pylist()), pa.string()
        )

    contaminated_text = when(col("contaminated"), sanitize_text("text"))
    redacted_text = arrow_udf(redact_batch, "string")(contaminated_text, "spans")
    return contamination_df.withColumn("text", coalesce(redacted_text, "text"))
