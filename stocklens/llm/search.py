"""Ranked lexical search using integer BM25 over a segmented inverted index.

Each segment indexes a bounded number of documents, which caps posting list length even for frequent
terms. The index is a plain, query-independent table. A search joins it to the query terms, finds
the top documents per segment with :mod:`stocklens.llm.interval_search`, and ranks them globally.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
)

from stocklens.llm.columns import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    list_array,
    sanitize_text,
    iter_slices,
)
from stocklens.llm.interval_search import MAX_DOCUMENTS, POSITION_BITS, PostingLists
from stocklens.llm.steps import as_table
from stocklens.llm.terms import TermBatch, extract_terms
from stocklens.operators.joins import broadcast_if_small, lookup
from stocklens.session import register_pickle_by_value, get_cpu_parallelism

register_pickle_by_value(__name__)

SEGMENT_BYTES = 16 << 20
QUERY_TERMS_PER_BLOCK = 200_000
SEGMENTS_PER_TASK = 8


@dataclass(frozen=True)
class Bm25:
    """BM25 with integer arithmetic, so scores and ties are reproducible across machines.

    For ``N`` documents with ``L`` terms in total, a term with document frequency ``df`` has weight
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. For a document of length ``n`` with term frequency
    ``tf``, it contributes that weight times its saturation, in millionths. Divisions round down.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def length_norms(
        self, lengths: np.ndarray, n_docs: int, n_terms: int
    ) -> np.ndarray:
        """Compute ``100 - b + b * n * N / L``, using Python integers to avoid 64-bit overflow."""
        scaled = lengths.astype(object) * (self.b_percent * n_docs) // n_terms
        return 100 - self.b_percent + scaled.astype(np.int64)

    def saturation(self, counts: np.ndarray, norms: np.ndarray) -> np.ndarray:
        return 10**9 * counts // (1000 * counts + self.k1_tenths * norms)


def _iter_segments(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[list[tuple]]:
    """Group ``(doc_ids, lengths, terms)`` chunks into segments of about ``max_bytes`` of text."""
    chunks, n_bytes, n_docs = [], 0, 0
    for batch in batches:
        for row_slice in iter_slices(
            batch["text"], min(MAX_SLICE_BYTES, max_bytes), MAX_SLICE_ROWS
        ):
            terms = TermBatch(batch["text"][row_slice])
            chunks.append((batch["doc_id"][row_slice], terms.counts, terms.strings))
            n_bytes = n_bytes + batch["text"][row_slice].nbytes
            n_docs = n_docs + len(terms.counts)
            if n_bytes >= max_bytes or n_docs + MAX_SLICE_ROWS > MAX_DOCUMENTS:
                yield chunks
                chunks, n_bytes, n_docs = [], 0, 0
    if chunks:
        yield chunks


def _build_segment_table(
    segment: int,
    doc_ids: pa.Array,
    lengths: np.ndarray,
    terms: pa.Array,
    postings: tuple,
) -> pa.Table:
    """Build one segment's rows in the layout described in :func:`build_index`.

    ``postings`` holds each term's posting list size, then the concatenated positions and counts.
    """
    sizes, positions, counts = postings
    posting_lists = {
        "segment": np.full(len(sizes), segment),
        "term": terms.cast(pa.string()),
        "n_docs": sizes,
        "places": list_array(sizes, positions.astype(np.int32)),
        "counts": list_array(sizes, counts.astype(np.int32)),
    }
    metadata = {
        "segment": [segment],
        "n_docs": [np.count_nonzero(lengths)],
        "n_terms": [lengths.sum()],
        "doc_ids": list_array([len(doc_ids)], doc_ids),
        "lengths": list_array([len(lengths)], lengths),
    }
    return pa.concat_tables(
        map(pa.table, (posting_lists, metadata)), promote_options="default"
    )


def _invert_segment(segment: int, chunks: list[tuple]) -> list[pa.RecordBatch]:
    doc_ids, lengths, terms = zip(*chunks)
    doc_ids = pa.concat_arrays(doc_ids)
    lengths = np.concatenate(lengths)
    terms = pa.concat_arrays(terms).dictionary_encode()
    keys = terms.indices.to_numpy().astype(np.int64) << POSITION_BITS
    keys, counts = np.unique(
        keys | np.repeat(np.arange(len(lengths)), lengths), return_counts=True
    )
    postings = np.bincount(keys >> POSITION_BITS), keys % MAX_DOCUMENTS, counts
    table = _build_segment_table(segment, doc_ids, lengths, terms.dictionary, postings)
    return table.to_batches(max_chunksize=50_000)


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Build and materialize an inverted index of ``(doc_id, text)`` in one scan, without a shuffle.

    Each ``segment`` has one row per ``term``, with the segment-local positions (``places``) of its
    ``n_docs`` documents and its term frequencies (``counts``). A metadata row with a null term
    stores ``doc_ids`` and ``lengths`` by position, the number of documents with at least one term
    (``n_docs``), and the segment's total term count (``n_terms``).
    """

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, chunks in enumerate(
            _iter_segments(batches, segment_bytes), first_segment
        ):
            yield from _invert_segment(segment, chunks)

    texts = docs.select(
        col("doc_id").alias("doc_id"), sanitize_text("text").alias("text")
    )
    schema = (
        "segment long, term string, n_docs long, places array<int>, counts array<int>, "
        f"n_terms long, doc_ids array<{texts.dtypes[0][1]}>, lengths array<long>"
    )
    return as_table(texts.mapInArrow(index_partition, schema))


def build_incremental_index(
    index: DataFrame, docs: DataFrame, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Build the segments to append to ``index`` so that it also covers ``docs``.

    The index stores no corpus-wide statistics, so existing rows are unchanged and searching the
    union gives the same results as a full rebuild. Re-added documents are not deduplicated.
    """
    next_segment = index.agg(F.max("segment") + 1).first()[0] or 0
    return build_index(docs, segment_bytes).withColumn(
        "segment", col("segment") + next_segment
    )


def _remove_from_segment(rows: pa.Table, gone: pa.Table) -> pa.Table:
    """Delete the documents at the positions in ``gone`` and compact the segment."""
    metadata = rows.filter(rows["term"].is_null())
    term_rows = rows.filter(rows["term"].is_valid())
    lengths = _flatten_to_numpy(metadata["lengths"])
    positions = _flatten_to_numpy(term_rows["places"])
    keep_doc = ~np.isin(np.arange(len(lengths)), gone["place"].to_numpy())
    keep_posting = keep_doc[positions]
    term_idx = np.repeat(np.arange(len(term_rows)), term_rows["n_docs"].to_numpy())
    kept_term_idx, sizes = np.unique(term_idx[keep_posting], return_counts=True)
    postings = (
        sizes,
        np.cumsum(keep_doc)[positions[keep_posting]] - 1,
        _flatten_to_numpy(term_rows["counts"])[keep_posting],
    )
    doc_ids = pc.list_flatten(metadata["doc_ids"]).combine_chunks().filter(keep_doc)
    segment = rows["segment"][0].as_py()
    terms = term_rows["term"].take(kept_term_idx).combine_chunks()
    return _build_segment_table(segment, doc_ids, lengths[keep_doc], terms, postings)


def remove_from_index(index: DataFrame, deleted_docs: DataFrame) -> DataFrame:
    """Return ``index`` without the documents whose ``doc_id`` appears in ``deleted_docs``.

    Their ids and any terms unique to them are dropped, and weights and lengths reflect only the
    remaining documents. No text is needed, and only affected segments are rewritten. A null id
    removes documents with a null id. Duplicate ids, unknown ids and extra columns are ignored.
    """
    metadata = index.where(isnull("term"))
    doc_positions = metadata.select(
        "segment", posexplode("doc_ids").alias("place", "doc_id")
    )
    deletes = as_table(
        lookup(
            doc_positions, deleted_docs.select("doc_id"), "doc_id", "left_semi"
        ).drop("doc_id")
    )
    affected_segments = broadcast_if_small(deletes.select("segment").distinct())
    n_tasks = max(
        get_cpu_parallelism(index.sparkSession),
        affected_segments.count() // SEGMENTS_PER_TASK,
    )
    grouped_index, grouped_deletes = (
        df.repartition(n_tasks, "segment").groupBy("segment")
        for df in (lookup(index, affected_segments, "segment", "left_semi"), deletes)
    )
    rewritten = grouped_index.cogroup(grouped_deletes).applyInArrow(
        _remove_from_segment, index.schema
    )
    return lookup(index, affected_segments, "segment", "left_anti").unionByName(
        rewritten
    )


def _weight_query_terms(
    query_terms: DataFrame, index: DataFrame, n_docs: int, n_blocks: int
) -> DataFrame:
    """Return the IDF ``weight`` and query ids (``items``) per query ``block`` and ``term``."""
    postings = lookup(
        index, broadcast_if_small(query_terms.select("term")), "term", "left_semi"
    )
    idf_ratio = lit(2 * n_docs + 2) / (2 * F.sum("n_docs") + 1)
    weights = postings.groupBy("term").agg(floor(1000 * log(idf_ratio)).alias("weight"))
    block = pmod(F.hash("item_id"), lit(n_blocks)).alias("block")
    items_by_term = query_terms.groupBy(block, "term").agg(
        collect_list(struct("item_id")).alias("items")
    )
    return as_table(
        lookup(items_by_term, weights.where(col("weight") > 0), "term", "inner")
    )


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().astype(np.int64)


def _search_segment(
    rows: pa.Table, k: int, bm25: Bm25, corpus_stats: tuple[int, int]
) -> pa.Table:
    """Return one segment's top ``k`` documents for each query in a block."""
    metadata = rows.filter(rows["term"].is_null())
    postings = rows.filter(rows["term"].is_valid())
    doc_ids = pc.list_flatten(metadata["doc_ids"])
    norms = bm25.length_norms(_flatten_to_numpy(metadata["lengths"]), *corpus_stats)
    sizes = postings["n_docs"].to_numpy()
    positions = _flatten_to_numpy(postings["places"])
    weights = np.repeat(postings["weight"].to_numpy(), sizes)
    impacts = weights * bm25.saturation(
        _flatten_to_numpy(postings["counts"]), norms[positions]
    )
    posting_lists = PostingLists(sizes, positions, impacts)
    tiebreakers = pc.rank(doc_ids).to_numpy()

    items_by_term = postings["items"].combine_chunks()
    query_terms = {
        "item_id": items_by_term.flatten().field(0),
        "list": pc.list_parent_indices(items_by_term),
    }
    queries = (
        pa.table(query_terms)
        .group_by("item_id", use_threads=False)
        .aggregate([("list", "list")])
    )
    hits = [np.empty((3, 0), np.int64)]
    for i, term_idx in enumerate(queries["list_list"]):
        positions, scores = posting_lists.best(
            term_idx.values.to_numpy(), k, tiebreakers
        )
        hits.append([np.full(len(positions), i), positions, scores])
    query_idx, positions, scores = np.hstack(hits)
    columns = [queries["item_id"].take(query_idx), doc_ids.take(positions), scores]
    return pa.table(columns, ["item_id", "doc_id", "score"])


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    terms_per_block: int = QUERY_TERMS_PER_BLOCK,
) -> DataFrame:
    """Find the top ``k`` documents in a :func:`build_index` index per ``(item_id, text)`` query.

    Returns ``item_id``, 1-based ``rank``, ``doc_id`` and ``score``, identical to exhaustive
    scoring. Query terms are deduplicated, and only positive scores are ranked. Ties are broken by
    ascending ``doc_id``, nulls last. Queries are joined to segments in blocks of about
    ``terms_per_block`` terms, so the number of queries is unbounded.

    Null or empty texts have no terms: such queries return no rows, and such documents are excluded
    from results and corpus statistics. Texts are never truncated. Duplicate document rows are
    ranked separately, while rows that share an ``item_id``, including null, form a single query.
    If either input is empty, the result is empty. Extra columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    term = explode(array_distinct(extract_terms("text"))).alias("term")
    query_terms = as_table(
        queries.select(col("item_id").alias("item_id"), term).distinct()
    )
    n_blocks = query_terms.count() // terms_per_block + 1
    metadata = index.where(isnull("term"))
    sums = (greatest(F.sum(name), lit(1)) for name in ("n_docs", "n_terms"))
    n_segments, n_docs, n_terms = metadata.agg(count("*"), *sums).first()

    def search_segment(rows: pa.Table) -> pa.Table:
        return _search_segment(rows, k, bm25, (n_docs, n_terms))

    weighted_terms = broadcast_if_small(
        _weight_query_terms(query_terms, index, n_docs, n_blocks)
    )
    blocks = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
    n_tasks = max(
        get_cpu_parallelism(index.sparkSession),
        n_segments * n_blocks // SEGMENTS_PER_TASK,
    )
    schema = (
        f"item_id {query_terms.dtypes[0][1]}, doc_id {_doc_id_type(index)}, score long"
    )
    rank_window = Window.partitionBy("item_id").orderBy(
        desc("score"), asc_nulls_last("doc_id")
    )
    return (
        lookup(
            index.drop("n_terms", "doc_ids", "lengths"), weighted_terms, "term", "inner"
        )
        .unionByName(metadata.select("segment", "doc_ids", "lengths", blocks), True)
        .repartition(n_tasks, "segment", "block")
        .groupBy("segment", "block")
        .applyInArrow(search_segment, schema)
        .select(
            "item_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .where(col("rank") <= k)
    )


def _doc_id_type(index: DataFrame) -> str:
    return index.schema["doc_ids"].dataType.elementType.simpleString()
