"""Build hash-partitioned, corpus-wide n-gram count tables and join the counts back to texts.

One row per n-gram would shuffle many times the size of the corpus. Instead, texts are packed into
*blocks* of a few megabytes, and each block's distinct n-grams into *chunks*: one row per block and
hash range (*shard*). N-grams are pre-aggregated within each block, which limits skew: even the most
frequent n-gram adds at most one entry per block to its shard.

Count tables store arrays that SQL can explode. Chunks are only intermediate data, so they encode
their 64-bit integers as binary, which Spark copies in bulk rather than converting per element.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id

from stocklens.llm.columns import iter_slices
from stocklens.llm.steps import checkpoint_step, as_table
from stocklens.session import register_pickle_by_value, get_cpu_parallelism

register_pickle_by_value(__name__)

BLOCK_BYTES = 4 << 20
WORDS_PER_SHARD = 1_000_000
SHARDS_PER_TASK = 8

# Maps texts to the 64-bit hashes of their n-grams, one per occurrence to be counted.
NgramExtractor = Callable[[pa.Array], np.ndarray]


@dataclass(frozen=True)
class Blocks:
    """A checkpointed table of ``block`` IDs and their compressed rows, plus its word count."""

    table: DataFrame
    n_words: int


def pack_blocks(rows: DataFrame) -> Blocks:
    """Pack rows into compressed blocks. ``text`` must not be null.

    Checkpointing keeps the assignment of rows to blocks stable.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(
            compression=pa.Codec("zstd", 3), use_threads=False
        )
        for batch in batches:
            for row_slice in iter_slices(batch["text"], BLOCK_BYTES, len(batch)):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
                    stream.write_batch(batch[row_slice])
                tokens = pc.ascii_split_whitespace(batch["text"][row_slice]).flatten()
                n_words = np.count_nonzero(pc.binary_length(tokens))
                yield pa.record_batch(
                    {"n_words": [n_words], "rows": [sink.getvalue().to_pybytes()]}
                )

    packed = rows.mapInArrow(pack_batches, "n_words long, rows binary")
    table = checkpoint_step(packed.withColumn("block", monotonically_increasing_id()))
    return Blocks(
        table.select("block", "rows"), table.agg(F.sum("n_words")).first()[0] or 0
    )


def _unpack_block(rows: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows.as_py()).read_next_batch()


def _flatten_to_numpy(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _pack_int64(sizes: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Pack ``values`` into a binary array whose element ``i`` holds the next ``sizes[i]`` int64s."""
    offsets = pa.array(8 * np.append(0, np.cumsum(sizes)), pa.int32()).buffers()[1]
    data = pa.py_buffer(values.astype("<i8", copy=False))
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, offsets, data])


def _unpack_int64(packed: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), "<i8")


def explode_ngrams(
    blocks: Blocks, extractor: NgramExtractor, n_shards: int
) -> DataFrame:
    """Return ``(block, shard, ngrams, counts)`` chunks. Hashes ascend within and across shards."""

    def explode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, rows in zip(batch["block"], batch["rows"]):
                ngrams, counts = np.unique(
                    extractor(_unpack_block(rows)["text"]), return_counts=True
                )
                shard_ids = (((ngrams >> 32) + 2**31) * n_shards) >> 32
                shards, sizes = np.unique(shard_ids, return_counts=True)
                keys = {"block": pa.repeat(block_id, len(shards)), "shard": shards}
                payload = {
                    "ngrams": _pack_int64(sizes, ngrams),
                    "counts": _pack_int64(sizes, counts),
                }
                yield pa.record_batch(keys | payload)

    schema = "block long, shard long, ngrams binary, counts binary"
    n_partitions = max(
        n_shards // SHARDS_PER_TASK, get_cpu_parallelism(blocks.table.sparkSession)
    )
    return blocks.table.mapInArrow(explode_batches, schema).repartition(
        n_partitions, "shard"
    )


def build_count_table(chunks: DataFrame, min_count: int = 1) -> DataFrame:
    """Sum n-gram counts across blocks into one ``(shard, ngrams, counts)`` row per shard."""

    def sum_counts(shard: pa.Table) -> pa.Table:
        codes, ngrams = pd.factorize(_unpack_int64(shard["ngrams"]))
        counts = np.bincount(codes, _unpack_int64(shard["counts"])).astype(np.int64)
        is_frequent = counts >= min_count
        totals = {"ngrams": [ngrams[is_frequent]], "counts": [counts[is_frequent]]}
        return pa.table({"shard": shard["shard"][:1]} | totals)

    schema = "shard long, ngrams array<long>, counts array<long>"
    return chunks.groupBy("shard").applyInArrow(sum_counts, schema)


def join_counts(chunks: DataFrame, count_table: DataFrame) -> DataFrame:
    """Left-join n-grams to a count table, returning ``(block, shard, counts)``; 0 if unmatched."""

    def lookup_counts(left: pa.Table, right: pa.Table) -> pa.Table:
        indices = pd.Index(_flatten_to_numpy(right["ngrams"])).get_indexer(
            _unpack_int64(left["ngrams"])
        )
        counts = np.append(_flatten_to_numpy(right["counts"]), 0)[indices]
        sizes = pc.binary_length(left["ngrams"]).to_numpy() // 8
        return left.select(["block", "shard"]).append_column(
            "counts", _pack_int64(sizes, counts)
        )

    cogrouped = (
        chunks.toDF(*chunks.columns)
        .groupBy("shard")
        .cogroup(count_table.groupBy("shard"))
    )
    return cogrouped.applyInArrow(
        lookup_counts, "block long, shard long, counts binary"
    )


def compute_corpus_counts(
    blocks: Blocks, extractor: NgramExtractor, corpus: Blocks | None = None
) -> DataFrame:
    """Materialize the counts of each block's n-grams in ``corpus``, which defaults to ``blocks``.

    Without a separate corpus, singleton n-grams are pruned from the count table and returned as 0.
    They make up most n-grams and need no entry, since the block that looks one up contains its only
    occurrence.
    """
    n_words = max(blocks.n_words, corpus.n_words if corpus else 0)
    n_shards = max(
        n_words // WORDS_PER_SHARD, get_cpu_parallelism(blocks.table.sparkSession)
    )
    chunks = explode_ngrams(blocks, extractor, n_shards)
    if corpus:
        count_table = build_count_table(explode_ngrams(corpus, extractor, n_shards))
    else:
        count_table = build_count_table(chunks, min_count=2)
    return as_table(join_counts(chunks, count_table))


def expand_counts(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Map the ``counts`` of a block's sorted distinct n-grams to each occurrence in ``ngrams``."""
    return counts[np.unique(ngrams, return_inverse=True)[1]]


def map_blocks(
    blocks: Blocks,
    count_dfs: list[DataFrame],
    func: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block's rows and its counts from each of ``count_dfs``.

    ``count_dfs`` holds results of :func:`compute_corpus_counts`.
    """
    n_parts = len(count_dfs)

    def process_block(block: pa.Table, chunks: pa.Table) -> pa.Table:
        chunks = chunks.sort_by("shard")
        parts = [
            chunks["counts"].filter(pc.equal(chunks["part"], i)) for i in range(n_parts)
        ]
        return func(
            _unpack_block(block["rows"][0]), [_unpack_int64(part) for part in parts]
        )

    tagged_dfs = (df.withColumn("part", lit(i)) for i, df in enumerate(count_dfs))
    chunks = reduce(DataFrame.unionByName, tagged_dfs)
    cogrouped = blocks.table.groupBy("block").cogroup(chunks.groupBy("block"))
    return cogrouped.applyInArrow(process_block, schema)
