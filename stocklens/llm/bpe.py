"""Encode text to token ids and decode it back, using a byte-level BPE tokenizer file (JSON)."""

import json
import re
from array import array
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, make_valid_utf8

from stocklens.llm.bpe_merges import BpeMerger
from stocklens.llm.bpe_words import PreTokenizer
from stocklens.llm.columns import (
    MAX_SLICE_ROWS,
    broadcast_model,
    list_array,
    apply_text_udf,
    struct_array,
    with_struct_fields,
)
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_CACHED_WORDS = 1 << 19
MAX_CACHED_WORD_LENGTH = 48

# Tokenizer files map printable bytes to themselves and the rest to code points from U+0100 upward.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
CHAR_TO_BYTE = {chr(byte): byte for byte in PRINTABLE_BYTES} | {
    chr(0x100 + index): byte
    for index, byte in enumerate(sorted(set(range(256)) - set(PRINTABLE_BYTES)))
}

ENCODED_TYPE = pa.struct(
    [("token_ids", pa.list_(pa.int32())), ("n_tokens", pa.int64())]
)


class WordCache(dict):
    """Cache of packed token ids for recent words, bounded by entry count and word length."""

    def __init__(self, merger: BpeMerger, word_end: int):
        self.merger, self.word_end = merger, word_end

    def __missing__(self, word: str) -> bytes:
        word_bytes = word.encode()
        symbols = word_bytes[:-1].decode("latin-1") + chr(
            word_bytes[-1] + self.word_end
        )
        ids = array("i", self.merger.encode(symbols)).tobytes()
        if len(word_bytes) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= MAX_CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


def _pack_token_ids(id_lists: pa.ListArray) -> list[bytes]:
    return [ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists]


class Encoder:
    """BPE encoder. Symbols are bytes, offset by 256 at word ends if the tokenizer marks them."""

    def __init__(self, spec: dict):
        model = spec["model"]
        vocabulary = spec["model"]["vocab"]
        unsupported = [
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "ignore_merges")
        ]
        for token in spec["added_tokens"]:
            unsupported += [token["single_word"], token["lstrip"], token["rstrip"]]
            unsupported += [token["normalized"] and spec["normalizer"]]
        if "merges" not in model or any(unsupported):
            raise ValueError(
                "only plain BPE models with literal special tokens are supported"
            )

        suffix = model.get("end_of_word_suffix") or ""
        word_end = 256 if suffix else 0
        symbols = {chr(byte): vocabulary[c] for c, byte in CHAR_TO_BYTE.items()}
        symbols |= {
            chr(byte + word_end): vocabulary[c + suffix]
            for c, byte in CHAR_TO_BYTE.items()
        }
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        self.words = WordCache(BpeMerger(symbols, merges), word_end)
        self.splitter = PreTokenizer(spec)

        self.specials = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self.specials, key=len, reverse=True))
        self.around_specials = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

    def _encode_text(self, text: str) -> array:
        ids = array("i")
        for segment in self.around_specials.split(text):
            if segment in self.specials:
                ids.append(self.specials[segment])
            else:
                ids.frombytes(
                    b"".join(map(self.words.__getitem__, self.splitter.split(segment)))
                )
        return ids

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids and token count for each text."""
        encoded = [self._encode_text(text) for text in texts.to_pylist()]
        lengths = [len(ids) for ids in encoded]
        ids = np.frombuffer(b"".join(encoded), np.int32)
        return struct_array(
            ENCODED_TYPE, token_ids=list_array(lengths, ids), n_tokens=lengths
        )


class Decoder:
    """BPE decoder backed by a contiguous buffer of token bytes and an offset table."""

    def __init__(self, spec: dict):
        decoder_type = spec["decoder"] and spec["decoder"]["type"]
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder_type}")
        # With no decoder configured, tokens are emitted verbatim, separated by spaces.
        self.separator = b"" if decoder_type else b" "
        bytes_by_id = {
            token_id: (
                bytes(map(CHAR_TO_BYTE.get, token_text))
                if decoder_type
                else token_text.encode()
            )
            for token_text, token_id in spec["model"]["vocab"].items()
        }
        bytes_by_id |= {
            token["id"]: token["content"].encode() for token in spec["added_tokens"]
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
        ]
        self.buffer = np.frombuffer(b"".join(token_bytes), np.uint8)
        self.offsets = np.cumsum([0, *map(len, token_bytes)], dtype=np.int32)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to UTF-8 bytes."""
        vocab_size = len(self.offsets) - 1
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.buffer)]
        token_bytes = pa.Array.from_buffers(pa.binary(), vocab_size, buffers)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < vocab_size)
        lengths = np.bincount(
            pc.list_parent_indices(id_lists).to_numpy()[is_valid],
            minlength=len(id_lists),
        )
        return pc.binary_join(
            list_array(lengths, token_bytes.take(ids[is_valid])), self.separator
        )


def load_tokenizer(path: str | Path) -> tuple[Encoder, Decoder]:
    """Load a tokenizer file on the driver. The vocabulary size bounds what is sent to executors."""
    spec = json.loads(Path(path).read_text("utf-8"))
    return Encoder(spec), Decoder(spec)


def encode_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize ``text`` and add ``token_ids`` and ``n_tokens`` columns, without a shuffle.

    No special tokens are inserted, but those present in the text map to their ids. Null and empty
    texts yield no tokens, and nothing is truncated. Overlapping matches of a merge resolve to the
    leftmost one. Duplicate rows, empty DataFrames and other columns follow the package conventions.
    """
    broadcast = broadcast_model(docs.sparkSession, encoder)
    encoded = apply_text_udf(
        lambda texts: broadcast.value.encode(texts), ENCODED_TYPE, "text"
    )
    return with_struct_fields(docs, encoded, ENCODED_TYPE)


def decode_token_ids(ids: Column | str, decoder: Decoder) -> Column:
    """Decode an array of token ids to text. A null array decodes to an empty string.

    Null and unknown ids are skipped, and invalid UTF-8 becomes the replacement character.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for start in range(0, len(id_lists), MAX_SLICE_ROWS):
                yield decoder.decode(id_lists[start : start + MAX_SLICE_ROWS])

    utf8 = arrow_udf(decode_batches, "binary")(
        coalesce(ids, F.array().cast("array<int>"))
    )
    return make_valid_utf8(utf8.cast("string"))


def encode_and_decode(
    docs: DataFrame, encoder: Encoder, decoder: Decoder, packed: bool = False
) -> DataFrame:
    """Combine :func:`encode_documents` and :func:`decode_token_ids` in a single Python UDF pass.

    If ``packed`` is set, ``token_ids`` is binary: little-endian 32-bit integers, as stored in token
    files. Edge cases are handled as in those two functions.
    """
    ids_field = (
        pa.field("token_ids", pa.binary())
        if packed
        else ENCODED_TYPE.field("token_ids")
    )
    schema = pa.struct(
        [ids_field, ENCODED_TYPE.field("n_tokens"), ("decoded", pa.binary())]
    )
    broadcast = broadcast_model(docs.sparkSession, (encoder, decoder))

    def round_trip(texts: pa.Array) -> pa.StructArray:
        encoder, decoder = broadcast.value
        ids, n_tokens = encoder.encode(texts).flatten()
        output_ids = _pack_token_ids(ids) if packed else ids
        return struct_array(
            schema, token_ids=output_ids, n_tokens=n_tokens, decoded=decoder.decode(ids)
        )

    result_df = with_struct_fields(
        docs, apply_text_udf(round_trip, schema, "text"), schema
    )
    return result_df.withColumn(
        "decoded", make_valid_utf8(col("decoded").cast("string"))
    )
