"""Language identification with hyperdimensional profiles.

Each letter maps to a random vector of +1 and -1. An n-gram vector binds its letters: each letter
vector is rotated by its position in the n-gram, and the results are multiplied elementwise. A
text's profile is the sum of its n-gram vectors, and a language's prototype is the sum of the
profiles of its texts. A text is assigned to the prototype with the highest cosine similarity
(Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from hashlib import shake_128
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    isnotnull,
    length,
    percentile,
    posexplode,
)

from stocklens.llm.columns import (
    MAX_SLICE_BYTES,
    MAX_SLICE_ROWS,
    apply_text_udf,
    sanitize_text,
    iter_slices,
    struct_array,
    with_struct_fields,
)
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
NGRAMS_PER_PRODUCT = 2048

# A text's length bucket is the bit length of its distinct n-gram count.
MIN_TEXTS_PER_BUCKET = 5
SCORE_BINS = 100
MIN_MEDIAN_SCORE_RATIO = 0.5

PREDICTION_TYPE = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
SIZED_PREDICTION_TYPE = pa.struct([*PREDICTION_TYPE, ("size", pa.int64())])


def _encode_letters(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Encode texts as lowercase letters with a single space around each word.

    Returns the alphabet (space first), each symbol's alphabet index, and each symbol's text index.
    """
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    unique_code_points = np.flatnonzero(np.bincount(code_points))
    normalized = [
        c.lower()[0] if c.isalpha() else " " for c in map(chr, unique_code_points)
    ]
    alphabet, indexes = np.unique(normalized, return_inverse=True)
    symbol_lookup = np.zeros(unique_code_points[-1] + 1, np.int32)
    symbol_lookup[unique_code_points] = indexes

    symbols = symbol_lookup[code_points]
    text_ids = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    keep_mask = np.append(
        True, ((symbols[1:] | symbols[:-1]) > 0) | (text_ids[1:] != text_ids[:-1])
    )
    return alphabet.tolist(), symbols[keep_mask], text_ids[keep_mask]


@dataclass(frozen=True)
class TextVectorizer:
    """Converts texts to vectors. Letter vectors are derived from a hash, so any script is supported."""

    dimensions: int = 2048
    n: int = 3
    seed: int = 0

    def letter_bits(self, letters: list[str]) -> np.ndarray:
        """Return one row of pseudorandom bits per letter, where 0 encodes +1 and 1 encodes -1."""
        n_bytes = -(-self.dimensions // 8)
        digests = b"".join(
            shake_128(f"{self.seed}:{c}".encode()).digest(n_bytes) for c in letters
        )
        packed = np.frombuffer(digests, np.uint8).reshape(-1, n_bytes)
        return np.unpackbits(packed, axis=1, count=self.dimensions)

    def _bind(self, alphabet: list[str], ngrams: np.ndarray) -> np.ndarray:
        """Compute the n-gram vector for each row of letter indexes, using XOR to multiply signs."""
        packed = 0
        for position in range(self.n):
            letter_ids, indexes = np.unique(ngrams[:, position], return_inverse=True)
            bits = self.letter_bits([alphabet[index] for index in letter_ids])
            packed = (
                packed
                ^ np.packbits(np.roll(bits, self.n - 1 - position, axis=1), axis=1)[
                    indexes
                ]
            )
        bits = np.unpackbits(packed, axis=1, count=self.dimensions).view(np.int8)
        return (1 - 2 * bits).astype(np.float32)

    def profiles(self, texts: pa.Array, groups: np.ndarray | None = None) -> np.ndarray:
        """Return one profile per text, or their sum per group given a 0/1 group-by-text matrix.

        Each n-gram is weighted by the bit length of its count, so repeated words cannot dominate.
        Profiles are integer-valued, so their sum does not depend on the order of addition.
        """
        return self.profiles_and_sizes(texts, groups)[0]

    def profiles_and_sizes(
        self, texts: pa.Array, groups: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the :meth:`profiles` and the number of distinct n-grams in each text."""
        alphabet, symbols, text_ids = _encode_letters(texts)
        n_windows = max(len(symbols) - self.n + 1, 0)
        keys = np.zeros(n_windows, np.int64)
        for position in range(self.n):
            keys = keys * (len(alphabet) | 1) + symbols[position : position + n_windows]
        starts = np.flatnonzero(text_ids[:n_windows] == text_ids[self.n - 1 :])
        ngram_ids, unique_keys = pd.factorize(keys[starts])
        start_by_ngram = np.empty(len(unique_keys), np.int64)
        start_by_ngram[ngram_ids] = starts
        flat_indexes, counts = np.unique(
            ngram_ids * len(texts) + text_ids[starts], return_counts=True
        )
        log_counts = np.frexp(counts)[1].astype(np.float32)

        # The flat indexes are sorted by n-gram, so each matrix product reads one contiguous slice.
        vectors = np.zeros((len(texts if groups is None else groups), self.dimensions))
        for chunk_start in range(0, len(unique_keys), NGRAMS_PER_PRODUCT):
            positions = start_by_ngram[
                chunk_start : chunk_start + NGRAMS_PER_PRODUCT, None
            ] + np.arange(self.n)
            weights = np.zeros(len(positions) * len(texts), np.float32)
            offset = chunk_start * len(texts)
            chunk = slice(
                *np.searchsorted(flat_indexes, [offset, offset + len(weights)])
            )
            weights[flat_indexes[chunk] - offset] = log_counts[chunk]
            weights = weights.reshape(len(positions), -1).T
            weights = weights if groups is None else groups.astype(np.float32) @ weights
            vectors += weights @ self._bind(alphabet, symbols[positions])
        return vectors, np.bincount(flat_indexes % len(texts), minlength=len(texts))


@dataclass(frozen=True)
class LanguageModel:
    """Language prototypes, sorted by language name, and their median scores per length bucket."""

    profiler: TextVectorizer
    languages: tuple[str, ...]
    prototypes: np.ndarray
    usual_scores: dict[tuple[str | None, int], float] = field(default_factory=dict)

    @property
    def chance_score(self) -> float:
        """Three standard deviations of the cosine similarity between vectors that share no n-gram."""
        return 3 / self.profiler.dimensions**0.5

    def _usual_score(self, language: str, bucket: int) -> float:
        """Return the language's median score, falling back to all languages, then lower buckets."""
        keys = (
            (name, candidate)
            for candidate in range(bucket, 0, -1)
            for name in (language, None)
        )
        return next(
            (self.usual_scores[key] for key in keys if key in self.usual_scores), 0.0
        )

    def least_score(self, language: str, size: int) -> float:
        """Return the threshold for ``size`` distinct n-grams, interpolated between bucket midpoints."""
        bucket, fraction = divmod(log2(max(size, 1)) + 0.5, 1)
        lower, upper = (
            self._usual_score(language, int(bucket) + offset) for offset in (0, 1)
        )
        return max(
            MIN_MEDIAN_SCORE_RATIO * (lower + fraction * (upper - lower)),
            self.chance_score,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest language and its cosine similarity for each text."""
        predictions = self.rate(texts)
        return struct_array(
            PREDICTION_TYPE,
            **{name: predictions.field(name) for name in PREDICTION_TYPE.names},
        )

    def rate(self, texts: pa.Array) -> pa.StructArray:
        """Return the prediction and the number of distinct n-grams for each text."""
        sizes = np.zeros(len(texts), np.int64)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            profiles, sizes = self.profiler.profiles_and_sizes(texts)
            norms = np.sqrt(np.einsum("ij,ij->i", profiles, profiles))
            has_ngrams = norms > 0
            norm_products = np.outer(
                norms[has_ngrams], np.linalg.norm(self.prototypes, axis=1)
            )
            cosines = (profiles @ self.prototypes.T)[has_ngrams] / norm_products
            labels[has_ngrams] = np.array(self.languages, object)[
                cosines.argmax(axis=1)
            ]
            scores[has_ngrams] = cosines.max(axis=1).clip(0, 1)
        return struct_array(
            SIZED_PREDICTION_TYPE, lang_pred=labels, score=scores, size=sizes
        )


def fit_prototypes(
    train_df: DataFrame, vectorizer: TextVectorizer = TextVectorizer()
) -> LanguageModel:
    """Fit one prototype per ``lang`` by summing the profiles of its ``text`` values.

    Rows with a null language or no letters are ignored, and duplicate rows count each time.
    Each task pre-aggregates its own rows, so a dominant language does not cause skew. More than
    ``MAX_LANGUAGES`` languages raise ``ValueError``, which bounds the data collected to the driver
    and sent to the tasks.
    """

    def sum_partition_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(int)
        for batch in batches:
            for row_slice in iter_slices(
                batch["text"], MAX_SLICE_BYTES, MAX_SLICE_ROWS
            ):
                labels = batch["lang"][row_slice].dictionary_encode()
                groups = (
                    np.arange(len(labels.dictionary))[:, None]
                    == labels.indices.to_numpy()
                )
                partial_sums = vectorizer.profiles(
                    batch["text"][row_slice], groups
                ).astype(np.int64)
                for lang, vector in zip(labels.dictionary.to_pylist(), partial_sums):
                    sums[lang] += vector
        for lang, vector in sums.items():
            yield pa.record_batch({"lang": [lang], "vector": [vector]})

    max_rows = MAX_LANGUAGES * vectorizer.dimensions
    totals = (
        train_df.where(isnotnull("lang"))
        .select(
            col("lang").cast("string").alias("lang"),
            sanitize_text("text").alias("text"),
        )
        .mapInArrow(sum_partition_profiles, "lang string, vector array<long>")
        .select("lang", posexplode("vector").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_rows + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if len(totals) > max_rows:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    prototypes = (
        totals["value"].to_numpy().reshape(-1, vectorizer.dimensions).astype(np.float64)
    )
    languages = totals["lang"].to_numpy()[:: vectorizer.dimensions]
    is_nonzero = prototypes.any(axis=1)
    return LanguageModel(
        vectorizer, tuple(languages[is_nonzero]), prototypes[is_nonzero]
    )


def fit_language_model(
    train_df: DataFrame, vectorizer: TextVectorizer = TextVectorizer()
) -> LanguageModel:
    """Run :func:`fit_prototypes` and add the median training score per language and length bucket.

    Duplicates of a text say nothing about how other texts score, so each median requires
    ``MIN_TEXTS_PER_BUCKET`` distinct scores.
    """
    model = fit_prototypes(train_df, vectorizer)
    texts = train_df.where(isnotnull("lang")).select("text")
    score_bin = floor(col("score") * SCORE_BINS)
    medians = (
        with_struct_fields(
            texts,
            apply_text_udf(model.rate, SIZED_PREDICTION_TYPE, "text"),
            SIZED_PREDICTION_TYPE,
        )
        .groupBy("lang_pred", length(F.bin("size")).alias("band"), "score")
        .count()
        .rollup("band", "lang_pred")
        .agg(
            percentile(score_bin, 0.5, col("count")).alias("median"),
            count("*").alias("n"),
        )
        .where(col("n") >= MIN_TEXTS_PER_BUCKET)
        .collect()
    )
    median_scores = {
        (row.lang_pred, row.band): row.median / SCORE_BINS
        for row in medians
        if row.band
    }
    return replace(model, usual_scores=median_scores)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score``, a cosine similarity from 0 to 1. Only ``text`` is read.

    Texts that are null, empty or have no letters get ``und`` with a score of 0, as do all texts if
    the model has no languages. Ties go to the language that sorts first.
    Long texts, duplicate rows, empty tables and other columns follow the package conventions.
    """
    return with_struct_fields(
        docs, apply_text_udf(model.predict, PREDICTION_TYPE, "text"), PREDICTION_TYPE
    )


def filter_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of :func:`identify_language` that meet their language's score threshold.

    A text must reach half the median score for its length and score above chance. This drops texts
    without letters, as well as gibberish and unseen languages unless the text is very short or the
    language is closely related to a known one. A model with no languages has no basis for
    rejection, so it keeps every text that contains a letter.
    """
    if not model.languages:
        return identify_language(docs, model).where(
            sanitize_text("text").rlike(r"\p{L}")
        )

    def predict_if_known(texts: pa.Array) -> pa.StructArray:
        labels, scores, sizes = map(np.asarray, model.rate(texts).flatten())
        labels = np.where(
            scores >= list(map(model.least_score, labels, sizes)), labels, None
        )
        return struct_array(PREDICTION_TYPE, lang_pred=labels, score=scores)

    predictions = with_struct_fields(
        docs, apply_text_udf(predict_if_known, PREDICTION_TYPE, "text"), PREDICTION_TYPE
    )
    return predictions.where(isnotnull("lang_pred"))
