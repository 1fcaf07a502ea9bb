"""Word segmentation of concatenated names such as "cheappills".

Words are assumed independent under a unigram model, and the Viterbi algorithm finds the
minimum-cost segmentation. The model stays in a DataFrame, so it can be of any size: each name is
joined only with the words that occur in it.
"""

from collections.abc import Iterable
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from stocklens.llm.columns import literal_table, sanitize_text
from stocklens.llm.steps import as_table
from stocklens.operators.joins import lookup
from stocklens.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum length of the word prefix used as the join key. Full words are compared after the join.
STEM_LETTERS = 24

# Costs are negative log probabilities. One word in 10,000 is assumed to be out of vocabulary (OOV),
# with uniformly random letters. Caller-supplied words get at least that probability.
RARE_WORD_COST = log(10_000)
LETTER_COST = log(26)


def extract_letter_runs(text: Column) -> Column:
    """Extract lowercased runs of consecutive letters, with no length limit."""
    return regexp_extract_all(lower(text), lit(r"\p{L}++"), 0)


def compute_word_costs(texts: DataFrame, extra_words: Iterable[str] = ()) -> DataFrame:
    """Build a unigram model ``(word, cost)`` from word counts over the whole ``text`` column."""
    words = texts.select(
        explode(extract_letter_runs(sanitize_text("text"))).alias("word")
    )
    extra_words_df = literal_table(
        texts.sparkSession, [(word,) for word in extra_words], "word"
    )
    counts = as_table(
        words.withColumn("extra", lit(False))
        .union(extra_words_df.withColumn("extra", lit(True)))
        .groupBy("word")
        .agg(count("*").alias("count"), F.max("extra").alias("extra"))
    )
    cost = F.log((counts.agg(F.sum("count")).first()[0] or 1) / col("count"))
    cost = least(cost, when(col("extra"), RARE_WORD_COST))
    return counts.select("word", cost.alias("cost"))


def cheapest_split(name: str, costs: dict[str, float]) -> list[str]:
    """Return the minimum-cost segmentation of ``name``, preferring a longer last word on ties.

    OOV words have a constant cost per letter, so the ranking of their start positions does not
    depend on the end position. Tracking only the top-ranked starts keeps the running time linear
    in the length of the name.
    """

    def score_split(start: int, end: int, known: dict[int, float]) -> tuple[float, int]:
        cost = known.get(start, RARE_WORD_COST + LETTER_COST * (end - start))
        return best[start][0] + cost, start

    lengths, best, top_starts = {len(word) for word in costs}, [(0.0, 0)], [(0.0, 0)]
    for end in range(1, len(name) + 1):
        suffixes = ((end - n, name[end - n : end]) for n in lengths if n <= end)
        known = {start: costs[word] for start, word in suffixes if word in costs}
        oov_starts = [start for _, start in top_starts if start not in known][:1]
        best.append(
            min(score_split(start, end, known) for start in [*known, *oov_starts])
        )
        top_starts = sorted([*top_starts, (best[end][0] - LETTER_COST * end, end)])[
            : len(lengths) + 1
        ]
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def _segment_batch(names: pa.Array, known: pa.Array) -> pa.Array:
    costs = (
        {entry["word"]: entry["cost"] for entry in entries}
        for entries in known.to_pylist()
    )
    return pa.array(
        map(cheapest_split, names.to_pylist(), costs), pa.list_(pa.string())
    )


def segment_names(names: DataFrame, costs: DataFrame) -> DataFrame:
    """Segment each distinct ``name`` (letters only) and return one ``(name, words)`` row for it."""
    # Key substrings by a hash instead of the full name. A collision only fetches a few unused words.
    names = names.select("name").distinct().withColumn("key", xxhash64("name"))
    windows = regexp_extract_all("name", lit(f"(?=(.{{1,{STEM_LETTERS}}}))."), 1)
    substrings = (
        names.select("key", explode(array_distinct(windows)).alias("ahead"))
        .withColumn("length", explode(sequence(lit(1), length("ahead"))))
        .select("key", left("ahead", "length").alias("stem"))
    )
    word_prefixes = costs.withColumn("stem", left("word", lit(STEM_LETTERS)))
    known_words = collect_set(struct("word", "cost")).alias("known")
    candidate_words = (
        lookup(substrings, word_prefixes, "stem", "inner")
        .groupBy("key")
        .agg(known_words)
    )
    words = arrow_udf(_segment_batch, "array<string>")(
        "name", coalesce("known", array())
    )
    return names.join(candidate_words, "key", "left").select(
        "name", words.alias("words")
    )
