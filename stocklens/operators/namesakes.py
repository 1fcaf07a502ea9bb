"""Fuzzy matching of likely duplicate products, whose names are within an edit distance of two.

The shorter of two names is split into segments. Two edits affect at most two segments, so the
remaining text also appears in the longer name, shifted by at most the edit distance. Each choice of
two segments therefore yields a blocking signature. Names are joined on signature, and Levenshtein
distance is computed only for those candidate pairs. Blocking misses no matches, and identical names
are deduplicated beforehand.
"""

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    greatest,
    least,
    levenshtein,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    size,
    struct,
    substr,
    transform,
    xxhash64,
)

from stocklens.operators.components import contract_to_stars
from stocklens.operators.joins import lookup
from stocklens.session import register_pickle_by_value, get_cpu_parallelism
from stocklens.sources.workspace import checkpointed

register_pickle_by_value(__name__)

MAX_EDIT_DISTANCE = 2

# (Length difference between two names, shift of the text between the two edited segments).
ALIGNMENTS = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 1)]
# Segment boundaries as offsets from either end of a name. Long names mostly differ near the ends
# and share standard wording in between, so segments start short and double towards the middle.
SEGMENT_BOUNDARIES = [0, 3, 6, 9, *(12 << exponent for exponent in range(24))]


def name_key(name: Column | str) -> Column:
    """Normalise a name to unaccented lowercase letters and digits, or null if nothing remains."""

    def normalise_nfd(names: pa.Array) -> pa.Array:
        normalised = (
            text and unicodedata.normalize("NFD", text.lower())
            for text in names.to_pylist()
        )
        return pa.array(normalised, pa.string())

    cleaned = regexp_replace(
        arrow_udf(normalise_nfd, "string")(name), r"[^\p{L}0-9]+", ""
    )
    return nullif(cleaned, lit(""))


def _blocking_signatures(
    spellings: DataFrame, alignments: list[tuple[int, int]]
) -> DataFrame:
    """Generate the signatures of each spelling's equal-length or shorter matches, per alignment."""
    length_diff = col("alignment")[0]
    shift = col("alignment")[1]
    length = col("length")
    first = col("first")
    second = col("second")
    left_bounds = F.filter(lit(SEGMENT_BOUNDARIES), lambda bound: 2 * bound < length)
    right_bounds = reverse(transform(left_bounds, lambda bound: length - bound))
    n_segments = size("cuts") - 1

    def slice_segments(start: Column, stop: Column, offset: Column) -> Column:
        start = get("cuts", start)
        stop = get("cuts", stop)
        return substr("name_key", start + offset + 1, stop - start)

    unedited = [
        slice_segments(lit(0), first, lit(0)),
        slice_segments(first + 1, second, shift),
        slice_segments(second + 1, n_segments, length_diff),
    ]
    return (
        spellings.withColumn("alignment", explode(lit([*map(list, alignments)])))
        .withColumn("length", F.length("name_key") - length_diff)
        .where(length > 0)
        .withColumn(
            "cuts", concat(left_bounds, array((length / 2).cast("int")), right_bounds)
        )
        .withColumn("first", explode(sequence(lit(0), n_segments - 2)))
        .withColumn("second", explode(sequence(first + 1, n_segments - 1)))
        .select(
            "spelling",
            xxhash64("doses", length, first, second, *unedited).alias("signature"),
        )
    )


def candidate_pairs(spellings: DataFrame) -> DataFrame:
    """Return ``(high, low)`` pairs of ``(spelling, doses, name_key)`` rows sharing a signature."""
    indexed = _blocking_signatures(spellings, [(0, 0)]).withColumnRenamed(
        "spelling", "partner"
    )
    # Force a sort-merge join: the optimizer cannot estimate the exploded size and might broadcast.
    joined = lookup(
        _blocking_signatures(spellings, ALIGNMENTS),
        indexed.hint("merge"),
        "signature",
        "inner",
    )
    pairs = joined.select(greatest("spelling", "partner"), least("spelling", "partner"))
    return pairs.toDF("high", "low").where(col("high") != col("low")).distinct()


def _matching_pairs(spellings: DataFrame) -> DataFrame:
    pairs = candidate_pairs(spellings)
    for side in ("high", "low"):
        names = spellings.select("spelling", struct("doses", "name_key")).toDF(
            side, f"of_{side}"
        )
        pairs = lookup(pairs, names, side, "inner")
    is_similar = (
        levenshtein("of_high.name_key", "of_low.name_key", MAX_EDIT_DISTANCE) >= 0
    )
    return pairs.where((col("of_high.doses") == col("of_low.doses")) & is_similar)


def duplicate_product_groups(products: DataFrame) -> DataFrame:
    """Return each product with its :func:`name_key` and its group's minimum id and size.

    Two products match if their keys are within two insertions, deletions or substitutions and their
    names contain the same numbers in the same order, which keeps different doses separate. Groups
    are the connected components of the matches. A product with a null key forms its own group.
    """
    doses = regexp_extract_all("product_name", lit("[0-9]+"), 0).alias("doses")
    keyed = products.select(
        "product_id", doses, name_key("product_name").alias("name_key")
    )
    keyed = checkpointed(keyed)
    spellings = checkpointed(
        keyed.dropna(subset="name_key")
        .groupBy("doses", "name_key")
        .agg(F.min("product_id").alias("spelling"), count("*").alias("n_products"))
        .repartition(get_cpu_parallelism(products.sparkSession), "spelling")
    )
    components = contract_to_stars(_matching_pairs(spellings)).toDF(
        "spelling", "leader"
    )
    grouped = spellings.join(components, "spelling", "left")
    grouped = grouped.withColumn("leader", coalesce("leader", "spelling"))
    group_sizes = grouped.groupBy("leader").agg(F.sum("n_products").alias("size"))
    return lookup(
        keyed, lookup(grouped, group_sizes, "leader"), ["doses", "name_key"]
    ).select(
        "product_id",
        "name_key",
        coalesce("leader", "product_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
