"""Exact Jaccard self-join on word shingles using adaptive prefix filtering.

Similar sets must share a shingle in their prefixes (their rarest shingles), and ``m`` shingles if
both prefixes are extended by ``m - 1``. ``m`` is chosen per text by estimated cost, and a pair is
verified only if its match count reaches the smaller of its two values of ``m`` (based on Wang, Li
and Feng, "Can We Beat the Prefix Filtering?", 2012).

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
yields one shingle, and a text without words yields none and never matches. Shingles are compared
by their 64-bit hashes.
"""

from fractions import Fraction
from itertools import count
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stocklens.llm.columns import (
    WORD_PATTERN,
    sanitize_text,
    restore_columns,
    stash_columns,
)
from stocklens.llm.shingles import SimilarityConfig, build_shingle_sets, text_digest
from stocklens.llm.steps import as_table
from stocklens.operators.components import contract_to_stars
from stocklens.operators.joins import lookup

ENTRIES_PER_SALT = 256
MAX_PAIRS_PER_ENTRY = 16


def _build_prefix_index(shingle_sets: DataFrame) -> DataFrame:
    """Build an inverted index with one entry per text and prefix shingle.

    ``rest`` is the number of shingles remaining in the text, including the entry's own.
    """
    return (
        shingle_sets.where(col("prefix") > 0)
        .withColumn("n_shared", size("shared"))
        .select(
            "*",
            posexplode(F.slice("shared", 1, col("prefix"))).alias("place", "shingle"),
        )
        .withColumn("rest", col("n_shared") - col("place"))
        .select("shingle", "node", "size", "n_shared", "matches", "rest")
    )


def _with_component(nodes: DataFrame, star_edges: DataFrame) -> DataFrame:
    joined = lookup(nodes, star_edges.toDF("node", "component"), "node")
    return joined.withColumn("component", coalesce("component", "node"))


def _filter_cross_component_entries(index: DataFrame) -> DataFrame:
    """Keep the entries whose shingle occurs in the prefixes of more than one component.

    Adds ``length``, the size of the shingle's posting list, and ``probes``, which marks the probe
    side of the join. Entries in the list's largest component do not probe, because they need not
    be compared with each other.
    """
    posting_stats = (
        index.groupBy("shingle", "component")
        .count()
        .groupBy("shingle")
        .agg(
            F.sum("count").alias("length"),
            F.max(struct("count", "component")).alias("top"),
        )
        .where(col("length") > col("top.count"))
    )
    is_probe = col("component") != col("top.component")
    entries = lookup(index, posting_stats, "shingle", "inner").withColumn(
        "probes", is_probe
    )
    return as_table(entries.drop("top"))


def _max_match_overlap() -> Column:
    """Return the maximum overlap for which an entry can count as a match."""
    return least(col("rest").cast("long") + col("matches") - 1, "n_shared")


def _entry_struct(*leading_cols: str) -> Column:
    return struct(
        *leading_cols, "node", "component", "size", "n_shared", "matches", "rest"
    )


def _pair_with_leaders(index: DataFrame, priority: Column) -> DataFrame:
    """Pair each entry with its posting list's leader, the entry with the lowest ``priority`` value."""
    ranked = index.withColumn("priority", priority)
    leaders = ranked.groupBy("shingle").agg(F.min(_entry_struct("priority")).alias("a"))
    return lookup(
        index.select("shingle", _entry_struct().alias("b")), leaders, "shingle", "inner"
    )


def _generate_candidate_pairs(entries: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair each probe entry once with every other entry of compatible size in its posting list.

    Posting lists are bucketed by set size (``cell``), and large buckets are salted.
    """
    n_salts = ceil(F.count("*") / ENTRIES_PER_SALT).alias("salts")
    index_side = entries.withColumn("cell", col("size"))
    buckets = index_side.groupBy("shingle", "cell").agg(n_salts)
    max_overlap = least(_max_match_overlap(), "cell")
    probe_side = (
        lookup(entries.where("probes"), buckets, "shingle", "inner")
        .where(_is_similar(max_overlap, col("size") + col("cell"), ratio))
        .select(
            "shingle",
            "cell",
            explode(sequence(lit(0), col("salts") - 1)),
            _entry_struct(),
        )
    )
    index_side = lookup(index_side, buckets, ["shingle", "cell"], "inner")
    index_side = index_side.select(
        "shingle", "cell", pmod(F.hash("node"), "salts"), _entry_struct("probes")
    )
    join_keys = ["shingle", "cell", "salt"]
    entry_pairs = probe_side.toDF(*join_keys, "a").join(
        index_side.toDF(*join_keys, "b"), join_keys
    )
    return entry_pairs.where(~col("b.probes") | (col("a.node") < col("b.node")))


def _candidates(met: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the cross-component pairs that pass the positional and count filters.

    The two set sizes determine the required overlap. Each of a pair's first ``matches`` common
    shingles must occur early enough in both sets for that overlap to remain reachable.
    """
    required_matches = least("a.matches", "b.matches")
    max_overlap = least("a.rest", "b.rest").cast("long") + required_matches - 1
    max_overlap = least(max_overlap, "a.n_shared", "b.n_shared")
    return (
        met.where(col("a.component") != col("b.component"))
        .where(_is_similar(max_overlap, col("a.size") + col("b.size"), ratio))
        .select(
            greatest("a.node", "b.node"), least("a.node", "b.node"), required_matches
        )
        .toDF("high", "low", "matches")
        .groupBy("high", "low", "matches")
        .count()
        .where(col("count") >= col("matches"))
        .select("high", "low")
    )


def _is_similar(overlap: Column, total_size: Column, ratio: Fraction) -> Column:
    return (
        overlap * (ratio.numerator + ratio.denominator) >= total_size * ratio.numerator
    )


def _verify_candidates(
    met: DataFrame, shingle_sets: DataFrame, ratio: Fraction
) -> DataFrame:
    """Verify the candidates in ``met`` against their full sets; return ``(high, low, jaccard)``."""
    pairs = _candidates(met, ratio)
    indexed_sets = shingle_sets.where(col("prefix") > 0).select(
        "node", "size", "shared"
    )
    for side in ("high", "low"):
        pairs = lookup(
            pairs, indexed_sets.toDF(side, f"{side}_size", f"{side}_set"), side, "inner"
        )
    overlap = size(array_intersect("high_set", "low_set")).cast("long")
    total_size = col("high_size") + col("low_size")
    jaccard = (overlap / (total_size - overlap)).alias("jaccard")
    return pairs.where(_is_similar(overlap, total_size, ratio)).select(
        "high", "low", jaccard
    )


def _find_similarity_components(shingle_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Return the connected components as star graphs, without enumerating every similar pair.

    Texts are first compared only with the leader of each of their posting lists: initially the
    text with the least unique content, which is the most likely original, then texts sampled by
    hash. This connects a group of near-duplicates in linear time, and repeats as long as it halves
    the remaining pairs. Finally, all candidates still in different components are verified, so no
    connection is missed.
    """

    def verify_edges(met: DataFrame) -> DataFrame:
        return _verify_candidates(met, shingle_sets, ratio).drop("jaccard")

    index = _build_prefix_index(shingle_sets)
    entries = index.withColumn("component", col("node"))
    edges = as_table(verify_edges(_pair_with_leaders(entries, col("node"))))
    components = edges.groupBy("high").agg(F.min("low"))
    prev_n_pairs = inf
    for iteration in count():
        entries = _filter_cross_component_entries(
            _with_component(entries.select(index.columns), components)
        )
        is_viable_probe = col("probes") & _is_similar(
            _max_match_overlap(), 2 * col("size"), ratio
        )
        pair_estimate = zeroifnull(
            F.sum(when(is_viable_probe, col("length").cast("double")))
        )
        n_entries, n_pairs = entries.agg(F.count("*"), pair_estimate).first()
        if n_pairs <= MAX_PAIRS_PER_ENTRY * n_entries or n_pairs > prev_n_pairs / 2:
            break
        sampled_pairs = _pair_with_leaders(entries, xxhash64("node", lit(iteration)))
        edges = components = contract_to_stars(
            edges.union(verify_edges(sampled_pairs)), as_table
        )
        prev_n_pairs = n_pairs
    return contract_to_stars(
        edges.union(verify_edges(_generate_candidate_pairs(entries, ratio))), as_table
    )


def _assign_text_components(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    shingle_sets = build_shingle_sets(docs, similarity)
    texts = shingle_sets.select(
        "digest", "first_id", "node", col("size").alias("n_shingles")
    )
    return _with_component(
        texts, _find_similarity_components(shingle_sets, similarity.ratio)
    )


def _join_groups_by_digest(
    docs: DataFrame, texts: DataFrame, group_col: str
) -> DataFrame:
    """Join ``n_shingles`` and ``group_col`` on the text digest. Rows without words use their own id."""
    df = stash_columns(docs, digest=text_digest("text"), own_id=col("doc_id"))
    df = lookup(df, texts.select("digest", "n_shingles", group_col), "digest")
    group_id = when(col("n_shingles") > 0, col(group_col)).otherwise(col("own_id"))
    return restore_columns(df.withColumn(group_col, group_id), "n_shingles", group_col)


def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the lowest ``doc_id`` in the connected component.

    The similarity threshold is inclusive. A null, empty or blank text forms its own component.
    Rows with a null id are matched normally, and a component's id is null only if all its ids are.
    Rows that share an id are connected only through their texts. Long texts, duplicate rows, empty
    tables and other columns follow the package conventions.
    """
    texts = _assign_text_components(docs, similarity)
    component_ids = texts.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return _join_groups_by_digest(
        docs, lookup(texts, component_ids, "component"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, preserving all columns.

    The row with the lowest id is kept (nulls last), with ties broken by text digest. Rows with the
    same id and digest are deduplicated. Apart from such duplicates, all rows without words are kept.
    """
    first_text = F.min(
        struct(isnull("first_id").alias("last"), "first_id", "digest")
    ).alias("first")
    representatives = (
        _assign_text_components(docs, similarity)
        .groupBy("component")
        .agg(first_text)
        .select(
            struct("first.first_id", "first.digest").alias("key"),
            lit(True).alias("stays"),
        )
    )
    join_key = struct(
        col("doc_id").alias("first_id"), text_digest("text").alias("digest")
    )
    df = stash_columns(
        docs, key=join_key, wordless=~sanitize_text("text").rlike(WORD_PATTERN)
    )
    retained_df = df.join(representatives, "key", "left").where(
        col("stays") | col("wordless")
    )
    return restore_columns(retained_df.dropDuplicates(["key"]))


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs of distinct texts and map each document to its representative.

    Returns the pairs ``(left_id, right_id, jaccard)`` between representatives, lower id first, and
    ``docs`` with ``n_shingles`` and ``representative_id``, the lowest id among identical texts.
    The number of pairs is quadratic in the size of a near-duplicate group, so use
    :func:`near_duplicate_groups` if only the groups are needed. Both handle edge cases the same way.
    """
    shingle_sets = build_shingle_sets(docs, similarity)
    entries = _filter_cross_component_entries(
        _build_prefix_index(shingle_sets).withColumn("component", col("node"))
    )
    pairs = _verify_candidates(
        _generate_candidate_pairs(entries, similarity.ratio),
        shingle_sets,
        similarity.ratio,
    )
    for side in ("high", "low"):
        pairs = lookup(
            pairs,
            shingle_sets.select("node", "first_id").toDF(side, f"{side}_id"),
            side,
        )
    sorted_ids = array_sort(array("high_id", "low_id"))
    pairs = pairs.select(
        sorted_ids[0].alias("left_id"), sorted_ids[1].alias("right_id"), "jaccard"
    )
    texts = shingle_sets.withColumnsRenamed(
        {"size": "n_shingles", "first_id": "representative_id"}
    )
    return pairs, _join_groups_by_digest(docs, texts, "representative_id")
