"""Frequent itemset mining for products in the same category that are out of stock together.

A transaction (an *occasion*) is a district in a calendar month. Each itemset stores the occasions
on which all its members are out of stock, and is extended one product at a time (Zaki's vertical
mining, 2000). No fixed support threshold suits every category, so each gets its own cutoff (the
``bar`` column): the n-th ranked itemset among only its most frequently stocked-out products.
Support never increases as an itemset grows, so itemsets below the cutoff are pruned and the final
ranking is still exact.

Itemsets are joined to products in tiles of bounded size. Each tile counts the support of all its
candidates with one matrix multiplication and emits only those that meet the cutoff, which avoids a
self-join of the products within each occasion.
"""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    get,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from stocklens.functions.dates import month_index
from stocklens.operators.joins import lookup, inner_join_dimensions
from stocklens.schemas import RECORD_KEY
from stocklens.session import (
    run_together,
    register_pickle_by_value,
    get_cpu_parallelism,
)
from stocklens.sources.workspace import checkpointed

register_pickle_by_value(__name__)

TILE_SIDE = 512
OCCASIONS_AT_ONCE = 8192
# Products per category used to seed the cutoff. Higher values prune more; results are unaffected.
PACE_SETTERS = 48

ITEMSET_SCHEMA = "category string, members array<string>, occasions array<long>"


def _singleton_itemsets(records: DataFrame, products: DataFrame) -> DataFrame:
    """Build a 1-itemset with its occasion ids for each categorised product that has a stockout."""
    occasion_key = ["district_id", "period"]
    stockouts = (
        records.where(col("stockout") == 1)
        .dropna(subset=RECORD_KEY)
        .select("product_id", "district_id", month_index("month").alias("period"))
    )
    occasion_ids = (
        stockouts.select(occasion_key)
        .distinct()
        .withColumn("occasion", monotonically_increasing_id())
    )
    indexed = lookup(stockouts, checkpointed(occasion_ids), occasion_key, "inner")
    per_product = indexed.groupBy("product_id").agg(
        collect_set("occasion").alias("occasions")
    )
    matched = inner_join_dimensions(
        per_product, products.select("product_id", "category").dropna()
    )
    return matched.select("category", array("product_id").alias("members"), "occasions")


def _intersection_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Return the pairwise intersection sizes of the lists in ``left`` and ``right``."""
    common = pa.array(np.intersect1d(left.flatten(), right.flatten()))
    counts = np.zeros((len(left), len(right)), np.int64)

    def encode_multi_hot(lists: pa.ListArray, values: pa.Array) -> np.ndarray:
        col_indices = pc.index_in(lists.flatten(), values).fill_null(-1).to_numpy()
        matrix = np.zeros((len(lists), len(values) + 1), np.float32)
        matrix[pc.list_parent_indices(lists).to_numpy(), col_indices] = 1
        return matrix[:, :-1]

    for start in range(0, len(common), OCCASIONS_AT_ONCE):
        values = common.slice(start, OCCASIONS_AT_ONCE)
        counts += (
            encode_multi_hot(left, values) @ encode_multi_hot(right, values).T
        ).astype(np.int64)
    return counts


def _extend_itemsets_in_tile(
    itemsets: pa.Table, singles: pa.Table, limit: int | None
) -> dict[str, list]:
    """Extend itemsets by one higher-id product; return the top ``limit`` that meet the cutoff."""
    extended = {"category": [], "members": [], "occasions": []}
    if not (len(itemsets) and len(singles)):
        return extended
    members = itemsets["members"].to_pylist()
    extensions = singles["members"].to_pylist()
    left_occasions, right_occasions = (
        side["occasions"].combine_chunks() for side in (itemsets, singles)
    )
    counts = _intersection_counts(left_occasions, right_occasions)
    cutoff = itemsets["bar"][0].as_py()
    last_ids, new_ids = (
        np.array([ids[-1] for ids in side], object) for side in (members, extensions)
    )
    rows, columns = np.nonzero(
        (counts >= cutoff["size"]) & (last_ids[:, None] < new_ids)
    )
    ranked = sorted(
        (-counts[r, c], members[r] + extensions[c], r, c) for r, c in zip(rows, columns)
    )
    for neg_support, ids, row, column in ranked[:limit]:
        if cutoff["members"] and (neg_support, ids) > (
            -cutoff["size"],
            cutoff["members"],
        ):
            break
        extended["category"].append(itemsets["category"][0].as_py())
        extended["members"].append(ids)
        extended["occasions"].append(
            np.intersect1d(
                left_occasions[row].values, right_occasions[column].values, True
            )
        )
    return extended


def _replicate_to_tiles(
    rows: DataFrame, counts: DataFrame, axis: str, other: str
) -> DataFrame:
    """Hash each row to one block along ``axis`` and replicate it along the ``other`` axis."""
    tiled = (
        lookup(rows, counts, "category", "inner")
        .withColumn(axis, pmod(xxhash64("members"), f"n_{axis}s"))
        .withColumn(other, explode(sequence(lit(0), col(f"n_{other}s") - 1)))
        .select(*rows.columns, "row", "column")
    )
    tiled = tiled.toDF(*tiled.columns)
    return tiled.repartition(
        get_cpu_parallelism(rows.sparkSession), "category", "row", "column"
    )


def _extend_itemsets(
    itemsets: DataFrame, singles: DataFrame, limit: int | None
) -> DataFrame:
    def process_tile(left: pa.Table, right: pa.Table) -> pa.Table:
        field_types = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
        extended = _extend_itemsets_in_tile(left, right, limit)
        return pa.table(extended, pa.schema(zip(extended, field_types)))

    n_rows, n_columns = (
        side.groupBy("category").agg(ceil(count("*") / TILE_SIDE).alias(name))
        for side, name in ((itemsets, "n_rows"), (singles, "n_columns"))
    )
    counts = n_rows.join(n_columns, "category")
    tile_key = ["category", "row", "column"]
    left = _replicate_to_tiles(itemsets, counts, "row", "column").groupBy(tile_key)
    right = _replicate_to_tiles(singles, counts, "column", "row").groupBy(tile_key)
    return checkpointed(left.cogroup(right).applyInArrow(process_tile, ITEMSET_SCHEMA))


def _top_n_itemsets(itemsets: DataFrame, n: int) -> DataFrame:
    window = Window.partitionBy("category").orderBy(
        F.size("occasions").desc(), "members"
    )
    return itemsets.withColumn("rank_no", row_number().over(window)).where(
        col("rank_no") <= n
    )


def _rank_cutoff(size: Column, members: Column) -> Column:
    return struct(
        size.alias("size"), members.cast("array<string>").alias("members")
    ).alias("bar")


def _rank_itemsets(
    singles: DataFrame, cutoffs: DataFrame, set_size: int, n: int
) -> DataFrame:
    """Return each category's top ``n`` itemsets that rank at or above its cutoff."""
    support = F.size("occasions")
    # On a support tie, a prefix must not sort after the cutoff's ids. Later members can be any id.
    is_candidate = (support > col("bar.size")) | isnull("bar.members")
    is_candidate |= col("members") <= col("bar.members")
    itemsets = extensions = lookup(singles, cutoffs, "category", "inner").where(
        support >= col("bar.size")
    )
    for _ in range(set_size - 2):
        itemsets = lookup(
            _extend_itemsets(itemsets.where(is_candidate), extensions, None),
            cutoffs,
            "category",
            "inner",
        )
    itemsets = _extend_itemsets(itemsets.where(is_candidate), extensions, n)
    return _top_n_itemsets(itemsets, n)


def _top_itemsets(
    singles: DataFrame, set_size: int, n: int, min_together: int
) -> DataFrame:
    base_cutoffs = singles.select(
        "category", _rank_cutoff(lit(min_together), lit(None))
    ).distinct()
    seed_ranking = _rank_itemsets(
        _top_n_itemsets(singles, PACE_SETTERS).drop("rank_no"),
        base_cutoffs,
        set_size,
        n,
    )
    nth_itemsets = seed_ranking.where(col("rank_no") == n)
    seed_cutoffs = nth_itemsets.select(
        "category", _rank_cutoff(F.size("occasions"), col("members"))
    )
    cutoffs = checkpointed(
        seed_cutoffs.union(base_cutoffs.join(seed_cutoffs, "category", "left_anti"))
    )
    return _rank_itemsets(singles, cutoffs, set_size, n)


def top_joint_stockouts(
    records: DataFrame,
    products: DataFrame,
    set_sizes: Sequence[int] = (2, 3),
    n: int = 20,
    min_together: int = 3,
) -> DataFrame:
    """Return the ``n`` itemsets with the most joint stockouts per category and set size.

    A product is out of stock on an occasion if any of its records there flags a stockout; the
    district need not be in the dimension table. Ties are broken by product id. ``overlap`` is the
    Jaccard index of the members' occasions, which distinguishes correlated products from those that
    are simply out of stock everywhere.
    """
    if min(set_sizes) < 2 or min_together < 1:
        raise ValueError("a set needs at least two products and one occasion")
    singles = checkpointed(
        _singleton_itemsets(records, products).where(
            F.size("occasions") >= min_together
        )
    )
    searches = (
        partial(_top_itemsets, singles, size, n, min_together) for size in set_sizes
    )
    ranked = reduce(DataFrame.union, run_together(records.sparkSession, *searches))
    ranked = ranked.select(
        "category", "rank_no", "members", F.size("occasions").alias("n_together")
    )
    member_occasions = singles.select(col("members")[0].alias("member"), "occasions")
    return (
        ranked.withColumn("member", explode("members"))
        .join(member_occasions, "member")
        .groupBy(ranked.columns)
        .agg(F.size(array_distinct(flatten(collect_list("occasions")))).alias("n_any"))
        .select(
            "category",
            F.size("members").alias("set_size"),
            "rank_no",
            *(
                get("members", i).alias(f"product_{i + 1}")
                for i in range(max(set_sizes))
            ),
            col("n_together").cast("long"),
            (col("n_together") / col("n_any")).alias("overlap"),
        )
    )
