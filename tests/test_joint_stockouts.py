"""Tests comparing joint stockout itemset mining with brute-force enumeration."""

from itertools import combinations, islice
from random import Random

from stocklens.operators import joint_stockouts
from stocklens.schemas import PRODUCTS_SCHEMA
from tests.helpers import assert_rows_equal, make_df, make_product, make_record


def mine_top_itemsets(spark, stockouts: dict[str, set[int]], **options):
    """Mine the top joint stockouts from a mapping of product IDs to basket IDs.

    A product's category is the first letter of its ID. Each basket ID encodes a district and month.
    """
    rows = (
        make_record(p, f"D{basket % 5}", basket // 5, stockout=1)
        for p in stockouts
        for basket in stockouts[p]
    )
    products = make_df(
        spark, (make_product(p, category=p[0]) for p in stockouts), PRODUCTS_SCHEMA
    )
    return joint_stockouts.top_joint_stockouts(
        make_df(spark, rows), products, **options
    )


def test_finds_all_top_itemsets_with_many_tiles_and_weak_pruning_threshold(
    spark, monkeypatch
):
    for name, value in {
        "TILE_SIDE": 16,
        "PACE_SETTERS": 7,
        "OCCASIONS_AT_ONCE": 25,
    }.items():
        monkeypatch.setattr(joint_stockouts, name, value)
    rng = Random(0)
    category_sizes = {"A": 40, "B": 12, "C": 2}
    product_ids = [
        f"{category}{i}"
        for category, size in category_sizes.items()
        for i in range(size)
    ]
    stockouts = {
        product_id: set(rng.sample(range(60), rng.randint(1, 30)))
        for product_id in product_ids
    }
    # These products rarely stock out, but their stockouts always co-occur.
    stockouts |= dict.fromkeys(["Aé", "AZ", "A😀", "Aｚ"], set(range(100, 114)))
    expected = []
    for category, size in (
        (category, size) for category in category_sizes for size in (2, 3, 4)
    ):
        itemsets = combinations(
            sorted(product_id for product_id in stockouts if product_id[0] == category),
            size,
        )
        ranked = sorted(
            (-len(set.intersection(*map(stockouts.get, ids))), ids) for ids in itemsets
        )
        for rank, (neg_support, ids) in enumerate(ranked[:5], 1):
            jaccard = -neg_support / len(set.union(*map(stockouts.get, ids)))
            row = (
                category,
                size,
                rank,
                *ids,
                *[None] * (4 - size),
                -neg_support,
                jaccard,
            )
            expected += [row] * (neg_support <= -3)
    assert_rows_equal(
        mine_top_itemsets(spark, stockouts, set_sizes=(2, 3, 4), n=5), expected
    )


def test_district_wide_stockout_avoids_combinatorial_explosion(spark, monkeypatch):
    row_counts = []
    original_checkpointed = joint_stockouts.checkpointed

    def spy_checkpointed(df):
        row_counts.append((df := original_checkpointed(df)).count())
        return df

    monkeypatch.setattr(joint_stockouts, "checkpointed", spy_checkpointed)
    product_ids = [f"A{i:04}" for i in range(3000)]
    itemsets = mine_top_itemsets(spark, dict.fromkeys(product_ids, {0, 5, 10})).where(
        "set_size = 3"
    )
    triples = itemsets.orderBy("rank_no").select("product_1", "product_2", "product_3")
    assert_rows_equal(triples, islice(combinations(product_ids, 3), 20), ordered=True)
    assert max(row_counts) == len(product_ids)
