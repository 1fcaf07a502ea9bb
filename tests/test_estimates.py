"""Tests comparing approximate aggregations with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import add_months, col, lit

from stocklens.operators import estimates
from stocklens.operators.records import enrich
from stocklens.queries import kpis
from stocklens.sources.inputs import InputTables
from tests.helpers import assert_rows_equal, month, settings, collect_tuples


def count_months_between(end, start) -> int:
    return (end.year - start.year) * 12 + end.month - start.month


def test_small_product_counts_are_exact(spark, awkward_dir):
    records = (
        InputTables(spark, awkward_dir)
        .records.dropna(subset=["district_id", "month"])
        .collect()
    )
    expected = []
    for district, month_start in {
        (row.district_id, row.month.replace(day=1)) for row in records
    }:
        window = [
            (product_id, stockout)
            for product_id, district_id, record_month, *_, stockout, _ in records
            if district_id == district
            and product_id is not None
            and 0 <= count_months_between(month_start, record_month) < 12
        ]
        reported_ids = {product for product, _ in window}
        stockout_ids = {product for product, flag in window if flag == 1}
        expected.append((district, month_start, len(reported_ids), len(stockout_ids)))
    assert_rows_equal(kpis.approx_products_in_stockout(spark, awkward_dir), expected)


def test_large_product_counts_are_within_tolerance_and_ignore_duplicates(spark):
    records = spark.range(90_000).select(
        col("id").cast("string").alias("product_id"),
        lit("D1").alias("district_id"),
        add_months(lit(month(0)), (col("id") / 30_000).cast("int")).alias("month"),
        (col("id") % 2).alias("stockout"),
    )
    estimated = collect_tuples(
        estimates.approx_products_in_stockout(records).orderBy("month")
    )
    for n_months, (_, _, n_reported, n_stocked_out) in enumerate(estimated, start=1):
        assert n_reported == pytest.approx(30_000 * n_months, rel=0.05)
        assert n_stocked_out == pytest.approx(15_000 * n_months, rel=0.05)
    duplicated = records.union(records).repartition(7)
    assert_rows_equal(estimates.approx_products_in_stockout(duplicated), estimated)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_cover_quantile_rank_error_is_within_one_percent(spark, request, data):
    inputs = InputTables(spark, request.getfixturevalue(data))
    enriched = enrich(inputs.records, inputs.products).where("consumption > 0")
    days_of_cover = defaultdict(list)
    for category, record_month, stock_end, consumption in collect_tuples(
        enriched.select("category", "month", "stock_end", "consumption").dropna()
    ):
        days_of_cover[category, record_month.replace(day=1)].append(
            stock_end / (consumption / 30)
        )
    estimated = collect_tuples(kpis.approx_cover_quantiles(spark, inputs.folder))
    assert len(estimated) == len(days_of_cover)
    for category, record_month, n, *quantiles in estimated:
        exact = sorted(days_of_cover[category, record_month])
        assert n == len(exact)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            min_rank = math.floor((probability - 0.01) * n)
            max_rank = math.ceil((probability + 0.01) * n) + 1
            assert exact[max(min_rank, 1) - 1] <= value <= exact[min(max_rank, n) - 1]


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir"])
def test_preview_sample_is_unbiased_and_independent_of_partitioning(
    spark, request, data
):
    inputs = InputTables(spark, request.getfixturevalue(data))
    flags_by_category = defaultdict(list)
    enriched = enrich(inputs.records, inputs.products)
    for category, flag in collect_tuples(
        enriched.select("category", "stockout").dropna()
    ):
        flags_by_category[category].append(flag == 1)
    preview = collect_tuples(kpis.approx_category_preview(spark, inputs.folder))
    assert (
        len(preview) == inputs.products.select("category").dropna().distinct().count()
    )
    for category, n, rate, margin in preview:
        population = flags_by_category[category]
        assert abs(n - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 3
        if n:
            assert abs(rate - sum(population) / len(population)) <= 2.5 / math.sqrt(n)
            assert margin == pytest.approx(1.96 * math.sqrt(rate * (1 - rate) / n))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        assert_rows_equal(kpis.approx_category_preview(spark, inputs.folder), preview)
