"""Tests that product-district history queries shuffle records once, into bounded-size partitions."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from stocklens import schemas, session
from stocklens.forecasting import classical, level_shifts, pooled, reconciliation
from stocklens.operators import demand, policies, quality, repairs, tallies
from stocklens.operators.records import (
    deduplicate_records,
    deduplicate_and_join_dimensions,
)
from stocklens.plans import replenishment
from tests.helpers import (
    assert_rows_equal,
    make_district,
    get_executed_plan,
    make_df,
    month,
    count_shuffles,
    make_product,
    make_record,
    settings,
)


@pytest.fixture
def records(spark):
    rows = [
        make_record(f"P{i}", at=month_idx, used=month_idx, rainfall_mm=month_idx)
        for i in range(40)
        for month_idx in range(14)
    ]
    return make_df(spark, rows)


@pytest.fixture
def products(spark):
    return make_df(
        spark, [make_product(f"P{i}") for i in range(40)], schemas.PRODUCTS_SCHEMA
    )


@pytest.fixture
def districts(spark):
    return make_df(spark, [make_district()], schemas.DISTRICTS_SCHEMA)


@pytest.fixture
def skewed(spark, records, monkeypatch):
    """Add a hot product key with many duplicates in one month and conflicting versions in the next."""
    monkeypatch.setattr(tallies, "HOT_PRODUCT_RECORDS", 100)
    monkeypatch.setattr(tallies, "SAMPLED_SHARE", 1.0)
    hot_key_rows = [make_record(at=20)] * 200 + [
        make_record(at=21, used=consumption) for consumption in range(200)
    ]
    return records.union(make_df(spark, hot_key_rows))


def test_level_shift_detection_shuffles_once(records):
    assert count_shuffles(level_shifts.detect_level_shifts(records)) == 1


def test_deduplication_partitions_scale_with_record_count(records, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 28)
    assert deduplicate_records(records).rdd.getNumPartitions() == 20


def test_hot_product_is_deduplicated_before_repartitioning(skewed):
    deduplicated = deduplicate_records(skewed)
    assert count_shuffles(deduplicated) == 2 and deduplicated.count() == 40 * 14 + 1
    assert_rows_equal(
        deduplicated.where(col("month") >= month(20)), [make_record(at=20).values()]
    )


def test_opening_stock_breaks_shuffle_once(records):
    assert count_shuffles(quality.opening_stock_breaks(records)) == 1


def test_policy_backtest_shuffles_once(records, products):
    assert (
        count_shuffles(policies.reorder_policy_backtest(records, broadcast(products)))
        == 1
    )


def test_smoothing_shuffles_once(records):
    assert count_shuffles(classical.smoothed_demand_forecast(records)) == 1


def test_repairs_shuffle_records_once(records, products, districts):
    # Each dimension table is also shuffled once, to group spelling variants of its keys.
    assert (
        count_shuffles(
            repairs.standardise_and_reject_conflicts(records, products, districts)
        )
        == 3
    )


def test_combined_repair_matches_stepwise_repair_on_skewed_data(
    spark, skewed, products, districts
):
    bad_key_rows = [
        make_record(" p1", at=20),
        make_record("p2", used=7),
        make_record(None),
        make_record("PX"),
    ]
    df = skewed.union(make_df(spark, bad_key_rows))
    stepwise = repairs.reject_conflicts(
        repairs.standardise_records(df, products, districts)
    )
    assert_rows_equal(
        repairs.standardise_and_reject_conflicts(df, products, districts), stepwise
    )


def test_rainfall_correlation_shuffles_once(records, products):
    assert (
        count_shuffles(demand.rainfall_demand_correlation(records, broadcast(products)))
        == 1
    )


def test_pair_examples_share_one_shuffle_with_product_join(
    records, products, districts
):
    series = deduplicate_and_join_dimensions(records, products.hint("merge"), districts)
    # One of the two shuffles is for the product dimension.
    assert count_shuffles(pooled.build_examples(series, schemas.PAIR_KEY)) == 2


def test_national_examples_need_no_extra_shuffle(records, products, districts):
    series = deduplicate_and_join_dimensions(records, products, districts)
    grouped = series.groupBy("product_id", "month", "category")
    totals = grouped.agg(F.sum("consumption").alias("consumption"))
    assert count_shuffles(pooled.build_examples(totals, ["product_id"])) == 1


def find_record_buffering_operators(df) -> list[str]:
    """Return the pair-key sorts and record-level hash aggregates in the final physical plan."""
    plan = get_executed_plan(df).partition("Initial Plan")[0]
    return re.findall(
        r"\bSort(?= \[product_id)|HashAggregate(?=\(keys=\[[^\]]*\bmonth#)", plan
    )


def test_opening_stock_breaks_buffer_records_once(records):
    assert find_record_buffering_operators(quality.opening_stock_breaks(records)) == [
        "Sort"
    ]


def test_deduplication_distinguishes_null_from_zero_but_not_from_nan(spark):
    rainfall_by_month = [
        (None, float("nan")),
        (None, 0.0),
        (0.0, -0.0),
        (1.0, 2.0, 1.0),
    ]
    rows = [
        make_record(at=month_idx, rainfall_mm=rainfall)
        for month_idx, versions in enumerate(rainfall_by_month)
        for rainfall in versions
    ]
    deduplicated = deduplicate_records(make_df(spark, rows)).select(
        "month", "rainfall_mm"
    )
    assert_rows_equal(deduplicated, [(month(0), None), (month(2), 0.0)])


def test_policy_backtest_avoids_record_level_hash_aggregate(records, products):
    outcomes = policies.reorder_policy_backtest(records, broadcast(products))
    assert find_record_buffering_operators(outcomes) == ["Sort"]


def test_forecasts_are_not_shuffled_by_size_band(spark):
    forecasts = spark.range(100).selectExpr(
        "-id AS series", "id % 3 AS level", "9D AS forecast"
    )
    backtests = forecasts.withColumn("actual", F.abs("series"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        # One shuffle each: forecasts by series, error sums by series and error sums by band.
        assert (
            count_shuffles(
                reconciliation.with_variances(forecasts, backtests, ["series"])
            )
            == 3
        )


def test_deduplicated_pairs_are_cached_before_both_forecast_levels_run(
    spark, records, products, districts, tmp_path, monkeypatch
):
    def get_cached_rdd_ids() -> set[int]:
        return {info.id() for info in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    def spy_run_together(*actions):
        new_cache_counts.append(len(get_cached_rdd_ids() - initial_rdd_ids))
        return session.run_together(*actions)

    initial_rdd_ids = get_cached_rdd_ids()
    new_cache_counts = []
    monkeypatch.setattr(replenishment, "run_together", spy_run_together)
    forecasts = replenishment.reconcile_forecasts(
        records, products, districts, str(tmp_path)
    )
    assert new_cache_counts == [1] and forecasts.count() == 2 * 40
