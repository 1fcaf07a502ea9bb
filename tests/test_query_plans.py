"""Tests for the physical plan properties that let queries scale to large and skewed input."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import add_months, col, least, lit, spark_partition_id

from stocklens.operators import joins, quality, rollups, tallies
from stocklens.operators.ordering import repartition_by_date_range
from stocklens.queries import all_queries, sql
from stocklens.schemas import PAIR_KEY, RECORDS_SCHEMA
from stocklens.sources.formats import stored
from stocklens.sources.inputs import InputTables
from tests.helpers import (
    make_arrow_table,
    assert_rows_equal,
    make_district,
    get_executed_plan,
    make_df,
    month,
    make_product,
    make_record,
    settings,
    write_tables,
)

QUERIES = all_queries()
UNTRUNCATED_PLAN_CONFIG = {"spark.sql.maxMetadataStringLength": "1000"}

# Simulate terabyte-scale input on small data: disable auto-broadcast and lower the AQE size thresholds.
NO_BROADCAST_CONFIG = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LARGE_DATA_CONFIG = NO_BROADCAST_CONFIG | {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
}


@pytest.fixture(scope="module")
def skewed(spark, awkward_dir, tmp_path_factory) -> InputTables:
    """Return input tables in which most records share a single hot key."""
    inputs = InputTables(spark, awkward_dir)
    hot_key_df = make_df(
        spark, [make_record(at=33, used=units) for units in range(60_000)]
    )
    inputs.records = stored(
        inputs.records.union(hot_key_df), str(tmp_path_factory.mktemp("skewed"))
    )
    return inputs


def get_final_plan(df) -> str:
    return get_executed_plan(df).partition("Initial Plan")[0]


def build_district_rollup(inputs: InputTables):
    key_aggregates = tallies.price_key_aggregates(
        tallies.aggregate_by_record_key(inputs.records), inputs.products
    )
    return rollups.district_monthly_from_aggregates(key_aggregates, inputs.districts)


def test_validation_scans_records_once(spark, small_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONFIG):
        plan = get_final_plan(
            quality.validation_report(*InputTables(spark, small_dir).star)
        )
    assert plan.count("consumption_monthly.parquet") == 1


def test_rollup_from_key_aggregates_shuffles_records_once(spark, small_dir):
    with settings(spark, NO_BROADCAST_CONFIG):
        plan = get_final_plan(build_district_rollup(InputTables(spark, small_dir)))
    # One of the two exchanges shuffles the products table.
    assert len(re.findall(r"Exchange hashpartitioning\(.*product_id", plan)) == 2


def test_district_monthly_is_lazy_and_scans_records_once(spark, small_dir):
    tracker = spark.sparkContext.statusTracker()
    drain_listener_bus = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    drain_listener_bus()
    jobs_before = set(tracker.getJobIdsForGroup())
    rollup = rollups.district_monthly(*InputTables(spark, small_dir).star)
    drain_listener_bus()
    assert set(tracker.getJobIdsForGroup()) <= jobs_before
    with settings(spark, UNTRUNCATED_PLAN_CONFIG):
        plan = get_final_plan(rollup)
    assert plan.count("consumption_monthly.parquet") == 1
    assert not re.search(r"Exchange hashpartitioning\(.*product_id.*month#", plan)


def test_hot_product_is_preaggregated_before_partitioning_by_product(
    skewed, monkeypatch
):
    expected = rollups.district_monthly(*skewed.star).collect()
    monkeypatch.setattr(tallies, "HOT_PRODUCT_RECORDS", 30_000)
    rollup = build_district_rollup(skewed)
    assert re.search(
        r"hashpartitioning\(product_id#\d+, district_id", get_final_plan(rollup)
    )
    assert_rows_equal(rollup.collect(), expected)


def test_broadcast_respects_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 5000)
    for key_length, is_broadcast in ((10, True), (10_000, False)):
        df = make_df(spark, [make_record("P" * key_length)])
        joined = df.join(joins.broadcast_if_small(df), "product_id")
        assert ("BroadcastExchange" in get_executed_plan(joined)) == is_broadcast


def test_stock_redistribution_has_at_least_one_partition_per_core(spark, small_dir):
    transfers = QUERIES["stock_redistribution"](spark, small_dir)
    assert transfers.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism


def test_month_skewed_by_duplicates_is_split_across_write_partitions(spark):
    month_col = add_months(lit(month(0)), least(col("id") % 30, lit(15)).cast("int"))
    key_cols = [lit("P1").alias("product_id"), lit("D1").alias("district_id")]
    records = spark.range(0, 60_000, 1, 100).select(*key_cols, month_col.alias("month"))
    with settings(spark, NO_BROADCAST_CONFIG):
        repartitioned = repartition_by_date_range(records, "month")
    assignments = repartitioned.withColumn("task", spark_partition_id()).toPandas()
    assert len(assignments) == 60_000 and assignments.task.value_counts().max() < 20_000
    assert assignments.groupby("month").task.nunique().median() == 1


@pytest.fixture(scope="module")
def unreadable_past(tmp_path_factory) -> str:
    """Write tables whose oldest row group fails any query that reads its consumption column.

    The corruption is synthetic: the column's pages are overwritten and the footer is left intact.
    """
    data_dir = tmp_path_factory.mktemp("unreadable_past")
    write_tables(data_dir, products=[make_product()], districts=[make_district()])
    rows = [
        make_record(at=0),
        make_record(at=1),
        make_record(at=29, begin=0),
        make_record(at=30, begin=0),
    ]
    path = data_dir / "consumption_monthly.parquet"
    pq.write_table(make_arrow_table(rows, RECORDS_SCHEMA), path, row_group_size=2)
    column_chunk = (
        pq.read_metadata(path)
        .row_group(0)
        .column(RECORDS_SCHEMA.names.index("consumption"))
    )
    with path.open("r+b") as file:
        file.seek(column_chunk.dictionary_page_offset)
        file.write(b"\xff" * column_chunk.total_compressed_size)
    return str(data_dir)


def test_full_scan_fails_on_corrupt_row_group(spark, unreadable_past):
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        QUERIES["product_monthly"](spark, unreadable_past).collect()


@pytest.mark.parametrize(
    "name",
    [
        "abc_ven_classes",
        "category_kpis",
        "district_action_lists",
        "early_stockout_warnings",
        "expiry_risk",
        "month_over_month",
        "product_risk_scores",
        "products_at_risk",
        "reorder_budget",
        "slice_rows",
        "snapshot_kpis",
        "stock_redistribution",
    ],
)
def test_queries_on_recent_months_skip_older_row_groups(spark, unreadable_past, name):
    QUERIES[name](spark, unreadable_past).collect()


def test_unused_columns_are_pruned(spark, small_dir):
    with settings(spark, UNTRUNCATED_PLAN_CONFIG):
        plan = get_executed_plan(QUERIES["monthly_trend_yoy"](spark, small_dir))
    assert not any(
        name in plan for name in ("stock_beginning", "rainfall_mm", "product_name")
    )


def test_top_n_limits_are_applied_before_the_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(
        QUERIES["critical_alerts"](spark, small_dir)
    )
    plan = get_executed_plan(QUERIES["district_action_lists"](spark, small_dir))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "alert_threshold_backtest",
        "carried_stock_balance",
        "complete_panel",
        "orders_within_budget",
        "reorder_policy_backtest",
        "reporting_completeness",
        "selection_trends",
        "slow_mover_forecast",
        "smoothed_demand_forecast",
        "trend_season_forecast",
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(spark, small_dir, name):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    for node in ("Cartesian", "NestedLoop", "Python", "Arrow", "Pandas"):
        assert node not in plan
