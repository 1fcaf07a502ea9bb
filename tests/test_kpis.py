"""Tests comparing KPIs and reports with hand-calculated values."""

from pyspark.sql.functions import desc, least, lit, spark_partition_id

from stocklens.operators import ordering, reports, risk_report, rollups
from stocklens.operators.records import enrich
from tests.edge_cases import DIRTY_RECORDS, RECORDS
from tests.helpers import column, make_df, month, make_record, settings, collect_tuples

NO_COALESCE_CONFIG = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_district_ranking(edge):
    ranking = reports.district_ranking(*edge.star)
    assert collect_tuples(
        ranking.select("stockout_rate", "vital_stockouts", "total_value_fcfa")
    ) == [
        (0.5, 1, 2_800_150_000),
        (0.5, 1, 1_788_000),
        (0.25, 1, 3_400_000),
    ]


def test_latest_month_is_determined_before_filtering_unknown_products(spark, edge):
    records = make_df(spark, [make_record(at=0), make_record("P999", at=1)])
    assert reports.snapshot_kpis(records, edge.products).count() == 0


def test_products_at_risk(edge):
    at_risk = reports.products_at_risk(edge.records, edge.products)
    assert collect_tuples(at_risk.drop("product_name", "criticality", "category")) == [
        ("P1", 2, 10.0, 300),
        ("P4", 1, None, 0),
        ("P2", 2, 0.0, 1116),
    ]


def test_null_risk_scores_sort_first_but_have_no_rank(edge):
    enriched = enrich(*edge.star)
    top_products = risk_report.top_risk_products(enriched).select(
        "product_id", "risk_score"
    )
    assert collect_tuples(top_products) == [
        ("P4", None),
        ("P2", 64),
        ("P1", 35),
        ("P3", 15),
    ]
    ranked = risk_report.with_risk_rank(risk_report.product_risk(enriched)).orderBy(
        "product_id"
    )
    assert column(ranked, "risk_rank") == [2, 1, 3, None]


def test_yoy_growth_lags_by_rows_not_calendar_months(spark, edge):
    rows_with_gap = [make_record(at=i, used=100 + 10 * i) for i in range(14) if i != 5]
    last_row = reports.monthly_trend(
        make_df(spark, rows_with_gap), edge.products
    ).collect()[-1]
    assert (last_row.month, last_row.consumption_yoy, last_row.yoy_growth) == (
        month(13),
        100,
        1.3,
    )


def test_pivot_infers_year_columns(spark, edge):
    rows = [
        make_record(at=30, used=5),
        make_record(at=0, used=7),
        make_record("P999", at=1, used=2),
    ]
    yearly = risk_report.category_yearly(enrich(make_df(spark, rows), edge.products))
    pivoted = risk_report.category_year_pivot(yearly)
    assert pivoted.columns == ["category", "year_2023", "year_2025"]
    assert collect_tuples(pivoted) == [(None, 2, None), ("Malaria", 7, 5)]


def test_each_rollup_excludes_only_orphans_of_its_own_dimension(spark, edge):
    star = (make_df(spark, DIRTY_RECORDS), edge.products, edge.districts)
    total_consumption = sum(row["consumption"] for row in DIRTY_RECORDS)

    def count_excluded_units(rollup) -> int:
        return total_consumption - sum(column(rollup, "total_consumption"))

    assert count_excluded_units(risk_report.district_kpis(enrich(*star))) == 0
    assert count_excluded_units(rollups.district_monthly(*star)) == 100
    assert count_excluded_units(rollups.product_monthly(*star[:2])) == 100


def test_running_totals_carry_across_range_partitions(spark):
    with settings(spark, NO_COALESCE_CONFIG):
        totals = collect_tuples(
            ordering.with_running_totals(spark.range(500), [desc("id")], "id")
        )
    assert sorted(totals) == [
        (i, sum(range(i, 500)), sum(range(500))) for i in range(500)
    ]


def test_salted_sort_spreads_duplicates_across_partitions_without_dropping_rows(spark):
    skewed_df = spark.range(9_020).select(least("id", lit(20)).alias("score"))
    with settings(spark, NO_COALESCE_CONFIG):
        sorted_df = ordering.salted_sort(skewed_df, desc("score"))
        rows = collect_tuples(sorted_df.select("score", spark_partition_id()))
    assert [score for score, _ in rows] == [20] * 9_000 + list(range(19, -1, -1))
    assert len({partition_id for score, partition_id in rows if score == 20}) > 1
