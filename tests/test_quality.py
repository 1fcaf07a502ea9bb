"""Tests for type casting, validation, constraints and the dense panel."""

import math
from datetime import date

import pytest
from pyspark.errors import NumberFormatException

from stocklens import schemas
from stocklens.operators import panel, quality
from stocklens.operators.records import conform_to_schema, deduplicate_records
from tests.edge_cases import DECEMBER_INDEX, DIRTY_RECORDS, PRODUCTS
from tests.helpers import (
    assert_rows_equal,
    column,
    make_df,
    month,
    make_record,
    collect_tuples,
)


def test_conform_casts_columns_and_defaults_only_missing_columns(spark):
    raw_df = spark.sql(
        "SELECT true AS stockout, '2023-01-01' AS month, 'P1' AS product_id, 'x' AS remark,"
        " 12.0D AS consumption, double('NaN') AS stock_end"
    )
    conformed_df = conform_to_schema(raw_df, "consumption_monthly")
    assert conformed_df.schema.simpleString() == schemas.RECORDS_SCHEMA.simpleString()
    assert collect_tuples(conformed_df) == [
        ("P1", None, month(0), 12, 0, 0, None, 1, None)
    ]


def test_conform_parses_strings_and_rejects_malformed_numbers(spark):
    raw_df = spark.sql(
        "SELECT 'TRUE' AS stockout, '12.0' AS consumption, 'NaN' AS rainfall_mm"
    )
    conformed_df = conform_to_schema(raw_df, "consumption_monthly")
    assert collect_tuples(conformed_df) == [(None, None, None, 12, 0, 0, 0, 1, None)]
    with pytest.raises(NumberFormatException):
        conform_to_schema(
            spark.sql("SELECT 'twelve' AS consumption"), "consumption_monthly"
        ).collect()


def test_deduplication_merges_exact_duplicates_and_drops_conflicts(spark):
    rows = [
        make_record(at=0, rainfall_mm=math.nan),
        make_record(at=date(2023, 1, 15), rainfall_mm=None),
        make_record(at=1),
        make_record(at=1, rainfall_mm=None),
        make_record(at=2, used=1),
        make_record(at=2, used=2),
        make_record(None, at=3),
    ]
    assert column(deduplicate_records(make_df(spark, rows)), "month") == [month(0)]


def test_duplicate_keys_require_an_exact_date_match(spark, edge):
    dates = [
        *map(month, range(130)),
        date(2023, 1, 2),
        date(1, 1, 1),
        date(9999, 12, 31),
        None,
    ]
    keys = [(p, d, day) for p in ("P1", None) for d in ("D1", None) for day in dates]
    records = make_df(
        spark, [make_record(*key) for key in [*keys, *keys[::7], keys[-1], keys[-1]]]
    )
    report = quality.validation_report(records, edge.products, edge.districts)
    assert ("duplicate_keys", len(keys[::7]) + 2, False) in collect_tuples(report)


def test_validation_report(spark, edge):
    clean = quality.validation_report(*edge.star)
    assert column(clean, "passed") == [True, True, True]
    dirty = quality.validation_report(
        make_df(spark, DIRTY_RECORDS), edge.products, edge.districts
    )
    assert collect_tuples(dirty) == [
        ("negative_consumption", 1, False),
        ("missing_cells", 11, False),
        ("duplicate_keys", 2, False),
    ]


def test_panel_is_independent_of_district_block_size(edge, monkeypatch):
    date_range = {"start": month(DECEMBER_INDEX - 1), "end": month(DECEMBER_INDEX)}
    expected = collect_tuples(panel.complete_panel(*edge.star, **date_range))
    assert len(expected) == 4 * 3 * 2
    assert all(
        reported == (day == month(DECEMBER_INDEX))
        for _, _, day, _, reported in expected
    )
    monkeypatch.setattr(panel, "DISTRICTS_PER_BLOCK", 1)
    assert_rows_equal(panel.complete_panel(*edge.star, **date_range), expected)


def test_unreported_product_counts_as_missing_for_three_months(spark, edge):
    records = make_df(spark, [make_record(at=11), make_record("P2", at=16)])
    completeness = panel.reporting_completeness(records, edge.districts).where(
        "district_id = 'D1'"
    )
    assert column(completeness.orderBy("month"), "n_missing") == [0, 1, 1, 1, 0, 0]
