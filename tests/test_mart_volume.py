"""Tests for shuffle and write volume when building and updating the marts."""

import itertools
import re
from contextlib import redirect_stdout
from io import StringIO

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count

from stocklens import schemas, session
from stocklens.operators import tallies
from stocklens.queries import marts as queries
from stocklens.sources.inputs import InputTables
from tests.helpers import (
    assert_rows_equal,
    make_district,
    make_df,
    month,
    make_product,
    make_record,
    make_report,
    write_tables,
)

RECORDS = [
    make_record(product_id, at=month_idx)
    for product_id in ("P1", "P2", None)
    for month_idx in (0, 1, None)
]


@pytest.fixture
def inputs(spark, tmp_path) -> InputTables:
    data_dir = write_tables(
        tmp_path / "data",
        consumption_monthly=RECORDS,
        consumption_reports=[make_report(1, 1, used=5)],
        products=[make_product()],
        districts=[make_district()],
    )
    return InputTables(spark, data_dir)


def test_build_aggregation_partitions_scale_with_record_count(inputs, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 1)
    assert tallies.aggregate_by_record_key(
        inputs.records
    ).rdd.getNumPartitions() >= len(RECORDS)


@pytest.mark.parametrize("n_bits", [0, 130, 4096])
def test_key_counts_are_exact_for_districts_inside_and_outside_bitmap(
    spark, monkeypatch, n_bits
):
    monkeypatch.setattr(tallies, "MAX_DISTRICT_BITS", n_bits)
    district_ids = [None, *(f"D{i}" for i in range(160))]
    rows = [
        make_record(product_id, district_id, at=month_idx)
        for step, product_id in enumerate([None, "P1", "P2", "P2"], start=1)
        for district_id in district_ids[::step]
        for month_idx in (0, step, None)
    ]
    records = make_df(spark, rows + rows[::7])
    districts = make_df(
        spark,
        [make_district(f"D{i}") for i in range(10, 170)],
        schemas.DISTRICTS_SCHEMA,
    )
    grouped_keys = (
        records.select(schemas.RECORD_KEY).distinct().groupBy("district_id", "month")
    )
    expected = grouped_keys.agg(count("*"), count("product_id"))
    assert_rows_equal(tallies.count_keys(records, districts), expected)


def get_shuffled_columns(df) -> list[list[str]]:
    """Return the input columns of each shuffle exchange in the query plan."""
    with redirect_stdout(StringIO()) as plan:
        df.explain("formatted")
    exchange_inputs = re.findall(
        r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan.getvalue()
    )
    return [re.findall(r"(\w+)#\d+", columns) for columns in exchange_inputs]
