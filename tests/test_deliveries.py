"""Tests for incremental runs on one output folder: batches accumulate and no stale data is served."""

from datetime import UTC, datetime
from itertools import count
from math import nan

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocklens.__main__ import main
from stocklens.queries import loading
from stocklens.queries import marts as queries
from stocklens.schemas import MART_SCHEMAS, REPORTS_SCHEMA
from tests.helpers import (
    assert_rows_equal,
    column,
    make_district,
    get_file_mtimes,
    month,
    make_product,
    make_record,
    make_report,
    settings,
    collect_tuples,
    make_upload,
    write_tables,
)

HISTORICAL_RECORDS = [
    make_record(product_id, at=month_idx)
    for product_id in ("P1", "P2")
    for month_idx in range(26)
]
PRICE_CSV_HEADER = "product_id,product_name,unit_cost_fcfa\n"


@pytest.fixture
def tables(tmp_path):
    """Return a factory that writes the default tables, with any overrides, to a new data folder."""
    defaults = {
        "consumption_monthly": HISTORICAL_RECORDS,
        "products": [make_product("P1"), make_product("P2")],
        "districts": [make_district()],
    }
    counter = count()
    return lambda **overrides: write_tables(
        tmp_path / f"data{next(counter)}", **defaults | overrides
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


def test_refresh_preserves_earlier_corrections(spark, tables, out):
    for correction in (
        make_report(1, 1, "P1", used=5),
        make_report(2, 2, "P2", used=7),
    ):
        mart = loading.refresh_product_monthly(
            spark, tables(consumption_reports=[correction]), out
        )
    first_month = mart.where(mart.month == month(0))
    actual = first_month.select("product_id", "total_consumption", "refreshed")
    assert_rows_equal(actual, [("P1", 5, True), ("P2", 7, True)])


def test_catalogue_upserts_accumulate_and_ignore_replayed_uploads(spark, tables, out):
    first_dir = tables(
        product_files=[
            make_upload(1, PRICE_CSV_HEADER + "P7,Seven,7\nP1,One,11\n,Nameless,1")
        ]
    )
    second_dir = tables(
        product_files=[
            make_upload(2, PRICE_CSV_HEADER + "P8,Eight,8\nP1,One,12\nP9,,1", hour=1)
        ]
    )
    for data_dir in (first_dir, second_dir, first_dir):
        merged = loading.upsert_product_master(spark, data_dir, out)
    existing = [("P1", 12, "updated"), ("P2", 10, "unchanged")]
    inserted = [("P7", 7, "inserted"), ("P8", 8, "inserted")]
    assert_rows_equal(
        merged.select("product_id", "unit_cost_fcfa", "status"), existing + inserted
    )
    assert sorted(
        column(spark.read.parquet(f"{out}/catalogue/quarantine"), "file_id")
    ) == [1, 2]


def test_price_history_accumulates_across_batches(spark, tables, out):
    first_batch = [
        make_upload(1, PRICE_CSV_HEADER + "P1,One,15\nP1,One,20", 10),
        make_upload(2, PRICE_CSV_HEADER + "P1,One,20", 15),
    ]
    second_batch = [
        make_upload(3, PRICE_CSV_HEADER + "P1,One,\nP7,Seven,7", 20),
        make_upload(4, PRICE_CSV_HEADER + "P1,One,30", 30),
    ]
    reports = [make_report(hour, hour, at=hour, used=2) for hour in (9, 10, 25)] + [
        make_report(1, 19, "P7")
    ]
    for uploads in (first_batch, second_batch, first_batch):
        data_dir = tables(product_files=uploads, consumption_reports=reports)
        valuations = loading.value_at_historic_prices(spark, data_dir, out)
    actual = valuations.select("report_id", "value_then_fcfa", "value_now_fcfa")
    assert_rows_equal(
        actual, [(9, 20, 60), (10, 40, 60), (25, None, 60), (1, None, 700)]
    )
    periods = spark.read.parquet(f"{out}/price_history/periods").where(
        "product_id = 'P1'"
    )
    _, prices, starts, ends = zip(*collect_tuples(periods.orderBy("valid_from")))
    assert prices == (10, 20, None, 30) and (*starts, None) == (None, *ends)


def test_catalogue_update_rewrites_only_affected_partitions(spark, tables, out):
    def apply_upload(file_id: int, header: str, line: str) -> set[tuple[str, str]]:
        mtimes_before = get_file_mtimes(out)
        uploads = [make_upload(file_id, header + line, hour=file_id)]
        data_dir = tables(consumption_monthly=records, product_files=uploads)
        queries.update_all_marts(spark, data_dir, out)
        written_paths = (
            path for path, _ in get_file_mtimes(out).items() - mtimes_before.items()
        )
        return {
            path.parts[-3:-1] for path in written_paths if path.suffix == ".parquet"
        }

    records = [
        make_record("P1", at=0),
        make_record("P2", at=0),
        make_record("P2", at=1),
    ]
    apply_upload(1, PRICE_CSV_HEADER, "P1,One,99")
    assert apply_upload(1, PRICE_CSV_HEADER, "P1,One,99") == set()
    bucket_rewrites = apply_upload(2, PRICE_CSV_HEADER, "P1,One,99")
    assert {table for table, _ in bucket_rewrites} == {"products", "rows"} and len(
        bucket_rewrites
    ) == 2
    lead_time_rewrites = apply_upload(
        3, "product_id,product_name,lead_time_days\n", "P1,One,60"
    )
    assert lead_time_rewrites == bucket_rewrites | {("enriched", f"month={month(0)}")}


def test_month_is_cleared_when_its_last_product_is_excluded(spark, tables, out):
    uncategorised = make_upload(1, "product_id,product_name,category\nP1,One,")
    records = [make_record("P1", at=0), make_record("P2", at=1)]
    data_dir = tables(consumption_monthly=records, product_files=[uncategorised])
    totals = queries.update_all_marts(spark, data_dir, out).where(
        "mart = 'product_monthly'"
    )
    assert collect_tuples(totals) == [("product_monthly", month(1), 1, 100, 1000)]


def test_cleans_raw_folder_and_serves_dashboard(spark, tmp_path, out):
    def write_records(months: list) -> None:
        loosely_typed_columns = {
            "month": months,
            "consumption": [3.0, nan],
            "stockout": [True, None],
        }
        other_columns = {
            "district_id": ["D1"] * 2,
            "product_id": ["P1"] * 2,
            "a.remark": [1.5, nan],
        }
        pq.write_table(
            pa.table(loosely_typed_columns | other_columns),
            raw_dir / "consumption_monthly.parquet",
        )

    (raw_dir := tmp_path / "raw").mkdir()
    write_records([datetime(2023, 1, 1, tzinfo=UTC), datetime(2023, 2, 1, tzinfo=UTC)])
    (raw_dir / "products.csv").write_text(
        'category,unit_cost_fcfa,product_id\n" A,""b""",4.0,P1\n'
    )
    with pytest.raises(Exception, match="districts.csv"):
        queries.clean_raw_folder(spark, str(raw_dir), out)
    (raw_dir / "districts.csv").write_text("name,district_id\nNA,D1\n")
    input_mtimes = get_file_mtimes(raw_dir)
    with settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        enriched = queries.clean_raw_folder(spark, str(raw_dir), out)
    assert_rows_equal(
        enriched.select(
            "month", "stock_end", "stockout", "category", "pop", "consumption_value"
        ),
        [
            (month(0), 0, 1, ' A,"b"', None, 12),
            (month(1), 0, None, ' A,"b"', None, None),
        ],
    )
    assert get_file_mtimes(raw_dir) == input_mtimes

    output_mtimes = get_file_mtimes(out)
    write_records(["2023-01-01", "2023"])
    with pytest.raises(Exception, match="unreadable month: 2023"):
        queries.clean_raw_folder(spark, str(raw_dir), out)
    filter_args = [
        "--districts",
        "NA",
        "--categories",
        ' A,"b"',
        "--start",
        "2023-01-01",
    ]
    main(
        [
            "dashboard_from_marts",
            "nowhere",
            "--out-dir",
            out,
            *filter_args,
            "--save",
            f"{out}-panels",
        ]
    )
    labels = [("month", "2023-01-01"), ("district", "NA"), ("category", ' A,"b"')]
    expected = [(*label, 3, 12, 1.0, 1.0, None, None, None, None) for label in labels]
    assert_rows_equal(spark.read.parquet(f"{out}-panels"), expected)
    assert (
        spark.table("dashboard_critical_alerts").isEmpty()
        and get_file_mtimes(out) == output_mtimes
    )


def test_repairs_are_logged_and_row_counts_reconcile(spark, tables, out):
    dirty_records = [
        make_record(
            " p1",
            "d1",
            month(0).replace(day=9),
            -4,
            10,
            5,
            stock_end=3,
            rainfall_mm=nan,
        ),
        *[
            make_record(at=1, stock_end=7, stockout=1),
            make_record("p1", at=1, stock_end=7, stockout=1),
        ],
        make_record(at=2, begin=None, received=500, stock_end=1),
        make_record(at=3, used=None, stock_end=0),
        *[
            make_record(at=4),
            make_record(at=4, used=1),
            make_record("PX"),
            make_record(at=None),
            make_record(at=None),
        ],
    ]
    repaired = loading.repair_stock_records(
        spark, tables(consumption_monthly=dirty_records), out
    )
    expected = [
        ("P1", "D1", month(0), 12, 10, 5, 3, 0, None, True),
        ("P1", "D1", month(1), 100, 150, 50, 100, 0, 10.0, True),
        ("P1", "D1", month(2), 100, None, 500, 1, 0, 10.0, False),
        ("P1", "D1", month(3), None, 150, 50, 0, 1, 10.0, True),
    ]
    assert_rows_equal(repaired, expected)
    changes, quarantine, counts, records = (
        spark.read.parquet(f"{out}/repairs/{table}")
        for table in ("changes", "quarantine", "reconciliation", "records")
    )
    assert_rows_equal(
        changes.select("column_name", "old_value", "new_value"),
        [
            *[("product_id", " p1", "P1"), ("district_id", "d1", "D1")],
            *[("month", "2023-01-09", "2023-01-01"), ("consumption", "-4", "12")],
            *[("rainfall_mm", "NaN", None), ("stock_end", "7", "100")],
            *[("stockout", "1", "0"), ("stockout", "0", "1")],
        ],
    )
    reasons = ["conflicting versions"] * 2 + ["missing month", "unlisted product_id"]
    assert sorted(column(quarantine, "reason")) == reasons and collect_tuples(
        counts
    ) == [(10, 4, 4, 2)]

    rerun_dir = tables(consumption_monthly=records.toArrow().to_pylist())
    unchanged = [(*row[:-1], False) for row in expected]
    assert_rows_equal(loading.repair_stock_records(spark, rerun_dir, out), unchanged)
    assert spark.read.parquet(f"{out}/repairs/changes").isEmpty()
