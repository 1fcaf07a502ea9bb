"""Test queries against hand-computed results, covering nulls, duplicates, shared names and gaps."""

from datetime import date
from math import nan

import pytest

from stocklens import schemas
from stocklens.operators.slices import Slice
from stocklens.queries import all_queries
from tests.helpers import (
    assert_rows_equal,
    make_district,
    month,
    make_product,
    make_record,
    make_report,
    make_upload,
    write_tables,
)

QUERIES = all_queries()
JAN = month(0)
MID_JAN = date(2023, 1, 15)
FEB = month(1)
APR = month(3)

PRODUCTS = [
    make_product("P1", category="A"),
    make_product("P2", category="A", unit_cost_fcfa=None, criticality="vital"),
    make_product("P3", category="B", unit_cost_fcfa=2, criticality="Essentiel"),
    make_product("P4", category=None, unit_cost_fcfa=5),
    make_product("P5", category="Never reported"),
]
DISTRICTS = [
    make_district("D1", name="North"),
    make_district("D2", name="North", pop=500),
    make_district("D3", name="South"),
    make_district("D4", name=None, pop=0),
    make_district("D5", name="Silent", pop=500),
]
# Positional arguments after the key are consumption, opening stock and receipts.
RECORDS = [
    make_record("P1", "D1", JAN, 100, 150, 50),
    make_record("P1", "D1", JAN, 100, 150, 50),
    make_record("P1", "D2", JAN, 40, 10, 10),
    make_record("P3", "D3", MID_JAN, 10, 10, 0),
    make_record("P1", "D1", FEB, 200, 50, 0),
    make_record("P2", "D1", FEB, None, 5, 0, stockout=None),
    make_record("P1", "D2", FEB, 30, 0, 40),
    make_record("P4", "D3", FEB, -5, 0, 0),
    make_record("p1 ", "D3", FEB, 7, 7, 0),
    make_record("P1", "D1", APR, 50, 0, 0),
    make_record("P1", "D1", APR, 20, 10, 0),
    make_record("P2", "D4", APR, 10, 0, 0),
    make_record("P3", "DX", APR, 10, 10, 0),
    make_record("P3", "D3", APR, 30, 100, 0, stock_end=60),
    make_record(None, None, None, 1, 1, 0, stockout=0, rainfall_mm=nan),
    make_record(None, None, None, 1, 1, 0, stockout=0, rainfall_mm=None),
]
REPORTS = [
    make_report(1, 5, "P1", "D1", JAN, 999),
    *[make_report(2, 5, "P1", "D1", JAN, 60)] * 2,
    make_report(3, 1, "P1", "D1", JAN, 1),
    make_report(4, 23, "P9", "D1", JAN, None, stockout=None),
    make_report(5, 24, "P3", "D3", APR, 30),
    make_report(6, 24, None, "D1", FEB, -3),
    make_report(7, 30, at=date(2025, 12, 1)),
    make_report(8, 30, at=date(2025, 11, 30)),
]
SELECTIONS = [
    (1, ["South", "North", "North", None], ["B", "A"], MID_JAN, APR),
    (2, ["North"], ["A"], JAN, None),
    (3, ["North"], ["A"], JAN, None),
    (4, [], ["A"], JAN, APR),
    (5, ["North"], None, JAN, APR),
    (6, ["north"], ["A"], JAN, APR),
    (7, ["North"], ["A"], APR, JAN),
    (8, ["North"], ["A"], None, APR),
]
UPLOADED_LINES = [
    ",".join(schemas.RECORDS_SCHEMA.names),
    *["P1,D1,2023-01-01,100,150,50,100,0,10.0"] * 2,
    "P3,D1,2023-01-01,1,1,0,0,1,10.0",
    "P2,D1,2023-02-01,NA,5,0,5,,10",
    "P1,D1,2023-02-01,201,50,0,0,1,10.0",
    "P1,D1,2023-04-01,20,10,0,0,true,10.0",
    ",D1,2023-04-01,20,10,0,0,1,10.0",
]

EXPECTED_NORTH_A = {
    JAN: (3, 1, 240, 2400, 2.5 / 3, 1 / 3),
    FEB: (3, 2, 230, 2300, 0.75, 0.5),
    APR: (2, 1, 70, 700, 0.25, 1.0),
    None: (8, 2, 540, 5400, 5.25 / 8, 4 / 7),
}
EXPECTED_SOUTH_B = {
    JAN: (1, 1, 10, 20, 1.0, 1.0),
    APR: (1, 1, 30, 60, 1.0, 0.0),
    None: (2, 1, 40, 80, 1.0, 0.5),
}
EXPECTED_CUBE = {
    **dict.fromkeys([("North", "A"), ("North", None), (None, "A")], EXPECTED_NORTH_A),
    **dict.fromkeys([("South", "B"), ("South", None), (None, "B")], EXPECTED_SOUTH_B),
    (None, None): {
        JAN: (4, 2, 250, 2420, 0.875, 0.5),
        FEB: EXPECTED_NORTH_A[FEB],
        APR: (3, 2, 100, 760, 0.5, 2 / 3),
        None: (10, 3, 580, 5480, 0.725, 5 / 9),
    },
}
EXPECTED_TREND = [(MID_JAN, 10, 1.0), (FEB, 230, 0.5), (APR, 100, 2 / 3)]
EXPECTED_BY_DISTRICT = [("South", 0.5), ("North", 0.75)]
EXPECTED_BY_CATEGORY = [
    ("A", 300, 3000, 0.75, 3000 / 3080),
    ("B", 40, 80, 0.5, 80 / 3080),
]


def build_expected_selection_rows(
    first_rows: list[tuple], shared_row: tuple
) -> list[tuple]:
    return [*((1, *row) for row in first_rows), (2, *shared_row), (3, *shared_row)]


EXPECTED = {
    "slice_options": [
        ("district", "North", True),
        ("district", "South", True),
        ("category", "A", True),
        ("category", "B", True),
        ("first_month", "2023-01-01", True),
        ("last_month", "2023-04-01", True),
    ],
    "dashboard_overview": [
        ("month", "2023-01-01", 240, 2400, 1 / 3, 2400 / 5455),
        ("month", "2023-01-15", 10, 20, 1.0, 20 / 5455),
        ("month", "2023-02-01", 232, 2275, 0.5, 2275 / 5455),
        ("month", "2023-04-01", 100, 760, 2 / 3, 760 / 5455),
        ("district", "North", 540, 5400, 4 / 7, 5400 / 5455),
        ("district", "South", 42, 55, 0.5, 55 / 5455),
        ("category", "A", 540, 5400, 4 / 7, 5400 / 5480),
        ("category", "B", 40, 80, 0.5, 80 / 5480),
    ],
    "selection_trends": build_expected_selection_rows(
        EXPECTED_TREND, (JAN, 240, 1 / 3)
    ),
    "selection_district_stockouts": build_expected_selection_rows(
        EXPECTED_BY_DISTRICT, ("North", 1 / 3)
    ),
    "selection_category_shares": build_expected_selection_rows(
        EXPECTED_BY_CATEGORY, ("A", 240, 2400, 1 / 3, 1.0)
    ),
    "kpi_cube": [
        (*group_key, day, *row)
        for group_key, rows in EXPECTED_CUBE.items()
        for day, row in rows.items()
    ],
    "category_kpis": [("A", 80, 700, 0.5 / 3, 1.0, 2), ("B", 40, 80, 1.0, 0.5, 1)],
    "monthly_kpi_history": [
        (JAN, 250, 2420, 0.875, 0.5, 2, 2, 1, None, None),
        (FEB, 232, 2275, 0.85, 0.5, 2, 2, 1, -0.072, 0.0),
        (APR, 120, 780, 0.5, 0.8, 3, 3, 2, None, None),
    ],
    "kpi_restatements": [
        (JAN, 1, 1, 240, 100, 1 / 3, 0.5),
        (APR, 1, 0, 120, 120, 0.8, 0.8),
    ],
    "district_action_lists": [
        ("D1", "North", 1, "P1", "Product P1", 0, 0.0, 100, 100, 2),
        ("D1", "North", 2, "P1", "Product P1", 0, 0.0, 80, 40, 2),
    ],
    "reorder_budget": [
        ("A", "Vital", 1, 1, 100, 1000, 0, 1000 / 1040),
        ("A", "vital", 1, 1, 20, 0, 1, 0.0),
        ("B", "Essentiel", 1, 1, 20, 40, 0, 40 / 1040),
    ],
    "district_quality_scorecard": [
        ("D1", JAN, 2, 0, 0, 1, 0),
        ("D1", FEB, 2, 0, 2, 0, 0),
        ("D1", APR, 2, 0, 0, 1, 0),
        ("D3", FEB, 2, 1, 0, 0, 1),
        (None, None, 2, 0, 8, 1, 0),
        *((*key, 1, 0, 0, 0, 0) for key in [("D2", JAN), ("D2", FEB), ("D3", JAN)]),
        *((district_id, APR, 1, 0, 0, 0, 0) for district_id in ("D3", "D4", "DX")),
    ],
    "duplicate_keys": [
        ("P1", "D1", JAN, 2, 1, 100, 100),
        ("P1", "D1", APR, 2, 2, 20, 50),
        (None, None, None, 2, 1, 1, 1),
    ],
    "orphan_rows": [
        ("products", "p1 ", "D3", FEB, 7, 7, 0, 0, 1, 10.0),
        ("districts", "P3", "DX", APR, 10, 10, 0, 0, 1, 10.0),
    ],
    "unlisted_id_matches": [
        ("product_id", "p1 ", 1, 7, "P1"),
        ("district_id", "DX", 1, 10, None),
    ],
    "stock_balance_audit": [
        ("P3", "D3", APR, 60, 70, 0, 0, "stock_end"),
        *[(None, None, None, 0, 0, 0, 1, "stockout")] * 2,
    ],
    "upload_reconciliation": [
        ("D1", JAN, 2, 1, 0, 1),
        ("D1", FEB, 2, 1, 1, 0),
        ("D1", APR, 1, 1, 0, 0),
    ],
    "stream_daily_validation": [
        (date(2026, 1, 10), 4, 1, 0, 1, 1, 4),
        (date(2026, 1, 11), 4, 0, 1, 1, 0, 3),
    ],
    "last_known_stock": [
        ("P1", "D1", FEB, 0, 2, 0),
        ("P1", "D2", FEB, 10, 2, 100),
        ("P2", "D1", FEB, 5, 2, None),
        ("P2", "D4", APR, 0, 0, None),
        ("P3", "D3", APR, 60, 0, 120),
        ("P3", "DX", APR, 0, 0, 0),
        ("P4", "D3", FEB, 5, 2, 25),
        ("p1 ", "D3", FEB, 0, 2, None),
    ],
    "opening_stock_breaks": [("P1", "D1", FEB, 50, 100, -50)],
    "per_capita_demand": [
        ("D1", "North", "A", 1000, 6, 470, 0.47, 0.18, 0.47 / 0.18),
        ("D2", "North", "A", 500, 2, 70, 0.14, 0.18, 0.14 / 0.18),
        ("D3", "South", "A", 1000, 0, 0, 0.0, 0.18, 0.0),
        ("D5", "Silent", "A", 500, 0, 0, 0.0, 0.18, 0.0),
        ("D1", "North", "B", 1000, 0, 0, 0.0, 40 / 3000, 0.0),
        ("D2", "North", "B", 500, 0, 0, 0.0, 40 / 3000, 0.0),
        ("D3", "South", "B", 1000, 2, 40, 0.04, 40 / 3000, 3.0),
        ("D5", "Silent", "B", 500, 0, 0, 0.0, 40 / 3000, 0.0),
    ],
}
ORDERED_QUERIES = {
    "selection_district_stockouts",
    "selection_category_shares",
    "category_kpis",
}


@pytest.fixture(scope="module")
def worked_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        products=PRODUCTS,
        districts=DISTRICTS,
        consumption_monthly=RECORDS,
        consumption_reports=REPORTS,
        consumption_files=[make_upload(1, "\n".join(UPLOADED_LINES))],
        dashboard_selections=[
            dict(zip(schemas.SELECTIONS_SCHEMA.names, row)) for row in SELECTIONS
        ],
    )


@pytest.fixture
def run_on(spark, tmp_path):
    """Return a function that runs a named query on custom records."""

    def run_query(name: str, records: list[dict], districts: list[dict] = DISTRICTS):
        tables = {
            "consumption_monthly": records,
            "products": PRODUCTS,
            "districts": districts,
        }
        return QUERIES[name](spark, write_tables(tmp_path / name, **tables))

    return run_query


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(spark, worked_dir, name):
    rows = QUERIES[name](spark, worked_dir).collect()
    if name.startswith("selection_"):
        rows.sort(key=lambda row: row.selection_id)
    assert_rows_equal(rows, EXPECTED[name], ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("trend", EXPECTED_TREND),
        ("by_district", EXPECTED_BY_DISTRICT),
        ("by_category", EXPECTED_BY_CATEGORY),
    ],
)
def test_slice_date_range_is_inclusive(spark, worked_dir, name, expected):
    selection = Slice(["North", "South"], ["A", "B"], MID_JAN, APR)
    assert_rows_equal(
        QUERIES[f"slice_{name}"](spark, worked_dir, selection), expected, ordered=True
    )


def test_slice_options_preselects_five_distinct_district_names(run_on):
    districts = [
        make_district(f"D{i}", name=name)
        for i, name in enumerate(["G", None, *"GFEDCBA"])
    ]
    options_df = run_on(
        "slice_options", [make_record(None, f"D{i}", None) for i in range(8)], districts
    )
    assert_rows_equal(
        options_df, [("district", name, name != "B") for name in "GFEDCB"]
    )


def test_action_list_returns_top_ten_and_counts_all_critical_rows(run_on):
    shortage_records = [
        make_record(used=consumption, begin=0, received=0)
        for consumption in range(12, 0, -1)
    ]
    actions_df = run_on(
        "district_action_lists",
        [*shortage_records, make_record(used=9, begin=9, received=0)],
    )
    expected = [(rank, 2 * rank, 12) for rank in range(1, 11)]
    assert_rows_equal(
        actions_df.select("rank_no", "recommended_order", "n_critical"), expected
    )


def test_reports_multiple_violations_per_row(run_on):
    duplicated_records = [
        make_record("PX", "DX", stock_end=None, stockout=1),
        make_record(used=None, stock_end=3),
    ] * 2
    orphans_df = run_on("orphan_rows", duplicated_records).select("missing_from")
    assert_rows_equal(orphans_df, [("products",), ("districts",)] * 2)
    audit_df = run_on("stock_balance_audit", duplicated_records)
    assert_rows_equal(audit_df, [("PX", "DX", JAN, None, 100, 1, 0, "both")] * 2)


def test_score_equal_to_threshold_does_not_alert(run_on):
    # D1 scores 10, then has a stockout; D2 scores 0 and 80, then recovers; D3 has no next month.
    records = [
        make_record("P1", "D1", JAN, 30, 40, 0),
        *[make_record("P1", "D1", FEB, 5, 0, 0), make_record("P1", "D1", FEB)],
        *[make_record("P1", "D2", JAN), make_record("P1", "D2", MID_JAN, 40, 20, 0)],
        make_record("P1", "D2", FEB),
        *[make_record("P1", "D3", FEB, 5, 0, 0), make_record("P1", "D3", APR, 5, 0, 0)],
    ]
    expected = [
        (0, 2, 2, 1, 0, 0.5, 1.0),
        *((threshold, 2, 1, 0, 1, 0.0, 0.0) for threshold in range(10, 80, 10)),
        *((threshold, 2, 0, 0, 1, None, 0.0) for threshold in (80, 90)),
    ]
    assert_rows_equal(run_on("alert_threshold_backtest", records), expected)


def test_growth_compares_exact_calendar_months(run_on):
    points = [
        (0, 30),
        (MID_JAN, 20),
        (1, 0),
        (2, 5),
        (11, None),
        (12, 75),
        (13, -15),
        (None, 9),
    ]
    records = [
        make_record("P1", "DX", period, consumption) for period, consumption in points
    ]
    expected = [
        ("P1", month(0), 50, None, None, None, None),
        ("P1", month(1), 0, 50, None, -1.0, None),
        ("P1", month(2), 5, 0, None, None, None),
        ("P1", month(12), 75, None, 50, None, 0.5),
        ("P1", month(13), -15, 75, 0, -1.2, None),
    ]
    assert_rows_equal(
        run_on("product_yoy_growth", [*records, make_record("PX")]), expected
    )


def test_rainfall_correlation_requires_twelve_points_and_nonzero_variance(run_on):
    def make_year_of_records(
        district_id: str, rainfall_fn, consumption_fn
    ) -> list[dict]:
        return [
            make_record(
                "P1", district_id, i, consumption_fn(i), rainfall_mm=rainfall_fn(i)
            )
            for i in range(12)
        ]

    records = [
        *make_year_of_records("D1", float, lambda i: 5 - 2 * i) * 2,
        *make_year_of_records("D2", float, lambda i: 7),
        *make_year_of_records("D3", lambda i: 1.0, int),
        *make_year_of_records("DX", lambda i: float(i % 2), lambda i: i % 4),
        *make_year_of_records("D4", lambda i: float(i) or nan, int),
        *[*make_year_of_records("D5", float, int), make_record("P1", "D5", MID_JAN)],
    ]
    expected_stats = {
        "D1": (-1.0, -2.0),
        "D2": (None, 0.0),
        "D3": (None, None),
        "DX": (0.447214, 1.0),
    }
    expected = [
        ("P1", district_id, "A", 12, *stats)
        for district_id, stats in expected_stats.items()
    ]
    assert_rows_equal(run_on("rainfall_demand_correlation", records), expected)
