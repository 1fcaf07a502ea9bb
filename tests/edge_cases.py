"""Twelve records for one month covering formula boundary cases, with hand-calculated results."""

from tests.helpers import make_district, make_product, make_record

DECEMBER_INDEX = 35

PRODUCTS = [
    make_product("P1", category="Malaria", criticality="Vital", unit_cost_fcfa=1_000),
    make_product(
        "P2", category="Antibiotics", criticality="Essentiel", unit_cost_fcfa=500
    ),
    make_product(
        "P3", category="Vitamins", criticality="Non-essentiel", unit_cost_fcfa=14_000
    ),
    make_product("P4", category="Malaria", criticality="Vital", unit_cost_fcfa=2_000),
]
DISTRICTS = [
    make_district("D1"),
    make_district("D2"),
    make_district("D3", name='Étang, "nord"'),
]

# Input (product, district, used, opening, received), expected (fill rate, days, score, level, order)
CASES = [
    (("P1", "D1", 100, 150, 50), (1.0, 30.0, 0, "Low", 0)),
    (
        ("P1", "D2", 100, 40, 60),
        (1.0, 0.0, 60, "Medium", 200),
    ),  # exactly at the High threshold
    (("P1", "D3", 100, 30, 30), (0.6, 0.0, 76, "High", 200)),
    (("P2", "D1", 100, 0, 0), (0.0, 0.0, 100, "High", 200)),
    (
        ("P2", "D2", 16, 10, 5),
        (0.9375, 0.0, 62, "High", 32),
    ),  # 62.5 rounds half to even
    (
        ("P2", "D3", 1000, 501, 500),
        (1.0, 0.0, 30, "Low", 0),
    ),  # no alert with one unit in stock
    (
        ("P3", "D1", 200_000, 200_000, 100_000),
        (1.0, 15.0, 0, "Low", 0),
    ),  # value overflows int32
    (
        ("P3", "D2", 120, 100, 21),
        (1.0, 0.2, 30, "Low", 0),
    ),  # rounding half up would give 0.3
    (
        ("P3", "D3", 200, 153, 100),
        (1.0, 8.0, 14, "Low", 0),
    ),  # decimal rounding would give 7.9
    (("P4", "D1", 0, 0, 0), (1.0, None, 30, "Low", 0)),  # a stockout without demand
    (("P4", "D2", 0, 10, 0), (1.0, None, 0, "Low", 0)),
    (("P4", "D3", 0, 0, 5), (1.0, None, 0, "Low", 0)),
]
RECORDS = [make_record(*inputs[:2], DECEMBER_INDEX, *inputs[2:]) for inputs, _ in CASES]

DIRTY_RECORDS = [
    *RECORDS,
    RECORDS[0],
    RECORDS[0],
    make_record(at=DECEMBER_INDEX - 3, used=-5),
    make_record(at=DECEMBER_INDEX - 4, stock_beginning=None),
    make_record("P999", at=DECEMBER_INDEX),
    make_record("P1", "D99", at=DECEMBER_INDEX),
]
