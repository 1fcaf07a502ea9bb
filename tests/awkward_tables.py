"""Generate small input tables with a high rate of edge cases.

All data, including the malformed CSV lines, is synthetic test data.
"""

import math
import random
from datetime import date

from stocklens import schemas
from tests.helpers import (
    make_district,
    month,
    make_product,
    make_record,
    make_report,
    make_upload,
)

N_MONTHS = 34
EDGE_CASE_STRINGS = [
    "",
    " padded ",
    'say "ah"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "É",
    "NA",
]
CATEGORIES = [
    "Antiparasitaire",
    "Anti-infectieux",
    "antiparasitaire",
    "",
    "x" * 51,
    None,
]
VALID_NUMBER_STRINGS = [
    "12",
    "-3",
    "7.0",
    "007",
    "",
    "NA",
    "NaN",
    '"5"',
    '""',
    "9223372036854775807",
]
INVALID_NUMBER_STRINGS = [
    "7.5",
    " 4",
    "+4",
    "1e3",
    "ten",
    "9223372036854775808",
    "4.",
    '"1,5"',
    "٣",
]
CSV_VALUES = {
    "product_id": (
        ["P1", "P2", "P3", "NEW", '"P4"', "", "P1 ", "far-too-long-id"],
        ['"open'],
    ),
    "district_id": (["D1", "d1", '"D,2"', "NA"], ['"shut"ajar']),
    "month": (
        ["2024-02-29", "2025-01-01 00:00:00", ""],
        ["2025-02-30", "2025-1-1", "2025-01"],
    ),
    "stockout": (["0", "1", "TRUE", "false", '"True"', "NaN"], ["2", "1.0", "yes"]),
    "rainfall_mm": (["0", "-1.25", "80.5", "NaN"], [".5", "1,5", "inf"]),
    "product_name": (
        ['"a ""b"", c"', "back\\", " é ", '5" gauze', "NA", "n" * 101],
        ['"'],
    ),
    "category": (["Antiparasitaire", '"Vaccins, sérums"', ""], ['"a""']),
    "criticality": (["Vital", "Essentiel", "", "vital"], ["a,b"]),
    "remark": (["fine", '"x,y"', "", "lone\rreturn"], ['"']),
}


def _generate_products(rng: random.Random) -> list[dict]:
    rows = [
        make_product(f"P{i}", category=CATEGORIES[i % 2], unit_cost_fcfa=7**i)
        for i in range(1, 9)
    ]
    for i, name in enumerate([*EDGE_CASE_STRINGS, None, "n" * 101]):
        attributes = {
            "category": rng.choice(CATEGORIES),
            "unit_cost_fcfa": rng.choice([0, 7, 7, -2, None]),
            "lead_time_days": rng.choice([0, 90, None]),
            "shelf_life_months": rng.choice([0, 1, 2, None]),
            "criticality": rng.choice(
                [*schemas.CRITICALITIES, "Vital", "vital", "", None]
            ),
        }
        rows.append(make_product(f"Q{i}", product_name=name, **attributes))
    return [*rows, make_product(""), make_product("never-reported")]


def _generate_districts() -> list[dict]:
    return [
        make_district("D1", name="Twin"),
        make_district("D2", name="Twin", lon=2.0),
        make_district("D3", name='Saint "É", nord ', lat=math.nan),
        make_district("007", name=None, pop=None),
        make_district("a/b=c", name="", pop=0),
        make_district("", name="n" * 51),
        make_district("D0", name="Silent"),
    ]


def _generate_record_values(rng: random.Random) -> dict:
    consumption = rng.choice(
        [0, 8, 16, 40, 100, 120, rng.randrange(200), rng.randrange(200), 5000, -5]
    )
    row = make_record(
        used=consumption,
        begin=rng.choice([0, 10, 60, 3000]),
        received=rng.choice([0, 5, 40]),
    )
    row["rainfall_mm"] = rng.choice([0.0, 12.5, rng.random() * 99, math.nan])
    if rng.random() < 0.1:
        row |= {
            "stock_end": rng.choice([-4, 0, 1]),
            "stockout": rng.choice([0, 1, 1, 2]),
        }
    return {
        name: None if rng.random() < 0.05 else row[name]
        for name in schemas.RECORD_VALUE_COLUMNS
    }


def _generate_record_key(
    rng: random.Random, product_id: str, district_id: str, month_index: int
) -> dict:
    record_date = month(month_index).replace(
        day=15 if rng.random() < 0.05 and month_index != N_MONTHS - 1 else 1
    )
    key = {"product_id": product_id, "district_id": district_id, "month": record_date}
    return {name: None if rng.random() < 0.02 else value for name, value in key.items()}


def _generate_csv_uploads(rng: random.Random, columns: list[str]) -> list[dict]:
    contents = [None, "", ",".join(columns), '"' + ",".join(columns) + "\nP1"]
    for _ in range(12):
        header = rng.sample(
            [*columns, "remark"], rng.randint(len(columns) - 1, len(columns) + 1)
        )
        lines = [
            ",".join(f'"{name}"' if rng.random() < 0.2 else name for name in header)
        ]
        for _ in range(rng.randrange(25)):
            choices = (
                CSV_VALUES.get(name, (VALID_NUMBER_STRINGS, INVALID_NUMBER_STRINGS))
                for name in header
            )
            fields = (
                rng.choice(invalid if rng.random() < 0.06 else valid)
                for valid, invalid in choices
            )
            line = ",".join(fields)
            lines.append(
                rng.choice(
                    [line] * 12 + ["", line[:9], line + ",", lines[0], lines[-1]]
                )
            )
        line_ending = rng.choice(["\n", "\r\n"])
        bom = rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        contents.append(bom + line_ending.join(lines) + rng.choice(["", line_ending]))
    contents += rng.choices(contents, k=6)
    rng.shuffle(contents)
    file_ids = rng.sample(range(100), len(contents))
    return [
        make_upload(file_id, text, rng.randrange(4))
        for file_id, text in zip(file_ids, contents)
    ]


def _generate_selections(
    rng: random.Random, district_names: list[str | None]
) -> list[dict]:
    def sample_or_none(values: list) -> list | None:
        return None if rng.random() < 0.1 else rng.choices(values, k=rng.randrange(7))

    filters = [
        {
            "district_names": sample_or_none([*district_names, "twin"]),
            "categories": sample_or_none(CATEGORIES),
            "start_date": rng.choice(
                [month(0), month(3), date(2023, 6, 10), month(30), None]
            ),
            "end_date": rng.choice([month(12), date(2025, 2, 15), month(40), None]),
        }
        for _ in range(40)
    ]
    return [
        {"selection_id": i} | selection
        for i, selection in enumerate(filters + filters[:10])
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    products = _generate_products(rng)
    districts = _generate_districts()
    product_ids = [row["product_id"] for row in products[:-1]] + [
        "p1",
        "unlisted-product",
    ]
    district_ids = [row["district_id"] for row in districts[:-1]] + ["D1 "]
    records, reports = [], []
    for product_id in product_ids:
        for district_id in rng.sample(district_ids, rng.randint(1, 5)):
            for month_index in range(
                rng.choice([0, 0, 0, 20]), rng.choice([N_MONTHS] * 5 + [28])
            ):
                if month_index != 9 and rng.random() < 0.93:
                    records.append(
                        _generate_record_key(rng, product_id, district_id, month_index)
                        | _generate_record_values(rng)
                    )
            for month_index in rng.choices(range(N_MONTHS - 2, N_MONTHS + 3), k=8):
                base_report = make_report(
                    len(reports) * 37 % 1009, rng.choice([0, 1, 23, 24, 600, 1500])
                )
                reports.append(
                    base_report
                    | _generate_record_key(rng, product_id, district_id, month_index)
                    | _generate_record_values(rng)
                )
    records += rng.choices(records, k=150) + [
        r | _generate_record_values(rng) for r in rng.choices(records, k=80)
    ]
    reports += rng.choices(reports, k=60)
    rng.shuffle(records)
    rng.shuffle(reports)
    return {
        "products": products,
        "districts": districts,
        "consumption_monthly": records,
        "consumption_reports": reports,
        "consumption_files": _generate_csv_uploads(rng, schemas.RECORDS_SCHEMA.names),
        "product_files": _generate_csv_uploads(rng, schemas.PRODUCTS_SCHEMA.names),
        "dashboard_selections": _generate_selections(
            rng, [row["name"] for row in districts]
        ),
    }
