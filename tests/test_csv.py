"""Tests for CSV exchange files and CSV uploads. All malformed text here is synthetic."""

import csv
import io
from itertools import product as combinations

import pytest

from stocklens import schemas
from stocklens.plans import exports
from stocklens.sources.formats import read_csv, write_csv
from tests.edge_cases import DECEMBER_INDEX
from tests.helpers import (
    assert_rows_equal,
    column,
    make_df,
    month,
    make_product,
    make_record,
)


def enumerate_strings(alphabet: str) -> list[str]:
    return [
        "".join(chars) for n in range(4) for chars in combinations(alphabet, repeat=n)
    ]


def test_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *enumerate_strings(' ,"\\\n\r\t#é\0'),
        None,
        "NA",
        "null",
        "e\N{COMBINING ACUTE ACCENT}" * 9999,
    ]
    rows = [make_product(text, product_name=text, criticality=text) for text in texts]
    products = make_df(
        spark,
        [*rows, dict.fromkeys(schemas.PRODUCTS_SCHEMA.names)],
        schemas.PRODUCTS_SCHEMA,
    )
    write_csv(products, str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), schemas.PRODUCTS_SCHEMA), products)


def test_read_csv_rejects_reordered_header(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,district_id,pop,lat,lon\nNorth,D1,1,2,3\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_csv(spark, str(tmp_path), schemas.DISTRICTS_SCHEMA).count()


def test_order_list_export_overwrites_all_partitions(spark, edge, tmp_path):
    def list_partitions() -> list[str]:
        return sorted(path.name for path in tmp_path.iterdir() if path.is_dir())

    exports.export_order_lists(*edge.star, str(tmp_path))
    assert list_partitions() == ["district=D1", "district=D2", "district=D3"]
    new_records = make_df(spark, [make_record("P1", "D2", DECEMBER_INDEX + 1, 5, 0, 0)])
    exports.export_order_lists(
        new_records, edge.products, edge.districts, str(tmp_path)
    )
    assert list_partitions() == ["district=D2"]
    (order_list,) = tmp_path.glob("*/*.csv")
    assert order_list.read_text().splitlines() == [
        ",".join(exports.ORDER_LIST_SCHEMA.names),
        "D2,P1,Product P1,Vital,10,10000",
    ]
