"""Tests for ad hoc dashboard filters and saved selections."""

from itertools import groupby

import pytest

from stocklens.operators import joins, slices
from stocklens.operators.records import enrich
from stocklens.queries import dashboard
from tests.helpers import (
    assert_rows_equal,
    column,
    make_df,
    month,
    make_record,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("names", "categories", "start", "end", "months"),
    [
        (["District D1"], ["Malaria"], 1, 2, [1, 2]),
        (["District D1"], ["Malaria"], 1, None, [1]),
        (["District D1"], ["Malaria"], 2, 1, []),
        (["district d1"], ["Malaria"], 1, 2, []),
        ([], ["Malaria"], 1, 2, []),
        (["District D1"], [], 1, 2, []),
    ],
)
def test_apply_slice(spark, edge, names, categories, start, end, months):
    records = make_df(spark, [make_record(at=month_idx) for month_idx in range(4)])
    enriched = enrich(records, edge.products, edge.districts)
    sliced = slices.apply_slice(
        enriched, names, categories, month(start), end and month(end)
    )
    assert sorted(column(sliced, "month")) == [month(month_idx) for month_idx in months]


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (dashboard.selection_category_shares, lambda row: (-row.value, row.category)),
        (
            dashboard.selection_district_stockouts,
            lambda row: (
                row.stockout_rate is None,
                row.stockout_rate or 0,
                row.district_name,
            ),
        ),
    ],
)
def test_selection_rows_are_contiguous_and_sorted(spark, awkward_dir, query, order):
    rows = query(spark, awkward_dir).collect()
    groups = [list(group) for _, group in groupby(rows, lambda row: row.selection_id)]
    assert len(groups) == len({row.selection_id for row in rows}) > 5
    assert all(group == sorted(group, key=order) for group in groups)


def test_selection_trends_match_when_cells_exceed_broadcast_limit(
    spark, awkward_dir, monkeypatch
):
    broadcast_rows = collect_tuples(dashboard.selection_trends(spark, awkward_dir))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert_rows_equal(dashboard.selection_trends(spark, awkward_dir), broadcast_rows)
