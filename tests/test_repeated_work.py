"""Tests that backtests avoid redundant computation across policies, trees and months."""

import numpy as np
from pyspark.sql.functions import lit

from stocklens.forecasting import safety_stock
from stocklens.operators import demand, policies
from tests.helpers import (
    assert_rows_equal,
    column,
    get_executed_plan,
    make_df,
    make_record,
)


def test_date_arithmetic_is_shared_across_policies(spark):
    records = make_df(
        spark,
        [make_record(at=month_index, used=10, begin=5) for month_index in (0, 1, 4, 5)],
    )
    histories = demand.demand_histories(records, "stock_beginning")
    histories = histories.withColumn("lead_months", lit(2))
    outcomes = policies.simulate_policies(histories, policies.POLICIES, warm_up=True)
    assert_rows_equal(
        outcomes.select("policy", *policies.OUTCOME_COLUMNS),
        [("alert", 2, 20, 0, 0, 0, 50), ("top_up", 2, 20, 0, 0, 20, 30)],
    )
    single_policy_outcomes = policies.simulate_policies(
        histories, {"top_up": policies.top_up}, warm_up=True
    )
    assert get_executed_plan(outcomes).count("year(") == get_executed_plan(
        single_policy_outcomes
    ).count("year(")


def test_lead_time_demand_does_not_collect_history_per_row(spark):
    consumption = {0: 1, 1: 2, 2: 4, 3: 8, 5: 16, 6: 32, 7: 64, 8: -1, 9: 128}
    series = make_df(
        spark,
        [
            make_record(at=month_index, used=units)
            for month_index, units in consumption.items()
        ],
    )
    examples = safety_stock.build_lead_time_examples(
        series.withColumn("lead_months", lit(2))
    )
    assert column(examples.orderBy("month"), "actual") == [
        6,
        12,
        None,
        None,
        96,
        *[None] * 4,
    ]
    assert "collect_list" not in get_executed_plan(examples)
