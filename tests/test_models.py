"""Tests comparing classical fits with NumPy and evaluating trained models on held-out data."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from stocklens import schemas
from stocklens.forecasting import classical, pooled, seasons
from stocklens.operators.demand import monthly_product_totals
from stocklens.operators.joins import inner_join_dimensions
from stocklens.operators.records import deduplicate_records
from stocklens.plans import forecasts as jobs
from stocklens.queries import forecasts
from stocklens.schemas import PAIR_KEY, RECORD_KEY
from stocklens.sources.inputs import InputTables
from tests.awkward_tables import N_MONTHS
from tests.helpers import (
    assert_rows_equal,
    make_df,
    month,
    make_record,
    settings,
    collect_tuples,
)


def test_trend_and_season_match_least_squares(spark, edge):
    rng = random.Random(4)
    series = {
        "P1": {
            month_idx: rng.randrange(900)
            for month_idx in range(170, 200)
            if month_idx % 7
        },
        "P2": {month_idx: 9000 - 60 * month_idx for month_idx in range(120, 150)},
        "P3": {month_idx: rng.randrange(900) for month_idx in range(0, 200, 6)},
        "P4": dict.fromkeys(range(23), 5),
    }
    records = [
        make_record(product_id, "D1", *point)
        for product_id in series
        for point in series[product_id].items()
    ]

    def build_features(month_idx: int) -> list[float]:
        angle = 2 * math.pi * month(month_idx).month / 12
        return [1, month_idx - 199, math.sin(angle), math.cos(angle)]

    # P3 is only observed in January and July, so its seasonal terms are not identifiable.
    expected = [("P3", 34, None, None, None, None)]
    for product_id in ("P1", "P2"):
        coefs, *_ = np.linalg.lstsq(
            list(map(build_features, series[product_id])),
            list(series[product_id].values()),
        )
        forecast = max(0.0, coefs @ build_features(200))
        expected.append(
            (
                product_id,
                len(series[product_id]),
                coefs[0],
                coefs[1],
                math.hypot(*coefs[2:]),
                forecast,
            )
        )
    fitted = classical.trend_season_forecast(make_df(spark, records), edge.products)
    assert_rows_equal(fitted, expected, tolerance=1e-6)


def test_smoothing_of_constant_and_step_series(spark):
    demand = {"D1": [8] * 12, "D2": [0] * 6 + [100] * 6, "D3": [8] * 11}
    rows = [
        make_record("P1", district_id, month_idx, units)
        for district_id in demand
        for month_idx, units in enumerate(demand[district_id])
    ]
    flat, step = (
        classical.smoothed_demand_forecast(make_df(spark, rows))
        .orderBy(PAIR_KEY)
        .collect()
    )
    assert (flat.alpha, flat.forecast, flat.rmse) == (0.1, 8, 0)
    assert (step.alpha, step.forecast) == (0.9, pytest.approx(100 - 100 * 0.1**6))


def test_pooled_model_outperforms_naive_baseline(spark, medium_dir):
    predictions = forecasts.pooled_district_forecast(spark, medium_dir).toPandas()
    errors = (
        predictions[["prediction", "naive"]].sub(predictions.actual, axis=0).abs().sum()
    )
    assert errors.prediction <= 0.9 * errors.naive


def test_national_forecast_includes_only_eligible_products(spark, edge, tmp_path):
    month_ranges = {
        "P1": range(6, 30),
        "P2": range(7, 30),
        "P3": range(29),
        "P999": range(30),
    }
    records = make_df(
        spark,
        [
            make_record(product_id, at=month_idx)
            for product_id in month_ranges
            for month_idx in month_ranges[product_id]
        ],
    )
    forecast = jobs.forecast_national_demand(records, edge.products, str(tmp_path))
    assert_rows_equal(
        forecast, [("P1", month(29 + h), h, 100, 100.0) for h in (1, 2, 3)]
    )


def test_single_month_history_forecasts_last_consumption(edge, tmp_path):
    orders = jobs.order_from_forecast(*edge.star, str(tmp_path)).collect()
    assert len(orders) == 12 and all(
        row.forecast == row.last_consumption for row in orders
    )


def test_reloaded_model_gives_identical_predictions(spark, awkward_dir, tmp_path):
    inputs = InputTables(spark, awkward_dir)
    series = inner_join_dimensions(
        deduplicate_records(inputs.records), inputs.products
    ).dropna(subset="consumption")
    examples = pooled.build_examples(
        series.select(*RECORD_KEY, "category", "consumption"), PAIR_KEY
    )
    trained = pooled.DemandModel.train(examples, str(tmp_path))
    reloaded = pooled.DemandModel.load(spark, str(tmp_path))
    assert_rows_equal(
        reloaded.predict(examples), trained.predict(examples), tolerance=0
    )


@pytest.mark.parametrize(
    ("job", "target", "is_kept"),
    [
        (jobs.backtest_pooled_model, "consumption", "consumption IS NOT NULL"),
        (jobs.predict_stockouts, "stockout", "stockout IN (0, 1)"),
    ],
)
def test_backtests_cover_holdout_rows_without_data_leakage(
    spark, awkward_dir, tmp_path, job, target, is_kept
):
    records, products, districts = InputTables(spark, awkward_dir).star
    valid_df = inner_join_dimensions(
        deduplicate_records(records), products, districts
    ).where(is_kept)
    labels = {
        tuple(key): label
        for *key, label in collect_tuples(valid_df.select(*RECORD_KEY, target))
    }
    expected = [
        (
            *pair,
            month(month_idx),
            labels[*pair, month(month_idx)],
            labels[*pair, month(month_idx - 1)],
        )
        for pair in {key[:2] for key in labels}
        for month_idx in range(N_MONTHS - 6, N_MONTHS)
        if (*pair, month(month_idx)) in labels
        and (*pair, month(month_idx - 1)) in labels
    ]
    baseline_rows = collect_tuples(job(records, products, districts, f"{tmp_path}/a"))
    assert_rows_equal([row[:-1] for row in baseline_rows], expected)
    assert all(0 <= row[-1] < math.inf for row in baseline_rows)

    holdout_start = month(N_MONTHS - 6)
    perturbed_columns = {
        name: when(col("month") >= holdout_start, 1 - col(name)).otherwise(col(name))
        for name in schemas.RECORD_VALUE_COLUMNS
    }
    perturbed_rows = collect_tuples(
        job(
            records.withColumns(perturbed_columns), products, districts, f"{tmp_path}/b"
        )
    )
    before, after = (
        [(*row[:2], row[-1]) for row in rows if row[2] == holdout_start]
        for rows in (baseline_rows, perturbed_rows)
    )
    assert before
    assert_rows_equal(after, before)


def test_stockout_probabilities_are_discriminative_and_calibrated(
    spark, medium_dir, tmp_path
):
    predictions = forecasts.predict_next_month_stockout(
        spark, medium_dir, str(tmp_path)
    ).toPandas()
    n_positive = predictions.actual.sum()
    n_negative = (1 - predictions.actual).sum()
    roc_auc = (
        predictions.probability.rank()[predictions.actual == 1].mean()
        - (n_positive + 1) / 2
    ) / n_negative
    assert roc_auc >= 0.75
    assert (
        (predictions.probability - predictions.actual) ** 2
    ).mean() < predictions.actual.var(ddof=0)
    next_month = spark.read.parquet(
        f"{tmp_path}/stockout_prediction/next_month"
    ).toPandas()
    assert (
        next_month.month.nunique() == 1
        and next_month.month[0] > predictions.month.max()
    )
    assert next_month.probability.between(0, 1).all()


def test_clusters_are_compact_converged_and_deterministic(spark, medium_dir):
    inputs = InputTables(spark, medium_dir)
    totals = monthly_product_totals(inputs.records, inputs.products).toPandas()
    totals["month"] = [month_date.month for month_date in totals.month]
    means = totals.pivot_table("total_consumption", "product_id", "month")
    means = means[(means > 0).all(axis=1)]
    profiles = means.div(means.mean(axis=1), axis=0)

    clusters = forecasts.seasonal_profile_clusters(spark, medium_dir).toArrow()
    assignments = clusters.to_pandas().set_index("product_id").sort_index()
    assert assignments.peak_month.to_dict() == means.idxmax(axis=1).to_dict()
    centroids = profiles.groupby(assignments.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(assignments.distance) == pytest.approx(
        distances[range(len(assignments)), assignments.cluster]
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert_rows_equal(
            forecasts.seasonal_profile_clusters(spark, medium_dir), clusters
        )


@pytest.mark.parametrize("months", [11, 12])
def test_clustering_fewer_profiles_than_clusters(spark, edge, months):
    records = make_df(
        spark,
        [
            make_record(product_id, at=month_idx)
            for product_id in ("P1", "P2")
            for month_idx in range(months)
        ],
    )
    profiles = seasons.build_seasonal_profiles(
        monthly_product_totals(records, edge.products)
    )
    expected = [("P1", 1, 0, 0.0), ("P2", 1, 0, 0.0)] if months == 12 else []
    assert_rows_equal(seasons.cluster_profiles(profiles), expected)
