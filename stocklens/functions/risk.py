"""Stockout risk scores, risk levels and recommended order quantities."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import greatest, lit, rint, when

from stocklens.functions.numeric import clip_lower, clip, round_mean_half_even
from stocklens.schemas import ESSENTIAL, VITAL

LOW, MEDIUM, HIGH = "Low", "Medium", "High"
MAX_SCORE = 100


@dataclass(frozen=True)
class RiskPolicy:
    """Risk score weights and the thresholds for alerts, reorders and high risk."""

    unfilled_points: float = 40
    stockout_points: float = 30
    district_stockout_points: float = 10
    safe_days: float = 15
    points_per_day_short: float = 2
    alert_above: int = 30
    reorder_above: int = 50
    high_above: int = 60
    months_of_cover: int = 2


DEFAULT_POLICY = RiskPolicy()


def _risk_points(
    fill_rate: Column, stockout_points: Column, cover_days: Column, policy: RiskPolicy
) -> Column:
    days_short = greatest(lit(0.0), policy.safe_days - cover_days)
    unfilled_points = (1 - fill_rate) * policy.unfilled_points
    return unfilled_points + stockout_points + days_short * policy.points_per_day_short


def risk_score(
    fill_rate: Column,
    stockout: Column,
    cover_days: Column,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> Column:
    """Return a record's risk score from 0 to 100.

    A null ``cover_days`` adds no points; a null ``fill_rate`` or ``stockout`` gives a null score.
    """
    points = _risk_points(
        fill_rate, stockout.cast("double") * policy.stockout_points, cover_days, policy
    )
    score = rint(clip(points, 0, MAX_SCORE)).cast("int")
    return when(fill_rate.isNotNull() & stockout.isNotNull(), score)


def product_risk_score(
    mean_fill_rate: Column,
    n_stockouts: Column,
    mean_cover_days: Column,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> Column:
    """Return a product's national risk score, uncapped since each district stockout adds to it."""
    points = _risk_points(
        mean_fill_rate,
        n_stockouts * policy.district_stockout_points,
        mean_cover_days,
        policy,
    )
    return when(mean_cover_days.isNotNull(), round_mean_half_even(points).cast("long"))


def risk_level(score: Column, policy: RiskPolicy = DEFAULT_POLICY) -> Column:
    """Classify a score as Low, Medium or High. A score on a threshold takes the lower level."""
    return (
        when(score < 0, None)
        .when(score <= policy.alert_above, LOW)
        .when(score <= policy.high_above, MEDIUM)
        .when(score <= MAX_SCORE, HIGH)
    )


def recommended_order(
    score: Column,
    consumption: Column,
    closing_stock: Column,
    policy: RiskPolicy = DEFAULT_POLICY,
) -> Column:
    """Return the units needed to restock an at-risk pair to the policy's months of cover."""
    order_quantity = clip_lower(consumption * policy.months_of_cover - closing_stock, 0)
    return when(score > policy.reorder_above, order_quantity).when(score.isNotNull(), 0)


def criticality_rank(criticality: Column) -> Column:
    """Return a sort key that puts vital products first, essential ones next and all others last."""
    return when(criticality == VITAL, 1).when(criticality == ESSENTIAL, 2).otherwise(3)
