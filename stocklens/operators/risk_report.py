"""The national risk report: product risk, district KPIs and yearly consumption by category.

Null and unmatched ids are kept as separate groups rather than filtered out, so the totals reconcile
with the raw table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, avg, col, count_if, desc, desc_nulls_first

from stocklens.functions.risk import DEFAULT_POLICY, RiskPolicy, product_risk_score
from stocklens.operators.joins import lookup, with_products
from stocklens.operators.months import filter_latest_month
from stocklens.operators.ordering import top_n_ranked, with_running_totals
from stocklens.sources.workspace import checkpointed


def district_kpis(enriched: DataFrame) -> DataFrame:
    """Compute KPIs for each district id and month value in the data."""
    return (
        enriched.groupBy("district_id", "name", "month")
        .agg(
            F.sum("consumption").alias("total_consumption"),
            F.sum("consumption_value").alias("total_value"),
            avg("fill_rate").alias("avg_fill_rate"),
            avg("stockout").alias("stockout_rate"),
            count_if(col("stockout") > 0).alias("n_products_stockout"),
        )
        .orderBy("district_id", "month")
    )


def product_risk(enriched: DataFrame, policy: RiskPolicy = DEFAULT_POLICY) -> DataFrame:
    """Score each product's national risk in the latest month. The score is null without demand."""
    score = product_risk_score(
        col("avg_fill_rate"), col("total_stockouts"), col("avg_days_of_stock"), policy
    )
    return (
        filter_latest_month(enriched)
        .groupBy("product_id", "product_name", "criticality")
        .agg(
            F.sum("stockout").alias("total_stockouts"),
            avg("days_of_stock").alias("avg_days_of_stock"),
            avg("fill_rate").alias("avg_fill_rate"),
            F.sum("consumption").alias("total_consumption"),
        )
        .withColumn("risk_score", score)
    )


def with_risk_rank(risks: DataFrame) -> DataFrame:
    """Add ``risk_rank``: one more than the number of products with a higher score.

    Ranks are computed from a histogram of scores to avoid a global sort of the products. The
    scores are checkpointed, which avoids recomputation and keeps the histogram and rows consistent.
    """
    risks = checkpointed(risks)
    histogram = risks.dropna(subset="risk_score").groupBy("risk_score").count()
    cumulative = with_running_totals(histogram, [desc("risk_score")], "count")
    rank = col("running_count") - col("count") + 1
    return lookup(
        risks, cumulative.select("risk_score", rank.alias("risk_rank")), "risk_score"
    )


def top_risk_products(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` highest-risk products. Null scores sort first so that they get reviewed."""
    order = [desc_nulls_first("risk_score"), asc("product_id")]
    return top_n_ranked(product_risk(enriched), order, n)


def product_yearly(records: DataFrame, products: DataFrame) -> DataFrame:
    """Sum consumption per product and year before joining to the product master."""
    yearly = records.groupBy("product_id", F.year("month").alias("year"))
    return with_products(
        yearly.agg(F.sum("consumption").alias("consumption")), products
    )


def category_yearly(enriched: DataFrame) -> DataFrame:
    """Sum consumption per year and category, from enriched records or :func:`product_yearly`."""
    return (
        enriched.dropna(subset="year")
        .groupBy("year", "category")
        .agg(F.sum("consumption").alias("consumption"))
        .orderBy("year", "category")
    )


def category_year_pivot(
    yearly: DataFrame, years: Sequence[int] | None = None
) -> DataFrame:
    """Pivot :func:`category_yearly` into ``year_<n>`` columns for ``years`` (default: all)."""
    pivoted = (
        yearly.groupBy("category")
        .pivot("year", years and list(years))
        .sum("consumption")
    )
    renames = {year: f"year_{year}" for year in pivoted.columns[1:]}
    return pivoted.withColumnsRenamed(renames).orderBy("category")
