"""Approximate metrics from sketches and samples, where exact ones would need a full shuffle."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lit,
    percentile_approx,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    try_divide,
    when,
    xxhash64,
)

from stocklens.functions.aggregates import total
from stocklens.functions.dates import month_index
from stocklens.functions.stock import cover_days
from stocklens.operators.joins import inner_join_dimensions
from stocklens.operators.months import by_calendar_month

# The standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96


def approx_products_in_stockout(
    records: DataFrame, months: int = 12, log2_sketch_size: int = 13
) -> DataFrame:
    """Estimate rolling distinct counts of reported and stocked-out products per district and month.

    Each month is sketched once and the sketches are merged over the trailing ``months``. A theta
    sketch keeps the smallest hashes, so duplicates and row order do not affect it. It is exact up
    to its size; beyond that the default has a standard error of about 1.1%.
    """
    product_hash = when(isnotnull("product_id"), xxhash64("product_id"))
    stockout_hash = when(col("stockout") == 1, product_hash)
    sketch_inputs = {"products_reported": product_hash, "products_out": stockout_hash}
    sketches = [
        theta_sketch_agg(value, log2_sketch_size).alias(name)
        for name, value in sketch_inputs.items()
    ]
    window = (
        Window.partitionBy("district_id").orderBy("index").rangeBetween(1 - months, 0)
    )
    estimates = {
        name: theta_sketch_estimate(
            theta_union_agg(name, log2_sketch_size).over(window)
        )
        for name in sketch_inputs
    }
    return (
        by_calendar_month(records.dropna(subset=["district_id", "month"]))
        .groupBy("district_id", "month")
        .agg(*sketches)
        .withColumn("index", month_index("month"))
        .withColumns(estimates)
        .drop("index")
    )


def approx_cover_quantiles(
    records: DataFrame, products: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate the p10, p50 and p90 of days of stock per category and calendar month.

    The rank error of each estimate is at most ``1 / accuracy`` of the group's size.
    """
    stock_cover = (
        by_calendar_month(records.where(col("consumption") > 0))
        .dropna(subset=["month", "stock_end"])
        .withColumn("days", cover_days(col("stock_end"), col("consumption")))
    )
    percents = (10, 50, 90)
    quantiles = percentile_approx(
        "days", [percent / 100 for percent in percents], accuracy
    )
    return (
        inner_join_dimensions(stock_cover, products.dropna(subset="category"))
        .groupBy("category", "month")
        .agg(
            count("*").alias("n_rows"),
            *(
                quantiles[i].alias(f"p{percent}_days")
                for i, percent in enumerate(percents)
            ),
        )
    )


def sample_stored_rows(
    records: DataFrame, fraction: float, seed: int = 42
) -> DataFrame:
    """Sample each record of a Parquet table independently with probability ``fraction``.

    Selection uses a hash of the record's position in its file. Unlike ``DataFrame.sample``, it
    therefore does not depend on how the files are split into tasks, or on the cluster size.
    """
    metadata = records.metadataColumn("_metadata")
    row_hash = xxhash64(
        lit(seed), metadata["file_name"], metadata["row_index"], "product_id"
    )
    return records.where(row_hash / 2.0**64 + 0.5 < fraction)


def category_preview(sample: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate each category's stockout rate and 95% margin of error from a random ``sample``."""
    per_product = sample.groupBy("product_id").agg(
        count("stockout").alias("flagged"), count_if(col("stockout") == 1).alias("out")
    )
    rate = col("stockout_rate")
    return (
        products.dropna(subset="category")
        .join(per_product, "product_id", "left")
        .groupBy("category")
        .agg(
            total("flagged").alias("sampled_rows"),
            try_divide(F.sum("out"), F.sum("flagged")).alias("stockout_rate"),
        )
        .withColumn(
            "margin", Z_95 * sqrt(try_divide(rate * (1 - rate), "sampled_rows"))
        )
    )
