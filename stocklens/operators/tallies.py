"""Additive partial aggregates from which the KPIs can be computed at any coarser grain.

The aggregates store sums and counts instead of means. Records can therefore be aggregated per
product *before* the join to the product master, and rolled up later without taking a mean of means.
Catalyst prunes the metrics that a query does not use.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    day,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    make_date,
    posexplode,
    sort_array,
    try_divide,
    when,
    year,
)

from stocklens.functions import stock
from stocklens.functions.aggregates import total
from stocklens.functions.dates import month_bit
from stocklens.schemas import PAIR_KEY, RECORD_KEY
from stocklens.session import estimate_num_partitions

PRICED_METRICS = (
    "n_rows",
    "units",
    "value",
    "fill_sum",
    "fill_count",
    "flag_sum",
    "flag_count",
)

# Approximate record count at which a product is a hot key, and the fraction sampled to detect it.
HOT_PRODUCT_RECORDS = 100_000
SAMPLED_SHARE = 0.002
MAX_HOT_PRODUCTS = 1000

# Maximum number of districts in the bitmap used to count keys. Any others are grouped by id.
MAX_DISTRICT_BITS = 4096


def _record_metrics(records: DataFrame) -> dict[str, Column]:
    """Return the additive metric expressions for a single record."""
    fill_rate = stock.record_fill_rate()
    metrics = {
        "n_rows": lit(1),
        "units": col("consumption"),
        "fill_sum": fill_rate,
        "fill_count": fill_rate.isNotNull().cast("int"),
        "flag_sum": col("stockout"),
        "flag_count": isnotnull("stockout").cast("int"),
        "rows_out": col("stockout").eqNullSafe(1).cast("int"),
    }
    if "unit_cost_fcfa" in records.columns:
        metrics["value"] = stock.consumption_value(
            col("consumption"), col("unit_cost_fcfa")
        )
    return metrics


def _select_record_metrics(
    records: DataFrame, extra_metrics: dict[str, Column]
) -> DataFrame:
    metrics = _record_metrics(records) | extra_metrics
    return records.select(
        *RECORD_KEY, *(metric.alias(name) for name, metric in metrics.items())
    )


def aggregate_records(
    records: DataFrame, *keys: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Aggregate ``records`` to one row of sums and counts per distinct ``keys``.

    Records with ``unit_cost_fcfa`` yield priced aggregates, which include ``value``.
    ``extra_aggs`` are additional aggregations computed in the same pass.
    """
    aggs = {
        name: F.sum(metric) for name, metric in _record_metrics(records).items()
    } | extra_aggs
    return records.groupBy(*keys).agg(
        *(column.alias(name) for name, column in aggs.items())
    )


def weighted(records: DataFrame, weight: Column, *keys: Column | str) -> DataFrame:
    """Return each record's metrics multiplied by ``weight``. A weight of -1 retracts a record."""
    metrics = _record_metrics(records).items()
    return records.select(
        *keys, *((metric * weight).alias(name) for name, metric in metrics)
    )


def roll_up(aggregates: DataFrame, *keys: str) -> DataFrame:
    """Sum partial aggregates by a subset of the record key."""
    metric_columns = aggregates.drop(*RECORD_KEY).columns
    return aggregates.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )


def hot_product_condition(
    records: DataFrame, n_records: int, key: str = "product_id"
) -> Column | None:
    """Return a predicate on ``key`` matching hot products and null ids, or None if none is hot."""
    if n_records < HOT_PRODUCT_RECORDS:
        return None
    sample_counts = records.select(key).sample(SAMPLED_SHARE, 0).groupBy(key).count()
    frequent = sample_counts.where(col("count") >= HOT_PRODUCT_RECORDS * SAMPLED_SHARE)
    hot_keys = [
        row[0] for row in frequent.orderBy(desc("count")).take(MAX_HOT_PRODUCTS)
    ]
    return isnull(key) | col(key).isin(hot_keys).eqNullSafe(True) if hot_keys else None


def aggregate_by_record_key(records: DataFrame, **extra_metrics: Column) -> DataFrame:
    """Aggregate by record key, with a single shuffle that a join to the products can reuse.

    Keys are nearly unique, so pre-aggregating before that shuffle only helps for hot products.
    Those products and null ids are pre-aggregated by key. The sample that detects them affects
    only the execution plan, not the result. ``extra_metrics`` are additional values to sum.
    """
    rows = _select_record_metrics(records, extra_metrics)
    n_records = records.count()
    if (is_hot := hot_product_condition(records, n_records)) is not None:
        rows = rows.where(~is_hot).union(roll_up(rows.where(is_hot), *RECORD_KEY))
    n_partitions = estimate_num_partitions(records.sparkSession, n_records)
    return roll_up(rows.repartition(n_partitions, "product_id"), *RECORD_KEY)


def with_value(aggregates: DataFrame) -> DataFrame:
    """Add ``value`` to per-product aggregates that include ``unit_cost_fcfa``."""
    value = stock.consumption_value(col("units"), col("unit_cost_fcfa"))
    return aggregates.withColumn("value", value)


def price_key_aggregates(per_key: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``value``, ``n_keys`` and ``n_products`` to :func:`aggregate_by_record_key` output.

    Unmatched products are counted, with a null value. The join does not reshuffle the aggregates.
    """
    with_costs = per_key.join(
        products.select("product_id", "unit_cost_fcfa"), "product_id", "left"
    )
    counts = {"n_keys": lit(1), "n_products": isnotnull("product_id").cast("int")}
    return with_value(with_costs).drop("unit_cost_fcfa").withColumns(counts)


def aggregate_by_district_month(priced_records: DataFrame) -> DataFrame:
    """Return priced aggregates and exact ``n_products``, to be summed per district and month value.

    A distinct count of products would shuffle every record. Instead, one aggregation yields both
    the sums and a 12-bit month mask per product-district pair, year and day of the month.
    """
    date_parts = [year("month").alias("year"), day("month").alias("day")]
    rows = weighted(
        priced_records, lit(1), *PAIR_KEY, *date_parts, month_bit("month").alias("bit")
    )
    keys = ["district_id", "year", "day"]
    metric_columns = PRICED_METRICS
    sums = [F.sum(name).alias(name) for name in metric_columns]
    product_bits = when(isnotnull("product_id"), col("bits"))
    monthly_counts = array([F.sum(bit_get(product_bits, lit(i))) for i in range(12)])
    return (
        rows.withColumn("bits", col("bit"))
        .groupingSets(
            [[*keys, "bit"], [*keys, "product_id"]], *keys, "bit", "product_id"
        )
        .agg(bit_or("bits").alias("bits"), *sums)
        .groupBy(*keys, "bit")
        .agg(bit_or("bits").alias("bits"), monthly_counts.alias("per_month"), *sums)
        .select("*", posexplode("per_month").alias("number", "n_products"))
        .where(bit_get("bits", "number") == 1)
        .select(
            "district_id",
            make_date("year", col("number") + 1, "day").alias("month"),
            "n_products",
            *(when(isnotnull("bit"), col(name)).alias(name) for name in metric_columns),
        )
    )


def count_keys(records: DataFrame, districts: DataFrame) -> DataFrame:
    """Count exact ``n_products`` per district id and month value; ``n_keys`` includes the null id.

    Each product's districts are shuffled as a bitmap of 64-bit words. A district with no assigned
    bit, such as an unmatched or null id, is shuffled as a separate row.
    """
    district_ids = (
        districts.select("district_id").dropna().distinct().orderBy("district_id")
    )
    sorted_ids = sort_array(collect_list("district_id")).alias("ids")
    district_bits = broadcast(
        district_ids.limit(MAX_DISTRICT_BITS)
        .agg(sorted_ids)
        .select(posexplode("ids").alias("number", "district_id"))
        .selectExpr(
            "district_id", "number DIV 64 AS word", "shiftleft(1L, number % 64) AS bit"
        )
    )
    other_id = when(isnull("word"), col("district_id")).alias("other_id")
    return (
        records.select(RECORD_KEY)
        .join(district_bits, "district_id", "left")
        .groupBy("product_id", "month", col("word").alias("its_word"), other_id)
        .agg(bit_or("bit").alias("bits"))
        .join(district_bits, expr("its_word = word AND (bits & bit) != 0"), "left")
        .groupBy(coalesce("district_id", "other_id").alias("district_id"), "month")
        .agg(count("*").alias("n_keys"), count("product_id").alias("n_products"))
    )


def _unpivot_ids(aggregates: DataFrame, id_columns: list[str]) -> DataFrame:
    metric_columns = aggregates.drop(*RECORD_KEY).columns
    return aggregates.unpivot(["month", *metric_columns], id_columns, "id_column", "id")


def _sum_by_id(rows: DataFrame) -> DataFrame:
    key = ["id_column", "id", "month"]
    return rows.groupBy(key).agg(
        *(F.sum(name).alias(name) for name in rows.drop(*key).columns)
    )


def aggregate_by_id_month(per_key: DataFrame) -> DataFrame:
    """Sum partial aggregates per product and month, and per district and month, in one pass.

    ``id_column`` indicates whether a row's ``id`` is a ``product_id`` or a ``district_id``.
    """
    return _sum_by_id(_unpivot_ids(per_key, PAIR_KEY))


def aggregate_enriched(
    enriched: DataFrame, districts: DataFrame, **extra_metrics: Column
) -> DataFrame:
    """Compute :func:`aggregate_by_id_month` of priced records, plus district :func:`count_keys`.

    The enriched mart co-locates each product-month, so tasks shuffle partial sums, not records.
    Correctness does not depend on that layout. ``extra_metrics`` are additional values to sum.
    """
    sums = _unpivot_ids(_select_record_metrics(enriched, extra_metrics), PAIR_KEY)
    counts = _unpivot_ids(count_keys(enriched, districts), ["district_id"])
    return _sum_by_id(sums.unionByName(counts, allowMissingColumns=True))


def filter_by_id_column(per_id: DataFrame, id_column: str) -> DataFrame:
    """Select the product or district rows from :func:`aggregate_by_id_month` output."""
    return per_id.where(col("id_column") == id_column).withColumnRenamed(
        "id", id_column
    )


def mean_fill_rate() -> Column:
    """Compute the record-level mean fill rate from a group of partial aggregates."""
    return try_divide(F.sum("fill_sum"), F.sum("fill_count"))


def stockout_rate() -> Column:
    """Compute the record-level mean of the stockout flag from a group of partial aggregates."""
    return try_divide(F.sum("flag_sum"), F.sum("flag_count"))


def core_kpis() -> list[Column]:
    """Return the four KPIs that every rollup publishes, as expressions over priced aggregates."""
    return [
        total("units").alias("total_consumption"),
        total("value").alias("total_value"),
        mean_fill_rate().alias("avg_fill_rate"),
        stockout_rate().alias("stockout_rate"),
    ]
