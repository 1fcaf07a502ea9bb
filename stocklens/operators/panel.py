"""Expose missing reports through a dense demand panel and reporting completeness metrics."""

import math
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    collect_list,
    explode,
    flatten,
    get,
    least,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_divide,
    try_element_at,
    when,
    year,
    zeroifnull,
)

from stocklens.functions.aggregates import total
from stocklens.functions.dates import month_bit, month_from_index, month_indexes
from stocklens.operators.months import calendar_months
from stocklens.operators.records import with_calendar_month_key
from stocklens.schemas import PAIR_KEY, RECORD_KEY
from stocklens.session import get_cpu_parallelism

DISTRICTS_PER_BLOCK = 10_000


def _cross_join_districts(products: DataFrame, districts: DataFrame) -> DataFrame:
    """Cross join products with districts to produce every pair in the dense panel.

    Districts are joined in blocks of bounded size, and broadcast only if they fit in one block.
    """
    n_blocks = max(1, math.ceil(districts.count() / DISTRICTS_PER_BLOCK))
    block_id = pmod(F.hash("district_id"), n_blocks).alias("block")
    blocks = districts.groupBy(block_id).agg(
        collect_list("district_id").alias("district_ids")
    )
    all_block_ids = explode(sequence(lit(0), lit(n_blocks - 1))).alias("block")
    return (
        products.select("product_id", all_block_ids)
        .join(broadcast(blocks) if n_blocks == 1 else blocks, "block")
        .select("product_id", explode("district_ids").alias("district_id"))
    )


def complete_panel(
    records: DataFrame,
    products: DataFrame,
    districts: DataFrame,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Return demand for every known product, known district and month, with 0 if not ``reported``.

    Months run from ``start`` to ``end``, defaulting to the table's full range. Observations are
    joined per pair and the months are exploded last, so the dense result is never shuffled.
    """
    n_partitions = get_cpu_parallelism(records.sparkSession)
    observed = (
        with_calendar_month_key(records)
        .groupBy(RECORD_KEY)
        .agg(total("consumption").alias("units"))
        .repartition(n_partitions, *PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(
            map_from_entries(collect_list(struct("month", "units"))).alias(
                "units_by_month"
            )
        )
    )
    units = try_element_at("units_by_month", "month")
    return (
        _cross_join_districts(products, districts)
        .repartition(n_partitions, *PAIR_KEY)
        .join(observed, PAIR_KEY, "left")
        .withColumn("months", calendar_months(records, start, end))
        .withColumn("month", explode("months"))
        .withColumns({"consumption": zeroifnull(units), "reported": units.isNotNull()})
        .select(*RECORD_KEY, "consumption", "reported")
    )


def reporting_completeness(
    records: DataFrame, districts: DataFrame, lookback: int = 3
) -> DataFrame:
    """Count the expected, missing and reported products per known district and month.

    A product is expected if the district reported it in the previous ``lookback`` months. Each
    report therefore makes its product expected until the next report or the end of the lookback,
    so the counts can be derived from a small histogram of the gaps between reports.
    """
    reported_months = month_indexes(col("year"), col("bits"))
    gap = get("indexes", col("position") + 1) - col("index")
    gap_histogram = (
        records.dropna(subset=RECORD_KEY)
        .groupBy(*PAIR_KEY, year("month").alias("year"))
        .agg(bit_or(month_bit("month")).alias("bits"))
        .repartition(*PAIR_KEY)
        .groupBy(PAIR_KEY)
        .agg(sort_array(flatten(collect_list(reported_months))).alias("indexes"))
        .select(
            "district_id", "indexes", posexplode("indexes").alias("position", "index")
        )
        .groupBy("district_id", "index", least(gap, lit(lookback + 1)).alias("gap"))
        .count()
    )
    age, n_reports = col("age"), col("count")
    counts = (
        gap_histogram.withColumn(
            "age", explode(sequence(lit(0), least("gap", lit(lookback))))
        )
        .groupBy("district_id", month_from_index(col("index") + age).alias("month"))
        .agg(
            F.sum(when(age > 0, n_reports)).alias("n_expected"),
            F.sum(when((age > 0) & (age < col("gap")), n_reports)).alias("n_missing"),
            F.sum(when(age == 0, n_reports)).alias("n_reported"),
        )
    )
    n_expected = col("n_expected")
    return (
        districts.select("district_id", calendar_months(records).alias("months"))
        .select("district_id", explode("months").alias("month"))
        .join(counts, ["district_id", "month"], "left")
        .fillna(0)
        .withColumn(
            "completeness", try_divide(n_expected - col("n_missing"), n_expected)
        )
    )
