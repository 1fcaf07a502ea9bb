"""Monthly rollups by district and by product, and the cube over the dashboard's dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_or,
    col,
    collect_list,
    count,
    count_distinct,
    explode_outer,
    inline,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from stocklens import schemas
from stocklens.functions.aggregates import total
from stocklens.functions.dates import month_bit, month_from_index, month_indexes
from stocklens.operators import tallies
from stocklens.operators.bands import with_products_in_bands
from stocklens.operators.joins import (
    lookup,
    inner_join_dimensions,
    with_districts,
    with_products,
)
from stocklens.operators.months import by_calendar_month
from stocklens.schemas import PAIR_KEY

PRODUCT_LABEL_COLUMNS = ["product_name", "category", "criticality"]
DIMENSIONS = ["district_name", "category", "month"]

# Product labels are larger than a monthly aggregate row, so this many rows share each replica.
AGGREGATES_PER_REPLICA = 8


def district_month_kpis(priced: DataFrame, n_products: Column) -> DataFrame:
    """Roll priced aggregates up to district-month KPIs, counting products with ``n_products``."""
    return priced.groupBy("district_id", "month").agg(
        total("units").alias("total_consumption"),
        total("value").alias("total_value"),
        tallies.mean_fill_rate().alias("avg_fill_rate"),
        total("flag_sum").alias("stockout_count"),
        tallies.stockout_rate().alias("stockout_rate"),
        n_products.alias("n_products"),
    )


def district_monthly(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute monthly KPIs for each district in the district master with no null attributes.

    The records are scanned once and shuffled at most once, by a join that splits hot products.
    """
    priced = with_products(records, products.select("product_id", "unit_cost_fcfa"))
    return district_monthly_from_aggregates(
        tallies.aggregate_by_district_month(priced), districts
    )


def district_monthly_from_aggregates(
    priced: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute :func:`district_monthly` from priced aggregates that include ``n_products``."""
    kpis = district_month_kpis(priced.dropna(subset="month"), total("n_products"))
    joined = with_districts(kpis, districts.dropna(), "inner")
    return joined.select(schemas.MART_SCHEMAS["district_monthly"].names)


def product_monthly(
    records: DataFrame, products: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Compute monthly KPIs for each master product with a non-null name, category and criticality.

    ``extra_aggs`` are additional aggregations over the records, appended as the last columns.
    """
    per_month = tallies.aggregate_records(records, "product_id", "month", **extra_aggs)
    return product_monthly_from_aggregates(per_month, products, *extra_aggs)


def product_monthly_from_aggregates(
    per_month: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Compute :func:`product_monthly` from one aggregate row per product and month."""
    per_month = per_month.dropna(subset="month")
    joined = per_month.join(products.dropna(subset=PRODUCT_LABEL_COLUMNS), "product_id")
    return _select_product_kpis(joined, *extra_columns)


def product_monthly_partitioned(per_month: DataFrame, products: DataFrame) -> DataFrame:
    """Compute :func:`product_monthly_from_aggregates`, shuffled once for writing by month.

    The aggregates are counted first to bound the tasks, so they should be cached or stored.
    """
    valid_aggregates = per_month.dropna(subset="month")
    valid_products = products.dropna(subset=PRODUCT_LABEL_COLUMNS)
    joined = with_products_in_bands(
        valid_aggregates, valid_products, "inner", AGGREGATES_PER_REPLICA
    )
    return _select_product_kpis(joined).sortWithinPartitions("month", "product_id")


def _select_product_kpis(aggregates: DataFrame, *extra_columns: str) -> DataFrame:
    return tallies.with_value(aggregates).select(
        "product_id",
        *PRODUCT_LABEL_COLUMNS,
        "month",
        zeroifnull("units").alias("total_consumption"),
        zeroifnull("value").alias("total_value"),
        try_divide("fill_sum", "fill_count").alias("avg_fill_rate"),
        try_divide("flag_sum", "flag_count").alias("stockout_rate"),
        zeroifnull("flag_sum").alias("n_districts_stockout"),
        *extra_columns,
    )


def product_lifetime_totals(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return all-time district count, date range, units and value per master product with records.

    Every step is keyed by ``product_id`` alone, so tables bucketed by it need no shuffle.
    """
    totals = records.groupBy("product_id").agg(
        count("*").alias("n_rows"),
        count_distinct("district_id").alias("n_districts"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        total("consumption").alias("total_consumption"),
        avg("stockout").alias("stockout_rate"),
    )
    value = zeroifnull(col("total_consumption") * col("unit_cost_fcfa")).alias(
        "total_value"
    )
    return totals.join(products, "product_id").select(
        "product_id", "product_name", *totals.columns[1:-1], value, "stockout_rate"
    )


def labelled(rows: DataFrame, products: DataFrame, districts: DataFrame) -> DataFrame:
    """Join the dashboard's filter dimensions, keeping rows with a district name and a category."""
    names = districts.select("district_id", col("name").alias("district_name")).dropna()
    return inner_join_dimensions(
        with_districts(rows, names, "inner"), products.dropna(subset="category")
    )


def dashboard_cells(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compute priced aggregates at the finest grain that the dashboard can filter on."""
    return tallies.aggregate_records(
        labelled(records.dropna(subset="month"), products, districts), *DIMENSIONS
    )


def _product_counts(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Count distinct products per cube cell.

    A distinct count over a cube would shuffle every record eight times. Instead, a product's months
    are stored as a 12-bit mask per year until its districts have been merged. Each product has one
    category, so the counts are additive across categories.
    """
    product_keys = ["product_id", "category"]
    district_key = "district_name"
    year = col("year")
    grouping_sets = [
        product_keys + keys
        for keys in ([district_key, "year"], [district_key], ["year"], [])
    ]
    cell_keys = [district_key, "category", "index"]
    return (
        records.dropna(subset="month")
        .groupBy(*PAIR_KEY, F.year("month").alias("year"))
        .agg(bit_or(month_bit("month")).alias("bits"))
        .transform(labelled, products, districts)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(bit_or("bits").alias("bits"))
        .groupBy(district_key, "category", year, "bits")
        .count()
        .withColumn("index", explode_outer(month_indexes(year, col("bits"))))
        .groupingSets([cell_keys, [district_key, "index"]], *cell_keys)
        .agg(F.sum("count").alias("n_products"))
        .select(
            district_key,
            "category",
            month_from_index(col("index")).alias("month"),
            "n_products",
        )
    )


def kpi_cube(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Build the KPI cube over district name, category and calendar month; null means "all"."""
    kpis = (
        by_calendar_month(dashboard_cells(records, products, districts))
        .cube(DIMENSIONS)
        .agg(F.sum("n_rows").alias("n_rows"), struct(tallies.core_kpis()).alias("kpis"))
    )
    cube = lookup(kpis, _product_counts(records, products, districts), DIMENSIONS)
    return cube.select(*DIMENSIONS, "n_rows", "n_products", "kpis.*")


def per_capita_demand(
    records: DataFrame, products: DataFrame, districts: DataFrame
) -> DataFrame:
    """Compare per-capita consumption by category and populated district with the national rate.

    A district with no records for a category still gets a row, with ``n_records`` 0. To produce
    these rows, the district list is exploded per category after the records are aggregated.
    """
    populated = districts.where(col("pop") > 0).withColumnRenamed(
        "name", "district_name"
    )
    district_list = populated.agg(
        collect_list(struct("district_id", "district_name", "pop"))
    ).scalar()
    metrics = struct(F.sum("n_rows").alias("n_rows"), total("units").alias("units"))
    district_metrics = try_element_at("by_district", "district_id")
    per_capita = zeroifnull(district_metrics["units"]) / col("pop")
    return (
        inner_join_dimensions(
            tallies.aggregate_records(records, *PAIR_KEY),
            products.dropna(subset="category"),
            populated,
        )
        .groupBy("category", "district_id")
        .agg(metrics.alias("figures"))
        .groupBy("category")
        .agg(
            map_from_entries(collect_list(struct("district_id", "figures"))),
            F.sum("figures.units"),
        )
        .toDF("category", "by_district", "units")
        .withColumn("national", col("units") / populated.agg(F.sum("pop")).scalar())
        .withColumn("places", district_list)
        .select("category", "by_district", "national", inline("places"))
        .select(
            *("district_id", "district_name", "category", "pop"),
            zeroifnull(district_metrics["n_rows"]).alias("n_records"),
            zeroifnull(district_metrics["units"]).alias("total_consumption"),
            per_capita.alias("per_capita"),
            col("national").alias("national_per_capita"),
            try_divide(per_capita, "national").alias("ratio_to_national"),
        )
    )
