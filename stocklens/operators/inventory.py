"""Inventory metrics per pair: data staleness, days of stock remaining and expiry risk."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    date_add,
    first,
    lag,
    least,
    lit,
    max_by,
    try_divide,
    when,
    zeroifnull,
)

from stocklens.functions.dates import month_index
from stocklens.functions.numeric import widen_integer, integer_divide
from stocklens.functions.series import series_window
from stocklens.functions.stock import DAYS_PER_MONTH
from stocklens.operators.joins import inner_join_dimensions, with_products
from stocklens.operators.months import fetch_last_calendar_month, last_calendar_month
from stocklens.operators.records import deduplicate_records
from stocklens.schemas import PAIR_KEY, RECORD_KEY


def last_known_stock(records: DataFrame, products: DataFrame) -> DataFrame:
    """Return each pair's most recent closing stock, its value and its age in months."""
    latest = (
        deduplicate_records(records)
        .dropna(subset="stock_end")
        .groupBy(PAIR_KEY)
        .agg(
            F.max("month").alias("month"),
            max_by("stock_end", "month").alias("stock_end"),
        )
        .withColumn("last_month", last_calendar_month(records))
    )
    return with_products(latest, products).select(
        *RECORD_KEY,
        "stock_end",
        (month_index("last_month") - month_index("month")).alias("months_stale"),
        (col("stock_end") * col("unit_cost_fcfa")).alias("stock_value_fcfa"),
    )


def _stock_and_recent_demand(
    records: DataFrame, products: DataFrame, months: int, demand: Column
) -> DataFrame:
    """Return pairs currently in stock, with their ``demand`` over the last ``months`` months."""
    last_month = fetch_last_calendar_month(records)
    current_stock = when(col("month") == last_month, col("stock_end"))
    in_stock = (
        deduplicate_records(
            records.where(col("month") >= add_months(last_month, 1 - months))
        )
        .groupBy(PAIR_KEY)
        .agg(
            F.max("month").alias("month"),
            F.max(current_stock).alias("current_stock"),
            F.sum(demand).alias("units"),
            count(demand).alias("n_months"),
        )
        .where((col("current_stock") > 0) & (col("n_months") > 0))
        .withColumn("avg_consumption", try_divide("units", "n_months"))
    )
    return inner_join_dimensions(in_stock, products)


def early_stockout_warnings(
    records: DataFrame, products: DataFrame, months: int = 3
) -> DataFrame:
    """Return pairs projected to run out of stock within a week or before the lead time elapses.

    Demand is the mean consumption over the last ``months`` calendar months.
    """
    stock_days = widen_integer("current_stock") * DAYS_PER_MONTH * col("n_months")
    days_left = col("days_left")
    warning = when(days_left <= 7, "seven_days").when(
        days_left < col("lead_time_days"), "lead_time"
    )
    stockout_date = date_add(add_months("month", 1), days_left.try_cast("int"))
    return (
        _stock_and_recent_demand(records, products, months, col("consumption"))
        .where(col("units") > 0)
        .withColumn("days_left", integer_divide(stock_days, col("units")))
        .withColumns({"runs_out_on": stockout_date, "warning": warning})
        .dropna(subset="warning")
        .select(
            *PAIR_KEY,
            "current_stock",
            "avg_consumption",
            "days_left",
            "runs_out_on",
            "warning",
        )
    )


def expiry_risk(records: DataFrame, products: DataFrame, months: int = 12) -> DataFrame:
    """Return stock that would expire unused at the mean demand of the last ``months`` months.

    Batch dates are not reported, so all stock is assumed to be new and the excess is a lower bound.
    """
    demand = when(col("consumption") >= 0, col("consumption"))
    perishable = products.where(col("shelf_life_months") > 0)
    scaled_stock = widen_integer("current_stock") * col("n_months")
    scaled_demand = widen_integer("units") * col("shelf_life_months")
    excess = when(
        scaled_stock > scaled_demand,
        integer_divide(scaled_stock - scaled_demand, col("n_months")),
    )
    return (
        _stock_and_recent_demand(records, perishable, months, demand)
        .withColumn("excess_units", excess)
        .where(col("excess_units") > 0)
        .withColumn("excess_value_fcfa", col("excess_units") * col("unit_cost_fcfa"))
        .select(
            *PAIR_KEY,
            "current_stock",
            "avg_consumption",
            "excess_units",
            "excess_value_fcfa",
        )
    )


def carried_stock_balance(records: DataFrame) -> DataFrame:
    """Compute each pair's running book balance and the reported stock's drift from it.

    The balance starts at the first opening stock and is floored at zero every month. This needs no
    sequential pass: the floored balance equals the unfloored one minus its running minimum, where
    negative (Lindley, 1952), so two window passes are enough.
    """
    pair_window = series_window(*PAIR_KEY)
    running_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    net_inflow = zeroifnull("orders_received") - zeroifnull("consumption")
    first_opening = first(zeroifnull("stock_beginning")).over(running_window)
    unfloored = first_opening + F.sum(net_inflow).over(running_window)
    running_min = least(F.min("unfloored").over(running_window), lit(0))
    return (
        deduplicate_records(records)
        .withColumns({"first_opening": first_opening, "unfloored": unfloored})
        .withColumn("book_closing", col("unfloored") - running_min)
        .select(
            *RECORD_KEY,
            coalesce(lag("book_closing").over(pair_window), "first_opening").alias(
                "book_opening"
            ),
            "book_closing",
            "stock_end",
            (col("stock_end") - col("book_closing")).alias("drift"),
        )
    )
