"""Medicine stock analytics on Spark: cleaning, KPIs, demand forecasts and stockout alerts."""

__version__ = "0.1.0"
