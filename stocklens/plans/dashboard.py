"""Read-only dashboard tables built from the stored marts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stocklens.forecasting.backtest import best_model_first, forecast_summary
from stocklens.operators import alerts, slices
from stocklens.operators.slices import Slice
from stocklens.sources.marts import Marts


def build_dashboard_tables(
    marts: Marts, slice_filter: Slice, level: str | None = None
) -> dict[str, DataFrame]:
    """Return the filtered ``panels`` table and the unfiltered tables, keyed by name.

    The slice filters the month, district and category panels; ``level`` filters the alert panel.
    Only ``enriched`` must be up to date. Any other mart that is not is read as empty.
    """
    enriched = marts.read("enriched")
    kpis, forecasts, alerts_df = map(
        marts.read_or_empty, ("global_kpis", "forecast_results", "alerts")
    )
    district_names = slice_filter.district_names
    district_names = (
        slices.default_district_names(enriched)
        if district_names is None
        else district_names
    )
    filtered = slices.apply_slice(
        enriched,
        district_names,
        slice_filter.categories,
        slice_filter.start,
        slice_filter.end,
    )
    kpi_panel = kpis.select(
        lit("kpi").alias("panel"),
        col("report_month").alias("label"),
        "total_consumption",
        col("total_value_fcfa").alias("total_value"),
        col("overall_stockout_rate").alias("stockout_rate"),
    )
    alert_panel = alerts.alerts_at_level(alerts_df, level).select(
        lit("alert").alias("panel"),
        col("district_name").alias("label"),
        *("product_id", "district_id", "risk_score", "recommended_order"),
    )
    panels = slices.slice_panels(filtered)
    for panel in (kpi_panel, alert_panel):
        panels = panels.unionByName(panel, allowMissingColumns=True)
    return {
        "panels": panels,
        "kpis": kpis,
        "forecasts": best_model_first(forecasts),
        "forecast_summary": forecast_summary(forecasts),
        "alert_counts": alerts.alert_counts(alerts_df),
        "critical_alerts": alerts.critical_alerts(alerts_df),
    }
