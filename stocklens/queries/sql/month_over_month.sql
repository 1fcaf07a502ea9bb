SELECT report_month, consumption_mom_change, stockout_mom_change FROM national_kpis
