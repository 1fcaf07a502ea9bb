SELECT * FROM national_kpis
