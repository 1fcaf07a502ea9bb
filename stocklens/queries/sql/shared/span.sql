SELECT date_trunc('month', min(month))::DATE AS first_month,
       date_trunc('month', max(month))::DATE AS last_month
FROM consumption_monthly
