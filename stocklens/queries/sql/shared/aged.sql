SELECT *, date_diff('month', month, (SELECT last_month FROM span)) AS age
FROM settled JOIN products USING (product_id)
