SELECT unnest(['csv', 'parquet']) AS fact_format, * FROM profile
