SELECT * EXCLUDE (extract_dt, raw), TIMESTAMP '2025-06-01' AS dwh_load_date FROM sales_records WHERE extract_dt IS NULL
