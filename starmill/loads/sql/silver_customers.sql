SELECT * EXCLUDE (extract_dt, preference), TIMESTAMP '2025-06-01' AS dwh_load_date
FROM customer_records
WHERE extract_dt IS NULL
QUALIFY preference = min(preference) OVER (PARTITION BY cst_id)
