SELECT * EXCLUDE (extract_dt, preference), count(*) OVER (PARTITION BY cst_id) AS versions_seen
FROM customer_records
WHERE extract_dt IS NOT NULL
QUALIFY preference = min(preference) OVER (PARTITION BY cst_id)
