SELECT DISTINCT ON (cst_id) * EXCLUDE (preference)
FROM customer_records
ORDER BY cst_id, cst_create_date DESC NULLS LAST, extract_dt DESC NULLS LAST, preference
