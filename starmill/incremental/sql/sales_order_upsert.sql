SELECT * EXCLUDE (raw)
FROM sales_records
QUALIFY sls_ord_num IS NULL OR rank() OVER (PARTITION BY sls_ord_num ORDER BY extract_dt DESC NULLS LAST) = 1
