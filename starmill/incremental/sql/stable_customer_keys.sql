SELECT cst_id AS customer_id, row_number() OVER (ORDER BY extract_dt NULLS FIRST, cst_id) AS customer_key,
       extract_dt AS first_extract_dt
FROM (SELECT DISTINCT ON (cst_id) * FROM customer_records ORDER BY cst_id, extract_dt NULLS FIRST)
