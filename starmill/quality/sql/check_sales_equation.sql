SELECT sls_ord_num, sls_prd_key, sls_quantity, sls_sales AS raw_sales, sls_price AS raw_price,
       repaired_sales, repaired_price
FROM judged_sales
WHERE extract_dt IS NULL AND bad_amounts
