SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_sales, sls_quantity, sls_price AS old_price,
       if(raw.sls_price > 0, sls_price, sls_sales // nullif(sls_quantity, 0)) AS new_price
FROM sales_records
WHERE extract_dt IS NULL AND old_price IS DISTINCT FROM new_price
