SELECT sls_ord_num AS order_number, sls_cust_id AS customer_id, customer_key, sls_order_dt AS order_date,
       sls_sales AS sales, first_extract_dt IS NOT NULL AS backfilled
FROM silver_sales LEFT JOIN stable_customer_keys k ON k.customer_id = sls_cust_id
