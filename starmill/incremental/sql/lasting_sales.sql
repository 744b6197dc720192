-- Every line that was ever delivered, as a fact row with lasting keys.
SELECT sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
       sls_due_dt AS due_date, sls_sales AS sales, sls_quantity AS quantity, sls_price AS price, extract_dt
FROM sales_records
LEFT JOIN stable_customer_keys ON customer_id = sls_cust_id
LEFT JOIN dim_products_upsert ON product_number = upper(rtrim(sls_prd_key, ' '))
