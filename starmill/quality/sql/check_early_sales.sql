WITH launches AS (
    SELECT upper(rtrim(prd_key, ' ')) AS product_number, min(prd_start_dt) AS first_start_date
    FROM silver_products
    GROUP BY ALL
)
SELECT product_number, first_start_date, min(sls_order_dt) AS first_order_date, count(*) AS early_lines
FROM silver_sales
JOIN launches ON product_number = upper(rtrim(sls_prd_key, ' ')) AND sls_order_dt < first_start_date
GROUP BY ALL
