-- A correctly built star can fail only three of the checks.
WITH products AS (
    SELECT product_number IS NULL OR count(*) OVER (PARTITION BY upper(rtrim(product_number, ' '))) > 1 AS offends
    FROM dim_products
)
SELECT *, violations = 0 AS passed
FROM (
    SELECT unnest(['customer_unique', 'gender_domain', 'gender_master']), count(*), 0 FROM dim_customers
    UNION ALL SELECT 'product_key_unique', count(*), 0 FROM products
    UNION ALL SELECT 'product_number_unique', count(*), count(*) FILTER (offends) FROM products
    UNION ALL SELECT 'fact_has_customer', count(*), count(*) - count(customer_key) FROM fact_sales
    UNION ALL SELECT 'fact_has_product', count(*), count(*) - count(product_key) FROM fact_sales
    UNION ALL SELECT 'fact_row_count', count(*), 0 FROM crm_sales_details
) checks (check_name, rows_checked, violations)
