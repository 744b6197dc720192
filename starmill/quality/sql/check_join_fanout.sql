WITH left_side (join_name, value) AS (
    SELECT unnest(['customer_demographics', 'customer_location']), cst_key FROM silver_customers
    UNION ALL SELECT 'product_category', category_id FROM dim_products
    UNION ALL SELECT 'sales_customer', sls_cust_id::TEXT FROM silver_sales
    UNION ALL SELECT 'sales_product', sls_prd_key FROM silver_sales
),
right_side (join_name, value) AS (
    SELECT 'customer_demographics', cid FROM silver_demographics
    UNION ALL SELECT 'customer_location', cid FROM silver_locations
    UNION ALL SELECT 'product_category', id FROM silver_categories
    UNION ALL SELECT 'sales_customer', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'sales_product', product_number FROM dim_products
),
tested AS (
    SELECT join_name, (
        SELECT count(*) FROM right_side r
        WHERE r.join_name = l.join_name AND upper(rtrim(r.value, ' ')) = upper(rtrim(l.value, ' '))) AS matches
    FROM left_side l
)
SELECT join_name, count(matches) AS left_rows, count(*) FILTER (matches = 0) AS unmatched_rows,
       count(*) FILTER (matches > 1) AS multiplied_rows,
       coalesce(sum(matches), 0)::BIGINT + unmatched_rows AS joined_rows, joined_rows = left_rows AS passed
FROM unnest(['customer_demographics', 'customer_location', 'product_category', 'sales_customer', 'sales_product'])
    names (join_name)
LEFT JOIN tested USING (join_name)
GROUP BY join_name
