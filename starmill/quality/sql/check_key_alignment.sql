WITH links AS (
    SELECT unnest(['bronze', 'silver']) AS layer, link
    FROM unnest(['customer_demographics', 'customer_location', 'product_sales', 'product_category']) names (link)
),
sides (layer, link, is_left, value) AS (
    SELECT layer, unnest(['customer_demographics', 'customer_location']), true, cst_key FROM layered_customers
    UNION ALL SELECT layer, 'customer_demographics', false, cid FROM layered_demographics
    UNION ALL SELECT layer, 'customer_location', false, cid FROM layered_locations
    UNION ALL SELECT layer, 'product_sales', true, prd_key FROM layered_products
    UNION ALL SELECT unnest(['bronze', 'silver']), 'product_sales', false, sls_prd_key FROM crm_sales_details
    UNION ALL SELECT 'bronze', 'product_category', true, prd_key FROM crm_prd_info
    UNION ALL SELECT 'silver', 'product_category', true, cat_id FROM silver_products
    UNION ALL SELECT unnest(['bronze', 'silver']), 'product_category', false, id FROM erp_px_cat_g1v2
),
found AS (
    SELECT layer, link, bool_or(is_left) AS on_left, bool_or(NOT is_left) AS on_right
    FROM sides
    WHERE value IS NOT NULL
    GROUP BY layer, link, upper(rtrim(value, ' '))
)
SELECT layer, link, count(*) FILTER (on_left AND on_right) AS in_both,
       count(*) FILTER (NOT on_right) AS left_only, count(*) FILTER (NOT on_left) AS right_only
FROM links LEFT JOIN found USING (layer, link)
GROUP BY layer, link
