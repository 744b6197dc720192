SELECT *, count(*) AS row_count
FROM (
    SELECT layer, 'cst_marital_status', cst_marital_status FROM layered_customers
    UNION ALL SELECT layer, 'cst_gndr', cst_gndr FROM layered_customers
    UNION ALL SELECT layer, 'prd_line', prd_line FROM layered_products
    UNION ALL SELECT layer, 'gen', gen FROM layered_demographics
    UNION ALL SELECT layer, 'cntry', cntry FROM layered_locations
    UNION ALL SELECT unnest(['bronze', 'silver']), 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'gold', 'gender', gender FROM dim_customers
) cells (layer, column_name, code_value)
GROUP BY ALL
