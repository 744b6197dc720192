WITH delivered (table_name, rows_in) AS (
    SELECT 'crm_cust_info', count(*) FROM crm_cust_info
    UNION ALL SELECT 'crm_prd_info', count(*) FROM crm_prd_info
    UNION ALL SELECT 'crm_sales_details', count(*) FROM crm_sales_details
    UNION ALL SELECT 'erp_cust_az12', count(*) FROM erp_cust_az12
    UNION ALL SELECT 'erp_loc_a101', count(*) FROM erp_loc_a101
    UNION ALL SELECT 'erp_px_cat_g1v2', count(*) FROM erp_px_cat_g1v2
),
kept (table_name, cells) AS (
    SELECT 'crm_cust_info', [unpack(COLUMNS(*)::TEXT)] FROM silver_customers
    UNION ALL SELECT 'crm_prd_info', [unpack(COLUMNS(*)::TEXT)] FROM silver_products
    UNION ALL SELECT 'crm_sales_details', [unpack(COLUMNS(*)::TEXT)] FROM silver_sales
    UNION ALL SELECT 'erp_cust_az12', [unpack(COLUMNS(*)::TEXT)] FROM silver_demographics
    UNION ALL SELECT 'erp_loc_a101', [unpack(COLUMNS(*)::TEXT)] FROM silver_locations
    UNION ALL SELECT 'erp_px_cat_g1v2', [unpack(COLUMNS(*)::TEXT)] FROM silver_categories
)
SELECT table_name, rows_in, count(cells) AS rows_out,
       coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
       coalesce(sum(len(list_filter(cells, lambda cell: cell = 'n/a'))), 0)::BIGINT AS na_cells,
       'loaded' AS status, TIMESTAMP '2025-06-01' AS dwh_load_date
FROM delivered LEFT JOIN kept USING (table_name)
GROUP BY table_name, rows_in
