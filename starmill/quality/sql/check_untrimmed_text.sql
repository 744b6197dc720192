SELECT *, count(*) AS row_count
FROM (
    SELECT layer, 'crm_cust_info', 'cst_firstname', cst_firstname FROM layered_customers
    UNION ALL SELECT layer, 'crm_cust_info', 'cst_lastname', cst_lastname FROM layered_customers
    UNION ALL SELECT layer, 'crm_prd_info', 'prd_key', prd_key FROM layered_products
    UNION ALL SELECT layer, 'crm_prd_info', 'prd_nm', prd_nm FROM layered_products
    UNION ALL SELECT unnest(['bronze', 'silver']), 'crm_sales_details', 'sls_ord_num', sls_ord_num
        FROM crm_sales_details
    UNION ALL SELECT unnest(['bronze', 'silver']), 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
) cells (layer, table_name, column_name, bad_value)
WHERE bad_value LIKE ' %' OR bad_value LIKE '% ' OR (bad_value IS NULL AND column_name = 'sls_ord_num')
GROUP BY ALL
