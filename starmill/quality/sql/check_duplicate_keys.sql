SELECT layer, 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS row_count
FROM layered_customers GROUP BY layer, cst_id HAVING row_count > 1
UNION ALL
SELECT layer, 'crm_prd_info', prd_id, count(*) AS row_count
FROM layered_products GROUP BY layer, prd_id HAVING prd_id IS NULL OR row_count > 1
