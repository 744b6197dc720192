SELECT 'bronze' AS layer, * FROM crm_prd_info
UNION ALL SELECT 'silver', * EXCLUDE (cat_id, dwh_load_date) FROM silver_products
