SELECT 'bronze' AS layer, * FROM crm_cust_info
UNION ALL SELECT 'silver', * EXCLUDE (dwh_load_date) FROM silver_customers
