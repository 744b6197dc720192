SELECT 'bronze' AS layer, * FROM erp_cust_az12
UNION ALL SELECT 'silver', * EXCLUDE (dwh_load_date) FROM silver_demographics
