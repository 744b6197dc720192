SELECT 'bronze' AS layer, * FROM erp_loc_a101
UNION ALL SELECT 'silver', * EXCLUDE (dwh_load_date) FROM silver_locations
