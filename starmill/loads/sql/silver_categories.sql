SELECT *, TIMESTAMP '2025-06-01' AS dwh_load_date FROM erp_px_cat_g1v2
