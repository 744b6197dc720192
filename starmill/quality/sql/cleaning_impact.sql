WITH lines AS (FROM judged_sales WHERE extract_dt IS NULL)
SELECT 'customer_without_id' AS rule_name, count(*) AS rows_in, count(*) - count(cst_id) AS rows_affected
    FROM crm_cust_info
UNION ALL SELECT 'customer_superseded', count(*), count(cst_id) - count(DISTINCT cst_id) FROM crm_cust_info
UNION ALL SELECT 'cost_defaulted', count(*), count(*) - count(prd_cost) FROM crm_prd_info
UNION ALL SELECT 'line_unknown', count(*), count(*) FILTER (prd_line = 'n/a') FROM silver_products
UNION ALL SELECT 'date_nulled', count(*), count(*) FILTER (bad_date) FROM lines
UNION ALL SELECT 'amount_changed', count(*), count(*) FILTER (repaired_sales IS DISTINCT FROM sls_sales) FROM lines
UNION ALL SELECT 'price_changed', count(*), count(*) FILTER (repaired_price IS DISTINCT FROM sls_price) FROM lines
UNION ALL SELECT 'prefix_removed', count(*), count(*) FILTER (cid ILIKE 'nas%') FROM erp_cust_az12
UNION ALL SELECT 'birth_date_nulled', count(*), count(*) FILTER (bdate > DATE '2025-06-01') FROM erp_cust_az12
UNION ALL SELECT 'hyphens_removed', count(*), count(*) FILTER (cid ILIKE 'aw-%') FROM erp_loc_a101
UNION ALL SELECT 'country_changed', count(*),
                 count(*) FILTER (cntry IS NULL OR regexp_matches(cntry, '^ | $|^(de|usa?|)$', 'i'))
    FROM erp_loc_a101
