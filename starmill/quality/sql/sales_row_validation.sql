SELECT * FROM (
    SELECT COLUMNS('^sls_'), concat_ws(',',
        if(sls_ord_num = trim(sls_ord_num, ' '), NULL, 'order_number'),
        if(upper(rtrim(sls_prd_key, ' ')) IN (SELECT upper(rtrim(prd_key, ' ')) FROM silver_products), NULL, 'product'),
        if(sls_cust_id IN (SELECT cst_id FROM crm_cust_info), NULL, 'customer'),
        if(bad_date, 'date_format', NULL),
        if(bad_date_order, 'date_order', NULL),
        if(bad_amounts, 'equation', NULL)) AS failed_rules
    FROM judged_sales
    WHERE extract_dt IS NULL
)
WHERE failed_rules <> ''
