SELECT table_name, upper(rtrim(number, ' ')) AS key_value, count(*) AS row_count
FROM (
    SELECT 'crm_cust_info', cst_key FROM silver_customers
    UNION ALL SELECT 'erp_cust_az12', cid FROM silver_demographics
) numbers (table_name, number)
WHERE lower(number[1:3]) = 'nas'
GROUP BY ALL
