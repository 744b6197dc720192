SELECT key_value, min(system) AS side, count(*) AS row_count
FROM (
    SELECT upper(rtrim(cst_key, ' ')) AS key_value, 'crm' AS system FROM silver_customers
    UNION ALL
    SELECT upper(rtrim(cid, ' ')), 'erp' FROM silver_demographics
)
WHERE key_value IS NOT NULL
GROUP BY key_value
HAVING min(system) = max(system)
