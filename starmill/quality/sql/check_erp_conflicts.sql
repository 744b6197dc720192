WITH stated (customer_number, column_name, stated_value) AS (
    SELECT cid, 'bdate', bdate::TEXT FROM silver_demographics
    UNION ALL SELECT cid, 'gen', gen FROM silver_demographics
    UNION ALL SELECT cid, 'cntry', cntry FROM silver_locations
)
SELECT upper(rtrim(customer_number, ' ')) AS cid, column_name,
       min(stated_value) AS chosen, max(stated_value) AS rejected
FROM stated
WHERE customer_number IS NOT NULL AND stated_value <> 'n/a'
GROUP BY ALL
HAVING count(DISTINCT stated_value) > 1
