SELECT upper(rtrim(l.cid, ' ')) AS cid, count(*) AS row_count
FROM silver_locations l ANTI JOIN silver_customers ON upper(rtrim(l.cid, ' ')) = upper(rtrim(cst_key, ' '))
WHERE l.cid IS NOT NULL
GROUP BY 1
