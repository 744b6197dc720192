SELECT upper(rtrim(c.id, ' ')) AS id, count(*) AS row_count
FROM erp_px_cat_g1v2 c ANTI JOIN silver_products ON upper(rtrim(c.id, ' ')) = upper(rtrim(cat_id, ' '))
WHERE c.id IS NOT NULL
GROUP BY 1
