SELECT upper(rtrim(cat_id, ' ')) AS category_id, count(*) AS product_versions
FROM silver_products
ANTI JOIN erp_px_cat_g1v2 ON upper(rtrim(id, ' ')) = upper(rtrim(cat_id, ' '))
WHERE cat_id IS NOT NULL
GROUP BY ALL
