-- The row that describes each category id.
SELECT DISTINCT ON (listed_id) upper(rtrim(id, ' ')) AS listed_id, cat AS category, subcat AS subcategory, maintenance
FROM erp_px_cat_g1v2
WHERE id IS NOT NULL
ORDER BY listed_id, cat, subcat, maintenance
