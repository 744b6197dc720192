WITH filed AS (
    SELECT upper(rtrim(category_id, ' ')) AS listed_id, sale_lines, revenue
    FROM dim_products JOIN product_report USING (product_key)
    WHERE category_id IS NOT NULL
)
SELECT coalesce(c.listed_id, filed.listed_id) AS category_id, c.listed_id IS NOT NULL AS listed, category, subcategory,
       count(sale_lines) AS products, count(*) FILTER (sale_lines > 0) AS products_sold,
       coalesce(sum(revenue), 0)::BIGINT AS revenue
FROM listed_categories c FULL JOIN filed ON filed.listed_id = c.listed_id
GROUP BY ALL
