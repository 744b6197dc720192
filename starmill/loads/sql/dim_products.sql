WITH versions (product_id, category_id, product_number, product_name, cost, line, start_date, end_date) AS (
    FROM silver_products
)
SELECT row_number() OVER (ORDER BY product_id NULLS FIRST, start_date NULLS FIRST, category_id NULLS FIRST,
                          product_number NULLS FIRST, product_name NULLS FIRST, cost, line) AS product_key,
       product_id, category_id, product_number, product_name, category, subcategory, maintenance, cost, line, start_date
FROM versions LEFT JOIN listed_categories ON listed_id = upper(rtrim(category_id, ' '))
WHERE end_date IS NULL
