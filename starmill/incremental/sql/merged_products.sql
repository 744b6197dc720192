-- Each product number with the attributes of its last current version once all extracts are merged.
WITH versions AS (
    SELECT prd_id AS product_id, translate(prd_key[1:5], '-', '_') AS category_id, prd_key[7:] AS number,
           prd_nm AS product_name, coalesce(prd_cost, 0) AS cost, prd_start_dt::DATE AS start_date,
           coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}[lower(rtrim(prd_line, ' '))],
                    'n/a') AS line
    FROM surviving_product_versions
    QUALIFY lead(prd_start_dt) OVER (
        PARTITION BY upper(rtrim(prd_key, ' '))
        ORDER BY prd_start_dt NULLS FIRST, prd_id NULLS FIRST, prd_key NULLS FIRST,
                 prd_nm NULLS FIRST, prd_cost NULLS FIRST, prd_line NULLS FIRST) IS NULL
)
SELECT DISTINCT ON (product_number) upper(rtrim(number, ' ')) AS product_number,
       product_id, category_id, product_name, category, subcategory, maintenance, cost, line, start_date
FROM versions LEFT JOIN listed_categories ON listed_id = upper(rtrim(category_id, ' '))
ORDER BY product_number, product_id DESC, start_date DESC, category_id DESC, number DESC, product_name DESC,
         cost DESC, line DESC
