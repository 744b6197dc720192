WITH initial AS (
    SELECT max(product_key) AS product_key, upper(rtrim(d.product_number, ' ')) AS product_number
    FROM dim_products d WHERE d.product_number IS NOT NULL GROUP BY 2
),
arrivals AS (
    SELECT DISTINCT ON (product_number) upper(rtrim(prd_key[7:], ' ')) AS product_number, extract_dt, prd_id
    FROM crm_prd_feed WHERE prd_key IS NOT NULL
    ORDER BY product_number, extract_dt, prd_id NULLS FIRST
),
later AS (
    SELECT (SELECT count(*) FROM dim_products)
               + row_number() OVER (ORDER BY extract_dt, prd_id NULLS FIRST, product_number),
           product_number
    FROM arrivals ANTI JOIN initial USING (product_number)
)
SELECT *, line IS NOT NULL AS active
FROM (FROM initial UNION ALL FROM later) LEFT JOIN merged_products USING (product_number)
