WITH priced AS (
    SELECT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product_number, sls_order_dt, sls_price
    FROM silver_sales
    WHERE sls_price > 0
),
medians AS (
    SELECT product_number, list(sls_price ORDER BY sls_price)[(count(*) + 1) // 2] AS median_price
    FROM priced
    GROUP BY product_number
)
SELECT * FROM priced JOIN medians USING (product_number)
WHERE sls_price > 5 * median_price OR sls_price < median_price / 5
