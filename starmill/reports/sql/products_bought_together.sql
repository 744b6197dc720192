WITH contents AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS product_orders, count(DISTINCT sls_ord_num) OVER () AS all_orders
    FROM (SELECT DISTINCT sls_ord_num, upper(rtrim(sls_prd_key, ' ')) AS product FROM crm_sales_details)
    WHERE sls_ord_num IS NOT NULL AND product IS NOT NULL
)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_orders,
       a.product_orders AS orders_a, b.product_orders AS orders_b,
       count(*) * a.all_orders / (a.product_orders * b.product_orders) AS lift
FROM contents a JOIN contents b ON a.sls_ord_num = b.sls_ord_num AND a.product < b.product
GROUP BY a.product, b.product, a.product_orders, b.product_orders, a.all_orders
HAVING count(*) >= 3
