WITH totals AS (
    SELECT p.product_key, product_number, category, count(f.product_key) AS sale_lines,
           count(DISTINCT customer_key) AS buyers, coalesce(sum(f.quantity), 0)::BIGINT AS quantity,
           coalesce(sum(sales), 0)::BIGINT AS revenue,
           coalesce(sum(sales - f.quantity::BIGINT * cost), 0)::BIGINT AS margin, max(order_date) AS last_order_date
    FROM dim_products p LEFT JOIN fact_sales f ON f.product_key = p.product_key
    GROUP BY ALL
)
SELECT *, rank() OVER (PARTITION BY category ORDER BY revenue DESC) AS category_rank FROM totals
