WITH daily AS (
    SELECT category, order_date, coalesce(sum(sales), 0)::BIGINT AS revenue
    FROM joined_star
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT d.*, sum(e.revenue) FILTER (d.order_date - e.order_date < 7)::BIGINT AS revenue_7d,
       sum(e.revenue)::BIGINT AS revenue_28d
FROM daily d JOIN daily e ON e.category IS NOT DISTINCT FROM d.category AND d.order_date - e.order_date BETWEEN 0 AND 27
GROUP BY ALL
