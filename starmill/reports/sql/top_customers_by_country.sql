WITH yearly AS (
    SELECT country, year(order_date)::INTEGER AS order_year, customer_id, first_name, last_name,
           coalesce(sum(sales), 0)::BIGINT AS revenue
    FROM joined_star
    WHERE order_date IS NOT NULL AND customer_key IS NOT NULL
    GROUP BY ALL
)
SELECT country, order_year,
       row_number() OVER (PARTITION BY country, order_year ORDER BY revenue DESC, customer_id)::INTEGER AS place,
       customer_id, first_name, last_name, revenue
FROM yearly
QUALIFY place <= 10
