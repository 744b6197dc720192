SELECT grouping(order_year, country, category)::INTEGER AS rolled_up, order_year, country, category,
       count(*) AS sale_lines, coalesce(sum(sales), 0)::BIGINT AS revenue, count(DISTINCT customer_key) AS buyers
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM joined_star)
GROUP BY CUBE (order_year, country, category)
HAVING sale_lines > 0
