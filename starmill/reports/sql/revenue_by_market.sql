SELECT year(order_date)::INTEGER AS order_year, country, gender, category, line, count(*) AS sale_lines,
       coalesce(sum(quantity), 0)::BIGINT AS quantity, coalesce(sum(sales), 0)::BIGINT AS revenue
FROM joined_star
GROUP BY ALL
