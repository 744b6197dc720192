SELECT date_trunc('month', order_date)::DATE AS order_month, category, count(*) AS sale_lines,
       count(DISTINCT order_number) AS order_count, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales), 0)::BIGINT AS revenue
FROM joined_star
GROUP BY ALL
