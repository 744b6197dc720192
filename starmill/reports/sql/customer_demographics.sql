SELECT country, gender, marital_status,
       (year(age(DATE '2025-06-01', birth_date)) // 10 * 10)::INTEGER AS age_decade,
       count(DISTINCT c.customer_key) AS customers, count(DISTINCT f.customer_key) AS buyers,
       coalesce(sum(sales), 0)::BIGINT AS revenue
FROM dim_customers c LEFT JOIN fact_sales f ON f.customer_key = c.customer_key
GROUP BY ALL
