SELECT count(*) AS sale_lines, count(DISTINCT order_number) AS order_count,
       count(DISTINCT customer_key) AS buyers, count(DISTINCT product_key) AS products_sold,
       (SELECT count(*) FROM dim_customers) AS customers, (SELECT count(*) FROM dim_products) AS products,
       coalesce(sum(sales), 0)::BIGINT AS revenue, coalesce(sum(quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sales) FILTER (order_number IS NOT NULL), 0) / nullif(order_count, 0) AS avg_order_value,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM fact_sales
