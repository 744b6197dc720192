-- The fact row of every line of the source table (no extract_dt) and of the feed.
WITH lines (order_number, product, customer_id, order_date, shipping_date, due_date, sales, quantity, price) AS (
    FROM sales_records
)
SELECT order_number,
       (SELECT max(product_key) FROM dim_products WHERE upper(rtrim(product_number, ' ')) = upper(rtrim(product, ' ')))
           AS product_key,
       customer_key, order_date, shipping_date, due_date, sales, quantity, price, extract_dt
FROM lines LEFT JOIN dim_customers USING (customer_id)
