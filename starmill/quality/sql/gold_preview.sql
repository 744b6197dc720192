SELECT row_number() OVER (ORDER BY order_date, order_number, product_key, customer_key,
                          shipping_date, due_date, sales, quantity, price)::INTEGER AS row_no, *
FROM fact_sales
QUALIFY row_no <= 5
