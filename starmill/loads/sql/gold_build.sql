SELECT order_number, order_date, sales, quantity, customer_key, customer_id, country, gender, marital_status,
       product_key, product_number, category, subcategory, line, cost
FROM joined_star
