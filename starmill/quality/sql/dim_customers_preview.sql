SELECT * FROM dim_customers WHERE customer_key <= 5
