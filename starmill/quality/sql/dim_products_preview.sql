SELECT * FROM dim_products WHERE product_key <= 5
