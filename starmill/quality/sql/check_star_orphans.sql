SELECT *, if(product_key IS NOT NULL, 'customer', if(customer_key IS NOT NULL, 'product', 'both')) AS missing
FROM fact_sales
WHERE customer_key + product_key IS NULL
