FROM lasting_sales
QUALIFY order_number IS NULL OR rank() OVER (PARTITION BY order_number ORDER BY extract_dt DESC NULLS LAST) = 1
