SELECT * FROM layered_customers WHERE cst_id = 29449
