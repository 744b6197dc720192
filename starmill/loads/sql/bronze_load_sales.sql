SELECT fields[1] AS sls_ord_num, fields[2] AS sls_prd_key, fields[3]::BIGINT AS sls_cust_id,
       fields[4]::INTEGER AS sls_order_dt, fields[5]::INTEGER AS sls_ship_dt, fields[6]::INTEGER AS sls_due_dt,
       fields[7]::INTEGER AS sls_sales, fields[8]::INTEGER AS sls_quantity, fields[9]::INTEGER AS sls_price,
       file_name
FROM loaded_lines
WHERE table_name = 'crm_sales_details'
