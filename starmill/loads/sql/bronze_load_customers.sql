SELECT fields[1]::BIGINT AS cst_id, fields[2] AS cst_key, fields[3] AS cst_firstname, fields[4] AS cst_lastname,
       fields[5] AS cst_marital_status, fields[6] AS cst_gndr, fields[7]::DATE AS cst_create_date, file_name
FROM loaded_lines
WHERE table_name = 'crm_cust_info'
