SELECT sls_ord_num, sls_prd_key, sls_cust_id
FROM crm_sales_details ANTI JOIN crm_cust_info ON sls_cust_id = cst_id
WHERE sls_cust_id IS NOT NULL
