-- The cleaned lines that have an order date and a customer whom the CRM knows.
SELECT * FROM silver_sales WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM crm_cust_info)
