SELECT *, count(*) AS copies FROM crm_sales_details GROUP BY ALL HAVING copies > 1
