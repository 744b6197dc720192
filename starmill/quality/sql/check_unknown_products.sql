SELECT upper(rtrim(sls_prd_key, ' ')) AS product_number, count(*) AS sale_lines
FROM crm_sales_details ANTI JOIN silver_products ON upper(rtrim(sls_prd_key, ' ')) = upper(rtrim(prd_key, ' '))
WHERE sls_prd_key IS NOT NULL
GROUP BY ALL
