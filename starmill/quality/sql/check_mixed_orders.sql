SELECT sls_ord_num,
       count(*) AS sale_lines,
       concat_ws(',', if(count(DISTINCT [sls_cust_id]) > 1, 'customer', NULL),
                      if(count(DISTINCT [sls_order_dt]) > 1, 'order_date', NULL)) AS differs_in
FROM silver_sales
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING differs_in <> ''
