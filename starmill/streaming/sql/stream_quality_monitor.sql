SELECT extract_dt, count(*) AS sale_lines, count(*) FILTER (bad_date) AS bad_date_lines,
       count(*) FILTER (bad_amounts) AS bad_amount_lines,
       count(sls_cust_id) - count(cst_id) AS unknown_customer_lines,
       count(*) FILTER (extract_dt - order_date > 14) AS late_lines
FROM judged_sales LEFT JOIN silver_customers ON cst_id = sls_cust_id
WHERE extract_dt IS NOT NULL
GROUP BY extract_dt
