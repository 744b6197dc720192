SELECT sls_order_dt AS order_date, count(*) AS sale_lines, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM sales_order_upsert
WHERE extract_dt IS NOT NULL
GROUP BY ALL
