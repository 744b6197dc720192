WITH lines AS (
    SELECT *, sls_order_dt - lag(sls_order_dt) OVER (PARTITION BY sls_cust_id ORDER BY sls_order_dt) AS gap
    FROM silver_sales
)
SELECT customer_id, country, gender, count(DISTINCT sls_ord_num) AS order_count,
       count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_count, coalesce(sum(sls_sales), 0)::BIGINT AS revenue,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date,
       (DATE '2025-06-01' - max(sls_order_dt))::INTEGER AS days_since_last,
       nullif(max(gap), 0)::INTEGER AS longest_gap_days
FROM dim_customers LEFT JOIN lines ON sls_cust_id = customer_id
GROUP BY customer_id, country, gender
