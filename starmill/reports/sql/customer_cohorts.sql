WITH cohorts AS (
    SELECT sls_cust_id, date_trunc('month', min(sls_order_dt))::DATE AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM known_customer_sales
    GROUP BY sls_cust_id
)
SELECT cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since,
       count(DISTINCT sls_cust_id) AS active_customers, cohort_size, active_customers / cohort_size AS retention,
       coalesce(sum(sls_sales), 0)::BIGINT AS revenue
FROM known_customer_sales JOIN cohorts USING (sls_cust_id)
GROUP BY cohort_month, months_since, cohort_size
