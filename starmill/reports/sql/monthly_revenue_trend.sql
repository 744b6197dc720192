WITH months AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, coalesce(sum(sls_sales), 0)::BIGINT AS revenue
    FROM silver_sales
    WHERE sls_order_dt IS NOT NULL
    GROUP BY ALL
)
SELECT m.*,
       sum(m.revenue) OVER (PARTITION BY year(m.order_month) ORDER BY m.order_month)::BIGINT AS ytd_revenue,
       sum(m.revenue) OVER (ORDER BY m.order_month)::BIGINT AS running_revenue,
       m.revenue - month_before.revenue AS month_change,
       m.revenue / nullif(year_before.revenue, 0) AS year_ratio
FROM months m
LEFT JOIN months month_before ON month_before.order_month = m.order_month - INTERVAL 1 MONTH
LEFT JOIN months year_before ON year_before.order_month = m.order_month - INTERVAL 1 YEAR
