WITH buyers AS (
    SELECT sls_cust_id AS customer_id, (DATE '2025-06-01' - max(sls_order_dt))::INTEGER AS recency_days,
           count(DISTINCT sls_ord_num) AS frequency, coalesce(sum(sls_sales), 0)::BIGINT AS monetary
    FROM known_customer_sales
    WHERE sls_order_dt <= DATE '2025-06-01'
    GROUP BY sls_cust_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
