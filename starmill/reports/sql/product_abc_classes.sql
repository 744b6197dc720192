WITH ranked AS (
    SELECT product_key, product_number, revenue, row_number() OVER best_first AS place,
           sum(revenue) OVER best_first AS running, sum(revenue) OVER () AS overall
    FROM product_report
    WHERE revenue > 0
    WINDOW best_first AS (ORDER BY revenue DESC, product_key)
)
SELECT * EXCLUDE (running, overall), running / overall AS cumulative_share,
       CASE WHEN 5 * (running - revenue) < 4 * overall THEN 'A'
            WHEN 20 * (running - revenue) < 19 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
