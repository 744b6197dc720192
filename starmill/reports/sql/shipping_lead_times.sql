WITH grouped AS (
    SELECT date_trunc('month', order_date)::DATE AS order_month, country, count(*) AS sale_lines,
           list_sort(list((shipping_date - order_date)::INTEGER) FILTER (shipping_date >= order_date)) AS leads
    FROM joined_star
    WHERE order_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (leads), coalesce(len(leads), 0) AS shipped_lines, list_avg(leads) AS avg_days,
       leads[ceil(len(leads) / 2)::INTEGER] AS median_days, leads[ceil(95 * len(leads) / 100)::INTEGER] AS p95_days
FROM grouped
