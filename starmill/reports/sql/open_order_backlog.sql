WITH spans AS (
    SELECT sls_order_dt AS ordered, sls_ship_dt AS shipped, count(*) AS lines, coalesce(sum(sls_sales), 0) AS sales
    FROM silver_sales
    WHERE sls_ship_dt >= sls_order_dt
    GROUP BY ALL
)
SELECT backlog_date,
       sum(if(ordered = backlog_date, lines, 0))::BIGINT AS ordered_lines,
       sum(if(shipped = backlog_date, lines, 0))::BIGINT AS shipped_lines,
       sum(if(shipped > backlog_date, lines, 0))::BIGINT AS open_lines,
       sum(if(shipped > backlog_date, sales, 0))::BIGINT AS open_revenue
FROM (SELECT DISTINCT unnest([ordered, shipped]) AS backlog_date FROM spans)
JOIN spans ON backlog_date BETWEEN ordered AND shipped
GROUP BY backlog_date
