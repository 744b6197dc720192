WITH lines AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, sls_sales,
           coalesce(extract_dt, DATE '0001-01-01') AS since,
           (SELECT coalesce(min(f.extract_dt), DATE '9999-12-31') FROM crm_sales_feed f
            WHERE f.sls_ord_num = s.sls_ord_num AND (s.extract_dt IS NULL OR f.extract_dt > s.extract_dt)) AS gone
    FROM sales_records s
)
SELECT extract_dt, order_month,
       count(*) FILTER (since = extract_dt) AS lines_added,
       count(*) FILTER (gone = extract_dt) AS lines_replaced,
       coalesce(sum(sls_sales) FILTER (since < extract_dt), 0)::BIGINT AS revenue_before,
       coalesce(sum(sls_sales) FILTER (gone > extract_dt), 0)::BIGINT AS revenue_after
FROM (SELECT DISTINCT extract_dt FROM crm_sales_feed) JOIN lines ON extract_dt BETWEEN since AND gone
GROUP BY extract_dt, order_month
HAVING lines_added + lines_replaced > 0
