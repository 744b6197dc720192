-- Every raw line of the source table (no extract_dt) and of the feed, with the rules that it breaks.
SELECT raw.*, sls_order_dt AS order_date, sls_sales AS repaired_sales, sls_price AS repaired_price,
       list_count([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt])
           > list_count([s.sls_order_dt, s.sls_ship_dt, s.sls_due_dt]) AS bad_date,
       raw.sls_order_dt > list_min([raw.sls_ship_dt, raw.sls_due_dt]) AS bad_date_order,
       NOT coalesce(least(raw.sls_sales, raw.sls_quantity, raw.sls_price) >= 0
                    AND raw.sls_sales = raw.sls_quantity::BIGINT * raw.sls_price, false) AS bad_amounts
FROM sales_records s
