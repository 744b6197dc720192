-- Every sales line, cleaned, from the source table (no extract_dt) and from the feed, with its raw form.
SELECT * REPLACE (
           try_strptime(regexp_extract(sls_order_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_order_dt,
           try_strptime(regexp_extract(sls_ship_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_ship_dt,
           try_strptime(regexp_extract(sls_due_dt::TEXT, '^\d{8}$'), '%Y%m%d')::DATE AS sls_due_dt,
           if(raw.sls_sales > 0, raw.sls_sales, raw.sls_quantity * abs(raw.sls_price::BIGINT)) AS sls_sales,
           if(raw.sls_price > 0, raw.sls_price, raw.sls_sales::BIGINT // nullif(raw.sls_quantity, 0)) AS sls_price),
       raw
FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_feed) raw
