SELECT sls_ord_num, sls_prd_key, column_name, nullif(number, 0) AS bad_value,
       if(number <= 0, 'not_positive', if(length(number::TEXT) = 8, 'no_such_day', 'wrong_length')) AS problem
FROM (
    SELECT sls_ord_num, sls_prd_key,
           unnest(['sls_order_dt', 'sls_ship_dt', 'sls_due_dt']) AS column_name,
           unnest([raw.sls_order_dt, raw.sls_ship_dt, raw.sls_due_dt]) AS number,
           unnest([sls_order_dt, sls_ship_dt, sls_due_dt]) AS decoded
    FROM sales_records
    WHERE extract_dt IS NULL
)
WHERE number IS NOT NULL AND decoded IS NULL
