SELECT COLUMNS('^sls_') FROM judged_sales WHERE extract_dt IS NULL AND bad_date_order
