SELECT * FROM keyed_sales WHERE extract_dt IS NOT NULL
