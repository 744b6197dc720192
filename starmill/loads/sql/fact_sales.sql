SELECT * EXCLUDE (extract_dt) FROM keyed_sales WHERE extract_dt IS NULL
