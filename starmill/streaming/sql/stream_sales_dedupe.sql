SELECT DISTINCT * EXCLUDE (extract_dt) FROM crm_sales_feed
