SELECT table_name, file_name,
       count(line_text) AS data_lines,
       count(reason) AS bad_lines,
       if(bad_lines > 10, 0, data_lines - bad_lines) AS rows_loaded,
       if(bad_lines > 10, 'failed', 'loaded') AS status
FROM (SELECT DISTINCT table_name, file_name FROM source_file_lines)
LEFT JOIN delivered_lines USING (table_name, file_name)
WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
                     'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
GROUP BY table_name, file_name
