WITH declared AS (
    SELECT table_name, string_agg(column_name, ',' ORDER BY ordinal_position) AS expected
    FROM information_schema.columns
    WHERE table_name IN ('crm_cust_info', 'crm_prd_info', 'crm_sales_details',
                         'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2')
    GROUP BY table_name
)
SELECT table_name, file_name, regexp_replace(line_text, '^\x{FEFF}|\r$', '', 'g') AS header, expected,
       lower(header) = expected AS passed
FROM source_file_lines
JOIN declared USING (table_name)
WHERE line_no = 1
