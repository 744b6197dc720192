WITH expected AS (
    SELECT delivery, unnest(['crm_cust_info', 'crm_prd_info', 'crm_sales_details',
                             'erp_cust_az12', 'erp_loc_a101', 'erp_px_cat_g1v2']) AS table_name
    FROM (VALUES ('source_file_lines'), ('trial_file_lines')) AS deliveries (delivery)
),
files AS (
    SELECT delivery, table_name, file_name, count(*) FILTER (line_no <> 1) AS data_lines FROM all_file_lines GROUP BY ALL
)
SELECT delivery, table_name, NULL AS file_name, if(count(files.file_name) = 0, 'no_file', 'no_rows') AS finding,
       coalesce(sum(files.data_lines), 0)::BIGINT AS data_lines
FROM expected
LEFT JOIN files USING (delivery, table_name)
ANTI JOIN (FROM judged_lines WHERE reason IS NULL AND NOT file_failed) USING (delivery, table_name)
GROUP BY delivery, table_name
UNION ALL
SELECT delivery, table_name, file_name, 'passed_over', data_lines FROM files ANTI JOIN expected USING (table_name)
