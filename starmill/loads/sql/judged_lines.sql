-- Every data line with its fields and the reason why it is bad, if it is.
-- A layout has one letter per field: i(nt), l(ong), t(ext), d(ate), s (timestamp).
WITH layouts (table_name, layout) AS (
    VALUES ('crm_cust_info', 'ltttttd'), ('crm_prd_info', 'lttitss'), ('crm_sales_details', 'ttliiiiii'),
           ('erp_cust_az12', 'tdt'), ('erp_loc_a101', 'tt'), ('erp_px_cat_g1v2', 'tttt')
),
split AS (
    SELECT delivery, table_name, file_name, layout, regexp_replace(line_text, '\r\z', '') AS text,
           list_transform(string_split(text, ','), lambda field: nullif(field, '')) AS fields
    FROM all_file_lines JOIN layouts USING (table_name)
    WHERE line_no <> 1
),
judged AS (
    SELECT *, list_transform(fields, lambda field, i: CASE
        WHEN field IS NULL THEN NULL
        WHEN layout[i] IN ('i', 'l') AND NOT regexp_full_match(field, '-?[0-9]+') THEN 'bad_number'
        WHEN layout[i] = 'i' AND try_cast(field AS INTEGER) IS NULL THEN 'bad_number'
        WHEN layout[i] = 'l' AND try_cast(field AS BIGINT) IS NULL THEN 'bad_number'
        WHEN layout[i] = 'd' AND NOT regexp_full_match(field, '\d{4}-\d\d-\d\d') THEN 'bad_date'
        WHEN layout[i] = 's' AND NOT regexp_full_match(field, '\d{4}-\d\d-\d\d( \d\d:[0-5]\d:[0-5]\d)?') THEN 'bad_date'
        WHEN layout[i] IN ('d', 's')
             AND (field LIKE '0000%' OR field[12:13] > '23' OR try_cast(field[1:10] AS DATE) IS NULL) THEN 'bad_date'
        WHEN layout[i] = 't' AND length(field) > 50 THEN 'too_long'
    END) AS faults
    FROM split
),
reasoned AS (
    SELECT delivery, table_name, file_name, text AS line_text, fields, CASE
        WHEN len(fields) <> length(layout) THEN 'field_count'
        WHEN list_contains(faults, 'bad_number') THEN 'bad_number'
        WHEN list_contains(faults, 'bad_date') THEN 'bad_date'
        WHEN list_contains(faults, 'too_long') THEN 'too_long'
    END AS reason
    FROM judged
)
SELECT *, count(reason) OVER (PARTITION BY delivery, table_name, file_name) > 10 AS file_failed
FROM reasoned
