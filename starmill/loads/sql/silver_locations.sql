SELECT if(lower(cid[1:3]) = 'aw-', translate(cid, '-', ''), cid) AS cid,
       coalesce(MAP {'de': 'Germany', 'us': 'United States', 'usa': 'United States'}[lower(trim(cntry, ' '))],
                nullif(trim(cntry, ' '), ''), 'n/a') AS cntry,
       TIMESTAMP '2025-06-01' AS dwh_load_date
FROM erp_loc_a101
