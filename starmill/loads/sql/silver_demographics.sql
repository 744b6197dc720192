SELECT regexp_replace(cid, '^[Nn][Aa][Ss]', '') AS cid,
       if(bdate <= DATE '2025-06-01', bdate, NULL) AS bdate,
       coalesce(MAP {'m': 'Male', 'male': 'Male', 'f': 'Female', 'female': 'Female'}[lower(trim(gen, ' '))], 'n/a')
           AS gen,
       TIMESTAMP '2025-06-01' AS dwh_load_date
FROM erp_cust_az12
