SELECT prd_id,
       translate(p.prd_key[1:5], '-', '_') AS cat_id,
       p.prd_key[7:] AS prd_key,
       prd_nm,
       coalesce(p.prd_cost, 0) AS prd_cost,
       coalesce(MAP {'m': 'Mountain', 'r': 'Road', 's': 'Other Sales', 't': 'Touring'}[lower(rtrim(p.prd_line, ' '))],
                'n/a') AS prd_line,
       p.prd_start_dt::DATE AS prd_start_dt,
       lead(p.prd_start_dt::DATE - 1) OVER versions AS prd_end_dt,
       TIMESTAMP '2025-06-01' AS dwh_load_date
FROM crm_prd_info p
WINDOW versions AS (
    PARTITION BY upper(rtrim(p.prd_key, ' '))
    ORDER BY p.prd_start_dt NULLS FIRST, p.prd_id NULLS FIRST, p.prd_key NULLS FIRST,
             p.prd_nm NULLS FIRST, p.prd_cost NULLS FIRST, p.prd_line NULLS FIRST)
