SELECT layer, prd_id, prd_start_dt::DATE AS start_date, prd_end_dt::DATE AS end_date
FROM layered_products
WHERE prd_end_dt < prd_start_dt
