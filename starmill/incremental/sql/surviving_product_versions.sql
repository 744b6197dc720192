-- The raw product rows that no later extract has replaced. The merged history is their silver form.
SELECT * EXCLUDE (extract_dt)
FROM (FROM crm_prd_info UNION ALL BY NAME FROM crm_prd_feed)
QUALIFY prd_id IS NULL OR rank() OVER (PARTITION BY prd_id ORDER BY extract_dt DESC NULLS LAST) = 1
