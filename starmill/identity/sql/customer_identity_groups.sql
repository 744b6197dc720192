WITH RECURSIVE numbers AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
),
reachable (cst_id, other) AS (
    SELECT cst_id, cst_id FROM numbers
    UNION
    SELECT r.cst_id, there.cst_id
    FROM reachable r JOIN numbers here ON here.cst_id = r.other JOIN numbers there ON there.number = here.number
)
SELECT cst_id, min(other) AS group_id, count(*) AS group_size FROM reachable GROUP BY cst_id
