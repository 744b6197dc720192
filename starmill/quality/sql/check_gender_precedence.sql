SELECT cst_id, cst_gndr AS crm_gender, min(gen) AS erp_gender, if(cst_gndr = 'n/a', min(gen), cst_gndr) AS gender,
       if(cst_gndr = 'n/a', 'filled', 'conflict') AS finding
FROM silver_customers JOIN silver_demographics ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
WHERE gen <> 'n/a'
GROUP BY cst_id, cst_gndr
HAVING min(gen) <> cst_gndr
