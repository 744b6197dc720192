-- Every customer record with an id, cleaned, from the source table (no extract_dt) and from the feed.
-- A lower preference means a later date, or the same date and smaller raw values.
SELECT * REPLACE (
           trim(cst_firstname, ' ') AS cst_firstname,
           trim(cst_lastname, ' ') AS cst_lastname,
           coalesce(MAP {'s': 'Single', 'm': 'Married'}[lower(trim(cst_marital_status, ' '))], 'n/a')
               AS cst_marital_status,
           coalesce(MAP {'m': 'Male', 'f': 'Female'}[lower(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr),
       row_number() OVER (PARTITION BY cst_id ORDER BY r.cst_create_date DESC NULLS LAST, r.cst_key, r.cst_firstname,
                          r.cst_lastname, r.cst_marital_status, r.cst_gndr) AS preference
FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_feed) r
WHERE cst_id IS NOT NULL
