WITH names AS (
    SELECT unnest(['sales_product', 'sales_customer', 'location_customer', 'category_product']) AS reference_name
),
children (link, value) AS (
    SELECT 'sales_product', upper(rtrim(sls_prd_key, ' ')) FROM crm_sales_details
    UNION ALL SELECT 'sales_customer', sls_cust_id::TEXT FROM crm_sales_details
    UNION ALL SELECT 'location_customer', upper(rtrim(cid, ' ')) FROM silver_locations
    UNION ALL SELECT 'category_product', upper(rtrim(id, ' ')) FROM erp_px_cat_g1v2
),
parents (link, value) AS (
    SELECT 'sales_product', upper(rtrim(prd_key, ' ')) FROM silver_products
    UNION ALL SELECT 'sales_customer', cst_id::TEXT FROM silver_customers
    UNION ALL SELECT 'location_customer', upper(rtrim(cst_key, ' ')) FROM silver_customers
    UNION ALL SELECT 'category_product', upper(rtrim(cat_id, ' ')) FROM silver_products
),
tested AS (SELECT *, c.value NOT IN (SELECT p.value FROM parents p WHERE p.link = c.link) AS absent FROM children c)
SELECT reference_name,
       (SELECT count(*) FROM children WHERE link = reference_name) AS child_rows,
       (SELECT count(*) FROM parents WHERE link = reference_name AND value IS NULL) AS parent_nulls,
       (SELECT count(value) FROM children ANTI JOIN parents USING (link, value) WHERE link = reference_name)
           AS orphan_rows,
       (SELECT count(*) FROM tested WHERE link = reference_name AND absent) AS strict_rows
FROM names
