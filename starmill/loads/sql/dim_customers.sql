WITH crm (customer_id, customer_number, first_name, last_name, marital_status, crm_gender, create_date) AS (
    FROM silver_customers
)
SELECT rank() OVER (ORDER BY customer_id) AS customer_key, customer_id, customer_number, first_name, last_name,
       coalesce(min(cntry) FILTER (cntry <> 'n/a'), min(cntry)) AS country,
       coalesce(nullif(crm_gender, 'n/a'), min(gen) FILTER (gen <> 'n/a'), 'n/a') AS gender,
       marital_status, min(bdate) AS birth_date, create_date
FROM crm
LEFT JOIN silver_demographics d ON upper(rtrim(d.cid, ' ')) = upper(rtrim(customer_number, ' '))
LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(customer_number, ' '))
GROUP BY customer_id, customer_number, first_name, last_name, marital_status, crm_gender, create_date
