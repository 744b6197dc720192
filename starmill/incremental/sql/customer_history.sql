WITH daily AS (
    SELECT *, [cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr] AS state
    FROM customer_records
    WHERE extract_dt IS NULL AND cst_create_date IS NOT NULL
    QUALIFY preference = min(preference) OVER (PARTITION BY cst_id, cst_create_date)
),
openings AS (
    FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT cst_id, (row_number() OVER by_day)::INTEGER AS version_no,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       cst_create_date AS valid_from, lead(cst_create_date - 1) OVER by_day AS valid_to
FROM openings
WINDOW by_day AS (PARTITION BY cst_id ORDER BY cst_create_date)
