WITH source AS (
    SELECT date_trunc('month', sls_order_dt)::DATE AS order_month, count(*) AS bronze_lines,
           coalesce(sum(raw.sls_sales), 0)::BIGINT AS bronze_amount,
           coalesce(sum(sls_sales), 0)::BIGINT AS silver_amount
    FROM sales_records
    WHERE extract_dt IS NULL
    GROUP BY ALL
),
fact AS (
    SELECT date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_lines,
           coalesce(sum(sales), 0)::BIGINT AS gold_amount,
           coalesce(sum(sales) FILTER (customer_key + product_key IS NULL), 0)::BIGINT AS unlinked_amount
    FROM fact_sales
    GROUP BY ALL
)
SELECT order_month, bronze_lines, gold_lines, bronze_amount, silver_amount, gold_amount, unlinked_amount
FROM source JOIN fact ON order_month IS NOT DISTINCT FROM fact_month
