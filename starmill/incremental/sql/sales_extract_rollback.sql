WITH marked AS (
    SELECT *, order_number IS NOT NULL
                  AND max(extract_dt) OVER (PARTITION BY order_number) IS NOT DISTINCT FROM '2025-05-04' AS restored
    FROM lasting_sales
)
FROM marked
WHERE extract_dt IS DISTINCT FROM '2025-05-04'
QUALIFY order_number IS NULL OR rank() OVER (PARTITION BY order_number ORDER BY extract_dt DESC NULLS LAST) = 1
