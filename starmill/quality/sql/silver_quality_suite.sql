SELECT *, findings = 0 AS passed
FROM (
    SELECT 'check_duplicate_keys', count(*) FROM check_duplicate_keys WHERE layer = 'silver'
    UNION ALL SELECT 'check_untrimmed_text', count(*) FROM check_untrimmed_text WHERE layer = 'silver'
    UNION ALL SELECT 'check_product_costs', count(*) FROM check_product_costs WHERE layer = 'silver'
    UNION ALL SELECT 'check_product_dates', count(*) FROM check_product_dates WHERE layer = 'silver'
    UNION ALL SELECT 'check_future_birth_dates', count(*) FROM check_future_birth_dates WHERE layer = 'silver'
    UNION ALL SELECT 'check_key_prefixes', count(*) FROM check_key_prefixes
    UNION ALL SELECT 'check_integer_dates', count(*) FROM check_integer_dates
    UNION ALL SELECT 'check_date_order', count(*) FROM check_date_order
    UNION ALL SELECT 'check_sales_equation', count(*) FROM check_sales_equation
    UNION ALL SELECT 'check_unknown_products', count(*) FROM check_unknown_products
    UNION ALL SELECT 'check_unknown_customers', count(*) FROM check_unknown_customers
    UNION ALL SELECT 'check_orphan_locations', count(*) FROM check_orphan_locations
    UNION ALL SELECT 'check_unused_categories', count(*) FROM check_unused_categories
) checks (check_name, findings)
