"""Registry of all jobs, keyed by CLI name.

A job is a function that takes a SparkSession and a source and returns a DataFrame. All other parameters are optional.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from starmill.identity.duplicates import duplicate_candidates, identity_groups
from starmill.identity.golden import build_golden_records
from starmill.incremental.customers import (
    build_customer_history,
    compare_customer_builds,
    upsert_customers,
)
from starmill.incremental.keys import assign_stable_keys, backfill_late_customers
from starmill.incremental.products import merge_product_history
from starmill.incremental.sales import reprocess_sales, upsert_orders
from starmill.incremental.update import (
    update_warehouse,
    upsert_fact,
    upsert_products,
    withdraw_sales_extract,
)
from starmill.loads import bronze, gold, refresh, silver, views
from starmill.models.forecast import forecast_revenue
from starmill.models.repeat_purchase import score_repeat_purchases
from starmill.models.segments import segment_customers
from starmill.quality import (
    browse,
    consistency,
    links,
    profile,
    reconciliation,
    sales,
    star,
    suites,
    values,
)
from starmill.quality.deliveries import file_headers, find_delivery_gaps
from starmill.reports import (
    customers,
    estimates,
    fulfilment,
    products,
    restatements,
    revenue,
)
from starmill.streaming.customers import track_latest_customers
from starmill.streaming.files import ingest_sales_files
from starmill.streaming.sales import append_to_fact, drop_repeated_lines
from starmill.streaming.summaries import monitor_quality, track_daily_revenue

JOBS: dict[str, Callable[..., DataFrame]] = {
    # Loads
    "bronze_load": bronze.load_bronze,
    "bronze_load_sales": bronze.load_bronze_sales,
    "bronze_load_customers": bronze.load_bronze_customers,
    "bronze_quarantine": bronze.quarantine_bad_lines,
    "silver_load": silver.load_silver,
    "silver_customers": silver.load_customers,
    "silver_products": silver.load_products,
    "silver_sales": silver.load_sales,
    "silver_demographics": silver.load_demographics,
    "silver_locations": silver.load_locations,
    "silver_categories": silver.load_categories,
    "dim_customers": gold.publish_dim_customers,
    "dim_products": gold.publish_dim_products,
    "fact_sales": gold.publish_fact_sales,
    "gold_build": gold.build_gold,
    "gold_fresh_views": views.reload_customers_under_views,
    "warehouse_refresh": refresh.refresh_warehouse,
    "warehouse_load": refresh.load_warehouse,
    # Data quality
    "silver_quality_suite": suites.run_silver_checks,
    "gold_quality_suite": suites.run_gold_checks,
    "check_duplicate_keys": values.duplicate_keys,
    "check_untrimmed_text": values.untrimmed_text,
    "check_value_domains": values.value_domains,
    "check_product_costs": values.bad_product_costs,
    "check_product_dates": values.reversed_product_dates,
    "check_future_birth_dates": values.future_birth_dates,
    "check_key_prefixes": values.leftover_key_prefixes,
    "check_integer_dates": sales.malformed_dates,
    "check_date_order": sales.dates_out_of_order,
    "check_sales_equation": sales.inconsistent_amounts,
    "check_price_outliers": sales.price_outliers,
    "sales_row_validation": sales.review_sales_lines,
    "check_unknown_products": links.unknown_products,
    "check_unknown_customers": links.unknown_customers,
    "check_orphan_locations": links.orphan_locations,
    "check_unmatched_demographics": links.unmatched_demographics,
    "check_unused_categories": links.unused_categories,
    "check_unlisted_categories": links.unlisted_categories,
    "check_references_strict": links.not_in_counts,
    "check_key_alignment": links.key_alignment,
    "check_join_fanout": links.join_fanout,
    "check_gender_precedence": star.gender_disagreements,
    "check_star_orphans": star.star_orphans,
    "check_repeated_lines": consistency.repeated_lines,
    "check_mixed_orders": consistency.mixed_orders,
    "check_erp_conflicts": consistency.erp_conflicts,
    "check_early_sales": consistency.early_sales,
    "check_file_headers": file_headers,
    "check_delivery_gaps": find_delivery_gaps,
    "layer_reconciliation": reconciliation.reconcile_layers,
    "cleaning_impact": reconciliation.cleaning_impact,
    "approx_column_profile": profile.column_profile,
    "approx_heavy_keys": profile.heavy_keys,
    "customer_lookup": browse.trace_customer,
    "gold_preview": browse.preview_fact,
    "dim_customers_preview": browse.preview_customers,
    "dim_products_preview": browse.preview_products,
    # Customer identity
    "customer_duplicate_candidates": duplicate_candidates,
    "customer_identity_groups": identity_groups,
    "customer_golden_records": build_golden_records,
    # Incremental loads
    "warehouse_update": update_warehouse,
    "customer_upsert": upsert_customers,
    "product_history_merge": merge_product_history,
    "sales_order_upsert": upsert_orders,
    "dim_products_upsert": upsert_products,
    "fact_sales_upsert": upsert_fact,
    "sales_extract_rollback": withdraw_sales_extract,
    "stable_customer_keys": assign_stable_keys,
    "late_customer_backfill": backfill_late_customers,
    "customer_load_diff": compare_customer_builds,
    "customer_history": build_customer_history,
    "sales_reprocess": reprocess_sales,
    # Reports
    "revenue_by_month_category": revenue.revenue_by_month_category,
    "revenue_by_market": revenue.revenue_by_market,
    "sales_kpis": revenue.sales_kpis,
    "revenue_cube": revenue.build_revenue_cube,
    "monthly_revenue_trend": revenue.monthly_trend,
    "rolling_daily_revenue": revenue.rolling_daily_revenue,
    "revenue_restatements": restatements.revenue_restatements,
    "shipping_lead_times": fulfilment.shipping_lead_times,
    "open_order_backlog": fulfilment.open_order_backlog,
    "customer_report": customers.customer_report,
    "customer_demographics": customers.customer_demographics,
    "customer_cohorts": customers.customer_cohorts,
    "customer_rfm_scores": customers.rfm_scores,
    "top_customers_by_country": customers.top_customers_by_country,
    "product_report": products.product_report,
    "product_abc_classes": products.abc_classes,
    "category_coverage": products.category_coverage,
    "margin_at_order_date": products.margin_at_order_date,
    "products_bought_together": products.bought_together,
    "approx_active_customers": estimates.active_customers,
    "approx_order_value_quantiles": estimates.order_value_quantiles,
    # Models
    "revenue_forecast": forecast_revenue,
    "customer_segments": segment_customers,
    "repeat_purchase_model": score_repeat_purchases,
    # Streams
    "stream_file_ingest": ingest_sales_files,
    "stream_fact_sales": append_to_fact,
    "stream_sales_dedupe": drop_repeated_lines,
    "stream_latest_customers": track_latest_customers,
    "stream_daily_revenue": track_daily_revenue,
    "stream_quality_monitor": monitor_quality,
}
