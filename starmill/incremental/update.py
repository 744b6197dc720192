"""Weekly incremental load: merge extracts into silver, then sync the star schema while preserving surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental.customers import upsert_customers
from starmill.incremental.products import merge_product_history
from starmill.incremental.sales import (
    read_bronze_sales,
    upsert_orders,
    roll_back_extract,
)
from starmill.incremental.star import (
    PERSISTENT_DIM_PRODUCTS,
    sync_dim_customers,
    sync_dim_products,
    sync_fact_sales,
)
from starmill.loads.batch import BatchLoad
from starmill.loads.gold import (
    publish_dim_customers,
    publish_dim_products,
    publish_fact_sales,
)
from starmill.loads.silver import write_silver
from starmill.plans.layers import Layers, open_base_layers
from starmill.quality.suites import run_gold_checks
from starmill.reports.revenue import revenue_by_market
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_DATE,
    FACT_SALES,
    GOLD,
    PRODUCTS,
    SALES,
    SILVER,
    SOURCE_TABLES,
    FACT_WITH_LINEAGE,
    SALES_WITH_LINEAGE,
)
from starmill.session import run_concurrently
from starmill.sources.tables import read_feed
from starmill.storage.audit import Batch
from starmill.storage.marks import fact_is_synced_with_silver
from starmill.storage.scratch import IntermediateResult, scratch_scope
from starmill.storage.warehouse import Target, Warehouse, open_warehouse


def _load_missing_silver(
    warehouse: Warehouse, source: str, batch: Batch, table_names: Sequence[str]
) -> None:
    missing = [
        name for name in table_names if not warehouse.table(SILVER[name]).exists()
    ]
    if missing:
        write_silver(
            BatchLoad(warehouse, batch),
            open_base_layers(warehouse, source).bronze,
            missing,
        )


def upsert_products(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge pending product extracts into silver and the dimension, with one stable surrogate key per product number.

    Keys are preserved across new versions, corrections and category changes. Missing tables are built first.
    """
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    _load_missing_silver(warehouse, source, batch, [PRODUCTS, CATEGORIES])
    if not warehouse.table(DIM_PRODUCTS).exists():
        publish_dim_products(
            spark, Layers({}, warehouse.layer(SILVER)), warehouse, batch
        )
    merge_product_history(spark, source, warehouse, batch, through)
    sync_dim_products(warehouse, read_feed(spark, source, PRODUCTS), batch)
    ordered_columns = dict.fromkeys(
        ["product_key", "product_number", *PERSISTENT_DIM_PRODUCTS.schema.names]
    )
    return warehouse.read(PERSISTENT_DIM_PRODUCTS).select(*ordered_columns)


def _publish_missing_gold(warehouse: Warehouse, batch: Batch) -> None:
    dimensions = (
        (DIM_CUSTOMERS, publish_dim_customers),
        (DIM_PRODUCTS, publish_dim_products),
    )
    jobs = [
        publish for spec, publish in dimensions if not warehouse.table(spec).exists()
    ]
    if jobs:
        warehouse.audit.begin(batch)
        run_concurrently(
            warehouse.spark,
            (
                partial(job, warehouse.spark, warehouse, warehouse, batch)
                for job in jobs
            ),
        )
    if not warehouse.table(FACT_SALES).exists():
        publish_fact_sales(warehouse.spark, warehouse, warehouse, batch)


def upsert_fact(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge pending extracts from all three feeds into silver and gold, and return the fact table with ``extract_dt``.

    Existing surrogate keys are preserved. Keys for late-arriving customers and products are resolved on arrival,
    and unaffected month partitions are not rewritten. An interrupted run is completed by the next one. Missing
    tables are built first.
    """
    warehouse, batch = open_warehouse(spark, warehouse), batch or Batch()
    _load_missing_silver(warehouse, source, batch, SOURCE_TABLES)
    _publish_missing_gold(warehouse, batch)

    def update_customers() -> None:
        upsert_customers(spark, source, warehouse, batch, through)
        sync_dim_customers(warehouse, read_feed(spark, source, CUSTOMERS), batch)

    with scratch_scope(spark):
        # If the fact table is in sync with silver, the same orders are replaced in both, which saves a fact scan.
        is_synced = fact_is_synced_with_silver(warehouse)
        replaced = IntermediateResult(spark)
        update_products = partial(
            upsert_products, spark, source, warehouse, batch, through
        )
        update_sales = partial(
            upsert_orders, spark, source, warehouse, batch, through, replaced=replaced
        )
        run_concurrently(spark, [update_customers, update_products, update_sales])
        sync_fact_sales(warehouse, batch, replaced.rows if is_synced else None)
    return warehouse.read(FACT_WITH_LINEAGE).select(
        *FACT_SALES.schema.names, EXTRACT_DATE
    )


def update_warehouse(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Merge pending customer, product and sales extracts into silver and gold, run quality checks, and report revenue.

    Failed checks are recorded but do not stop the run. Nothing is written if the warehouse is already up to date.
    """
    warehouse, batch = open_warehouse(spark, warehouse), batch or Batch()
    previous_versions = [
        warehouse.table(spec).current().number for spec in GOLD.values()
    ]
    upsert_fact(spark, source, warehouse, batch, through)
    if previous_versions != [
        warehouse.table(spec).current().number for spec in GOLD.values()
    ]:
        run_gold_checks(spark, warehouse, warehouse, batch)
    return revenue_by_market(spark, warehouse)


def withdraw_sales_extract(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    day: date = date(2025, 5, 4),
) -> DataFrame:
    """Roll back the sales extract dated ``day`` in silver and the fact table, and return the fact table.

    All pending extracts are merged first. Affected orders revert to their previous delivery and are flagged as
    ``restored``; orders redelivered by a later extract are unchanged. Later merges and reloads skip the extract.
    """
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    upsert_fact(spark, source, warehouse, batch)
    with warehouse.audited(SALES_WITH_LINEAGE, batch) as table, scratch_scope(spark):
        roll_back_extract(
            table,
            read_bronze_sales(warehouse, source),
            read_feed(spark, source, SALES),
            day,
            batch,
        )
    sync_fact_sales(warehouse, batch)
    fact = warehouse.read(FACT_WITH_LINEAGE).select(
        *FACT_SALES.schema.names, EXTRACT_DATE, "restored"
    )
    return fact.fillna({"restored": False})
