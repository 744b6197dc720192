"""Expose the gold star schema as catalog views that reflect changes to the silver tables without a rebuild."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from starmill.frames import prepend_labels
from starmill.functions.numbers import total
from starmill.loads.batch import BatchLoad
from starmill.loads.silver import write_silver
from starmill.plans.views import gold_view_statements
from starmill.schemas import CUSTOMERS, EXTRACT_DATE, SILVER
from starmill.sources.tables import read_feed, read_source_tables
from starmill.storage.audit import Batch
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Target, Warehouse, open_warehouse

# The views use a separate schema so they can coexist with the materialized gold tables.
VIEW_LAYER = "gold_live"


def define_gold_views(warehouse: Warehouse) -> str:
    """Create the two dimension views and the fact view over the silver tables, and return their schema name."""
    spark = warehouse.spark
    warehouse.register_tables(SILVER.values())
    silver_schema = warehouse.schema_name("silver")
    view_schema = warehouse.schema_name(VIEW_LAYER)
    for name, statement in gold_view_statements(spark, silver_schema).items():
        spark.sql(f"CREATE OR REPLACE VIEW {view_schema}.{name} AS {statement}")
    return view_schema


def sales_by_country(spark: SparkSession, schema: str) -> DataFrame:
    """Aggregate sales lines, buyers and revenue by customer country from the gold tables or views in ``schema``."""
    customer_sales_df = (
        spark.table(f"{schema}.fact_sales")
        .groupBy("customer_key")
        .agg(count("*").alias("sale_lines"), F.sum("sales").alias("revenue"))
    )
    return (
        customer_sales_df.join(
            spark.table(f"{schema}.dim_customers"), "customer_key", "left"
        )
        .groupBy("country")
        .agg(
            F.sum("sale_lines").alias("sale_lines"),
            count("customer_key").alias("buyers"),
            total("revenue").alias("revenue"),
        )
    )


def reload_customers_under_views(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load silver, create the gold views, then reload the customers together with their later extracts.

    Returns sales by country, queried from the same views ``before`` and ``after`` the reload.
    """
    warehouse = open_warehouse(spark, warehouse)
    if warehouse.catalog_prefix is None:
        # Views require the catalog. This prefix is stable across runs and unique per warehouse.
        prefix = f"starmill_{sha256(warehouse.location.encode()).hexdigest()[:12]}_"
        warehouse = Warehouse(spark, warehouse.location, prefix)
    bronze = read_source_tables(spark, source)
    initial_load = BatchLoad(warehouse, batch)
    write_silver(initial_load, bronze)
    schema = define_gold_views(warehouse)
    before_df = materialize(sales_by_country(spark, schema))

    customers_df = bronze[CUSTOMERS].unionByName(
        read_feed(spark, source, CUSTOMERS).drop(EXTRACT_DATE)
    )
    write_silver(
        BatchLoad(warehouse, Batch(initial_load.batch.time)),
        {CUSTOMERS: customers_df},
        [CUSTOMERS],
    )
    return prepend_labels(before_df, stage="before").unionByName(
        prepend_labels(sales_by_country(spark, schema), stage="after")
    )
