"""Assign stable customer surrogate keys and backfill facts for late-arriving customers.

A full build renumbers customers whenever a lower id appears. With a persisted key table, existing fact rows
stay valid, and only those without a customer key ever need to be updated.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit

from starmill.incremental.merge import merge_pending_extracts
from starmill.operators.joins import balanced_join, lookup_dimensions
from starmill.operators.numbering import number_rows
from starmill.plans.gold import sale_lines
from starmill.plans.layers import Layers, open_base_layers
from starmill.schemas import (
    BOOLEAN,
    CUSTOMERS,
    DATE,
    EXTRACT_DATE,
    LONG,
    SALES,
    TEXT,
    PENDING_PARTITION,
    TableSpec,
    columns,
)
from starmill.sources.tables import read_feed
from starmill.storage.audit import Batch
from starmill.storage.scratch import materialize
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, Warehouse, open_warehouse

CUSTOMER_KEYS = TableSpec(
    "gold",
    "customer_keys",
    columns(customer_id=LONG, customer_key=LONG, first_extract_dt=DATE),
)
CUSTOMER_SALES = TableSpec(
    "gold",
    "fact_customer_sales",
    columns(
        order_number=TEXT,
        customer_id=LONG,
        customer_key=LONG,
        order_date=DATE,
        sales=LONG,
        backfilled=BOOLEAN,
    ),
    partitioned_by=f"if(customer_key IS NULL AND customer_id IS NOT NULL, {PENDING_PARTITION}, 0)",
)


def _get_or_create_key_table(warehouse: Warehouse, layers: Layers) -> Table:
    """Return the surrogate key table, seeding it on first use with the keys a full build would assign."""
    table = warehouse.table(CUSTOMER_KEYS)
    if not table.exists():
        ids = (
            layers.bronze[CUSTOMERS]
            .selectExpr("cst_id AS customer_id")
            .dropna()
            .distinct()
        )
        table.replace(
            number_rows(ids, ["customer_id"], "customer_key").withColumn(
                "first_extract_dt", lit(None)
            )
        )
    return table


def add_customer_keys(table: Table, extracts: DataFrame, marks: Marks) -> None:
    """Append surrogate keys for new ids, continuing from the maximum key and ordered by first extract date, then id."""
    existing = table.read()
    ids = extracts.groupBy(col("cst_id").alias("customer_id")).agg(
        F.min(EXTRACT_DATE).alias("first_extract_dt")
    )
    new_ids = materialize(
        ids.filter("customer_id IS NOT NULL").join(existing, "customer_id", "left_anti")
    )
    max_key = existing.selectExpr("coalesce(max(customer_key), 0)").scalar()
    numbered_ids = number_rows(new_ids, ["first_extract_dt", "customer_id"], "place")
    table.append(numbered_ids.withColumn("customer_key", max_key + col("place")), marks)


def assign_stable_keys(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Assign a stable surrogate key to every customer in bronze and the extracts, and return the key table."""
    warehouse = open_warehouse(spark, warehouse)
    _get_or_create_key_table(warehouse, open_base_layers(warehouse, source))
    with warehouse.audited(CUSTOMER_KEYS, batch or Batch()) as table:
        merge_pending_extracts(
            table, read_feed(spark, source, CUSTOMERS), add_customer_keys, through
        )
    return table.read()


def _with_customer_key(sales: DataFrame, keys: DataFrame) -> DataFrame:
    """Look up customer keys with a shuffle join: cheap for narrow rows, and it bounds each task's write-time sort."""
    return lookup_dimensions(
        sales,
        {"customer_id": keys.select("customer_id", "customer_key")},
        max_broadcast_bytes=0,
    )


def backfill_keys(fact_table: Table, keys: DataFrame) -> None:
    """Backfill ``customer_key`` on pending fact rows whose customer now has a key.

    Pending rows have their own partition, so the rest of the fact table is neither read nor rewritten.
    """
    pending_rows = fact_table.read_parts([PENDING_PARTITION])
    new_keys = keys.select("customer_id", "customer_key")
    if not balanced_join(pending_rows, new_keys, "customer_id", "left_semi").isEmpty():
        updated_rows = _with_customer_key(pending_rows.drop("customer_key"), new_keys)
        fact_table.rewrite(
            [PENDING_PARTITION],
            updated_rows.withColumn("backfilled", isnotnull("customer_key")),
        )


def backfill_late_customers(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Process the customer extracts, then backfill keys on existing sales of late-arriving customers.

    If the fact table does not exist, it is first created using the currently known keys.
    """
    warehouse = open_warehouse(spark, warehouse)
    layers = open_base_layers(warehouse, source)
    key_table = _get_or_create_key_table(warehouse, layers)
    fact_table = warehouse.table(CUSTOMER_SALES)
    if not fact_table.exists():
        sales = sale_lines(layers.silver[SALES]).withColumnRenamed(
            "customer", "customer_id"
        )
        keyed_sales = _with_customer_key(sales, key_table.read())
        fact_table.replace(keyed_sales.withColumn("backfilled", lit(False)))
    all_keys = assign_stable_keys(spark, source, warehouse, batch, through)
    with warehouse.audited(CUSTOMER_SALES, batch or Batch()):
        # Skip keys from the initial load: they are most of the key table, and the fact table already has them.
        backfill_keys(
            fact_table,
            all_keys.filter(col("first_extract_dt") <= lit(through or date.max)),
        )
    return fact_table.read()
