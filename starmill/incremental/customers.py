"""Upsert customer extracts, diff dimension builds, and build SCD Type 2 customer history."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, struct, when

from starmill.functions.dates import date_desc_sort_key
from starmill.functions.text import concat_flag_names
from starmill.incremental.merge import merge_pending_extracts, upsert_by_key
from starmill.loads.silver import load_customers
from starmill.operators.dedupe import first_per_key
from starmill.operators.history import collapse_to_versions
from starmill.plans.layers import Layers, Source, open_layers, open_base_layers
from starmill.plans.silver import (
    CUSTOMER_TIEBREAKERS,
    add_load_timestamp,
    standardize_customers,
)
from starmill.schemas import (
    CUSTOMERS,
    DATE,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    EXTRACT_DATE,
    INT,
    LOAD_TIMESTAMP,
    LOCATIONS,
    LONG,
    SILVER,
    TEXT,
    TableSpec,
    columns,
)
from starmill.session import run_concurrently
from starmill.sources.tables import read_feed, read_source_tables
from starmill.storage.audit import Batch
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, open_warehouse

MERGED_CUSTOMERS = SILVER[CUSTOMERS].widened(extract_dt=DATE)
CUSTOMER_HISTORY = TableSpec(
    "silver",
    "customer_history",
    columns(
        cst_id=LONG,
        version_no=INT,
        **dict.fromkeys(CUSTOMER_TIEBREAKERS, TEXT),
        valid_from=DATE,
        valid_to=DATE,
    ),
)


def merge_customers(
    table: Table, extracts: DataFrame, marks: Marks, batch: Batch
) -> None:
    """Upsert the latest record per customer, skipping records older than the existing row."""
    order_by = [
        date_desc_sort_key("cst_create_date"),
        date_desc_sort_key(EXTRACT_DATE),
        *CUSTOMER_TIEBREAKERS,
    ]
    incoming = first_per_key(
        extracts.filter("cst_id IS NOT NULL"), ["cst_id"], order_by
    )
    existing = table.read().selectExpr("cst_id", "cst_create_date AS stored_date")
    upserts = incoming.join(existing, "cst_id", "left").filter(
        "stored_date IS NULL OR cst_create_date >= stored_date"
    )
    upsert_by_key(
        table,
        "cst_id",
        add_load_timestamp(standardize_customers(upserts), batch.time),
        marks,
    )


def upsert_customers(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    through: date | None = None,
) -> DataFrame:
    """Upsert pending extracts into the silver customers; ``extract_dt`` identifies each row's source extract."""
    warehouse = open_warehouse(spark, warehouse)
    batch = batch or Batch()
    if not warehouse.table(MERGED_CUSTOMERS).exists():
        load_customers(spark, open_base_layers(warehouse, source), warehouse, batch)
    with warehouse.audited(MERGED_CUSTOMERS, batch) as table:
        merge_pending_extracts(
            table,
            read_feed(spark, source, CUSTOMERS),
            partial(merge_customers, batch=batch),
            through,
        )
    return table.read().drop(LOAD_TIMESTAMP)


def diff_customer_dimension(old_dim: DataFrame, new_dim: DataFrame) -> DataFrame:
    """Return customers that were added, changed or only given a new surrogate key between two dimension builds."""
    compare_cols = [
        name
        for name in DIM_CUSTOMERS.schema.names
        if name not in ("customer_key", "customer_id")
    ]
    joined = new_dim.select("customer_id", struct("*").alias("new")).join(
        old_dim.select("customer_id", struct("*").alias("old")), "customer_id", "left"
    )
    old_key = col("old.customer_key")
    new_key = col("new.customer_key")
    changed_cols = concat_flag_names(
        {
            name: expr(f"old IS NOT NULL AND NOT old.{name} <=> new.{name}")
            for name in compare_cols
        }
    )
    change_type = (
        when(old_key.isNull(), "added")
        .when(changed_cols != "", "changed")
        .when(old_key != new_key, "renumbered")
    )
    return joined.select(
        "customer_id",
        change_type.alias("change_type"),
        old_key.alias("old_key"),
        new_key.alias("new_key"),
        changed_cols.alias("changed_columns"),
    ).filter("change_type IS NOT NULL")


def compare_customer_builds(spark: SparkSession, source: str) -> DataFrame:
    """Diff full builds of the customer dimension before and after including all extracts."""
    bronze = read_source_tables(spark, source)
    all_customers = bronze[CUSTOMERS].unionByName(
        read_feed(spark, source, CUSTOMERS).drop(EXTRACT_DATE)
    )
    updated_bronze = {
        CUSTOMERS: all_customers,
        DEMOGRAPHICS: bronze[DEMOGRAPHICS],
        LOCATIONS: bronze[LOCATIONS],
    }
    return diff_customer_dimension(
        *run_concurrently(
            spark, [Layers(bronze).dim_customers, Layers(updated_bronze).dim_customers]
        )
    )


def customer_versions(raw_customers: DataFrame) -> DataFrame:
    """Return every version of each customer with its validity period. Records without a date are dropped."""
    key_cols = ["cst_id", "cst_create_date"]
    daily_records = first_per_key(
        raw_customers.select(*key_cols, *CUSTOMER_TIEBREAKERS).dropna(subset=key_cols),
        key_cols,
        CUSTOMER_TIEBREAKERS,
    )
    return collapse_to_versions(
        standardize_customers(daily_records), *key_cols, tracked=CUSTOMER_TIEBREAKERS
    )


def build_customer_history(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Write SCD Type 2 customer history, end-dated like products; silver customers hold only the latest version."""
    versions = customer_versions(open_layers(spark, source).bronze[CUSTOMERS])
    return open_warehouse(spark, warehouse).table(CUSTOMER_HISTORY).replace(versions)
