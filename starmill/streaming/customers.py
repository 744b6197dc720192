"""Maintain the latest record for each customer in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from starmill.incremental.merge import upsert_by_key
from starmill.plans.silver import latest_customer_records, standardize_customers
from starmill.schemas import (
    CLEAN_SCHEMAS,
    CUSTOMERS,
    EXTRACT_DATE,
    LONG,
    TableSpec,
    partition_by_leading_digits,
    columns,
)
from starmill.sources.tables import stream_feed
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Target, open_warehouse
from starmill.streaming.runner import MicroBatch, process_available_batches

LATEST_CUSTOMERS = TableSpec(
    "silver",
    "latest_customers",
    columns(CLEAN_SCHEMAS[CUSTOMERS], versions_seen=LONG),
    partitioned_by=partition_by_leading_digits("cst_id"),
)


def track_latest_customers(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each customer's latest cleaned record, even when versions arrive out of order.

    The streaming state holds one raw record and a count per customer. Only customers updated in a
    micro-batch are upserted into the table.
    """
    warehouse = open_warehouse(spark, warehouse)

    def upsert_batch(micro_batch: MicroBatch) -> None:
        # Materialize even if this micro-batch is already committed, because evaluating it updates the state store.
        updates_df = materialize(micro_batch.rows)
        micro_batch.change(
            LATEST_CUSTOMERS,
            lambda table, marks: upsert_by_key(table, "cst_id", updates_df, marks),
        )

    customers_df = stream_feed(spark, source, CUSTOMERS, files_per_batch).drop(
        EXTRACT_DATE
    )
    latest_df = latest_customer_records(
        customers_df, [count("*").alias("versions_seen")]
    )
    process_available_batches(
        standardize_customers(latest_df),
        warehouse,
        "latest_customers",
        upsert_batch,
        mode="update",
    )
    return warehouse.table(LATEST_CUSTOMERS).read()
