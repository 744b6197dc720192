"""Ingest delivered files into the bronze layer, casting types but otherwise keeping the raw values."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.loads.batch import BatchLoad, DataFrameFactory
from starmill.plans.bronze import MAX_BAD_LINES, FileIngestion, delivery_gaps
from starmill.schemas import (
    BRONZE,
    CUSTOMERS,
    DELIVERY_GAPS,
    FILE_AUDIT,
    QUARANTINE,
    SALES,
    SOURCE_TABLES,
    TableSpec,
)
from starmill.session import run_concurrently
from starmill.sources.deliveries import find_skipped_files, read_delivery
from starmill.storage.audit import Batch
from starmill.storage.warehouse import Target, open_warehouse


def write_bronze(
    load: BatchLoad,
    delivery: str,
    tables: Sequence[str] = SOURCE_TABLES,
    max_bad_lines: int = MAX_BAD_LINES,
) -> None:
    """Overwrite the bronze ``tables`` from a delivery, along with their quarantine and file audit rows.

    Empty tables and skipped files are recorded in ``DELIVERY_GAPS``.
    """
    warehouse = load.warehouse
    if load.is_done(
        QUARANTINE, FILE_AUDIT, DELIVERY_GAPS, *(BRONZE[table] for table in tables)
    ):
        return

    def union_other_table_rows(
        spec: TableSpec, build_df: DataFrameFactory
    ) -> DataFrame:
        other_tables_df = (
            warehouse.table(spec).read().filter(~col("table_name").isin(*tables))
        )
        return build_df().unionByName(other_tables_df)

    def write_audit() -> None:
        load.replace(
            FILE_AUDIT,
            partial(union_other_table_rows, FILE_AUDIT, ingestion.file_audit),
        )
        skipped_files = find_skipped_files(warehouse.spark, delivery)
        load.replace(
            DELIVERY_GAPS,
            lambda: delivery_gaps(warehouse.read(FILE_AUDIT), skipped_files),
        )

    with load.layer("bronze"):
        ingestion = FileIngestion(
            read_delivery(warehouse.spark, delivery, tables), tables, max_bad_lines
        )
        plans = [
            *((BRONZE[table], partial(ingestion.rows, table)) for table in tables),
            (
                QUARANTINE,
                partial(union_other_table_rows, QUARANTINE, ingestion.quarantine),
            ),
        ]
        run_concurrently(
            warehouse.spark,
            [write_audit, *(partial(load.replace, spec, plan) for spec, plan in plans)],
        )


def load_bronze(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load all files in a delivery into the six bronze tables and return each file's audit status.

    Bad lines are quarantined. A file with more than ``max_bad_lines`` bad lines is rejected entirely,
    but does not abort the load.
    """
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    write_bronze(load, delivery, max_bad_lines=max_bad_lines)
    return load.warehouse.read(FILE_AUDIT).drop("error")


def load_bronze_table(
    spark: SparkSession,
    delivery: str,
    table: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load the files for a single table and return the stored rows with their source file names."""
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    write_bronze(load, delivery, [table], max_bad_lines)
    return load.warehouse.read(BRONZE[table])


def load_bronze_sales(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load the sales files. Integer dates, amounts and keys are cast but not cleaned."""
    return load_bronze_table(spark, delivery, SALES, warehouse, batch, max_bad_lines)


def load_bronze_customers(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Load the CRM customer files, preserving string values exactly."""
    return load_bronze_table(
        spark, delivery, CUSTOMERS, warehouse, batch, max_bad_lines
    )


def quarantine_bad_lines(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Validate a delivery without loading it. Quarantine and return the bad lines so they can be fixed upstream."""
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    load.replace(
        QUARANTINE,
        lambda: FileIngestion(
            read_delivery(spark, delivery), max_bad_lines=max_bad_lines
        ).quarantine(),
    )
    return load.warehouse.read(QUARANTINE).drop("line_no")
