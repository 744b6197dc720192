"""Clean bronze tables and write them to the silver layer with a load timestamp."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmill.frames import Layer, LazyLayer, from_rows
from starmill.functions.text import UNKNOWN
from starmill.loads.batch import BatchLoad
from starmill.plans.layers import Source, open_layers
from starmill.plans.silver import clean_layer, add_load_timestamp
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    LONG,
    PRODUCTS,
    SALES,
    SILVER,
    SOURCE_TABLES,
    TEXT,
    columns,
)
from starmill.session import run_concurrently
from starmill.storage.audit import Batch
from starmill.storage.marks import WITHDRAWN_EXTRACTS
from starmill.storage.warehouse import Target, open_warehouse


def _cell_count_aggregates(df: DataFrame) -> list[Column]:
    string_columns = [field.name for field in df.schema if field.dataType == TEXT]
    null_count_expr = " + ".join(f"int({name} IS NULL)" for name in df.columns)
    unknown_count_expr = " + ".join(
        f"int({name} <=> '{UNKNOWN}')" for name in string_columns
    )
    metric_exprs = {
        "rows_out": "1",
        "null_cells": null_count_expr,
        "na_cells": unknown_count_expr,
    }
    return [
        F.expr(f"coalesce(sum({expr}), 0) AS {name}")
        for name, expr in metric_exprs.items()
    ]


def write_silver(
    load: BatchLoad,
    bronze: Layer,
    tables: Sequence[str] = SOURCE_TABLES,
    counters: Mapping[str, Observation] | None = None,
) -> None:
    """Overwrite the silver ``tables`` with cleaned ``bronze`` rows, adding the batch timestamp.

    Cleaning drops only customer records, so any other table is rejected unless its row count matches bronze.
    Tables load concurrently, and one failure does not stop the others. Reloading a table resets its merge history
    but preserves its list of withdrawn extracts. The observations in ``counters`` collect each table's cell counts.
    """
    observations = {table: Observation() for table in tables if table != CUSTOMERS}

    def observe_input_count(table: str) -> DataFrame:
        return (
            bronze[table].observe(observations[table], count("*").alias("rows"))
            if table in observations
            else bronze[table]
        )

    cleaned_layer = clean_layer(
        LazyLayer(tables, observe_input_count), load.batch.as_of
    )

    def build_df(table: str) -> DataFrame:
        df = add_load_timestamp(cleaned_layer[table], load.batch.time)
        return (
            df.observe(counters[table], *_cell_count_aggregates(df)) if counters else df
        )

    def overwrite_table(table: str) -> None:
        read_bronze = None if table == CUSTOMERS else lambda: bronze[table]
        withdrawn_extracts = (
            load.warehouse.table(SILVER[table])
            .current()
            .marks.get(WITHDRAWN_EXTRACTS, [])
        )
        marks = {WITHDRAWN_EXTRACTS: withdrawn_extracts}
        load.replace(
            SILVER[table],
            partial(build_df, table),
            read_bronze,
            marks,
            lambda: observations[table].get["rows"],
        )

    with load.layer("silver"):
        run_concurrently(
            load.warehouse.spark, (partial(overwrite_table, table) for table in tables)
        )


def load_silver(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load all six silver tables and return each table's row counts and null and unknown cell counts."""
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    bronze = open_layers(spark, source).bronze
    counters = {
        name: Observation() for name, spec in SILVER.items() if not load.is_done(spec)
    }
    write_fn = partial(write_silver, load, bronze, counters=counters)
    _, bronze_customer_count = run_concurrently(
        spark, [write_fn, lambda: bronze[CUSTOMERS].count()]
    )

    def summarize_table(name: str) -> tuple:
        table = load.warehouse.table(SILVER[name])
        counts = counters[name].get if name in counters else {}
        # Recount on a mismatch: a restart skips published tables, and retried tasks may double-count.
        if counts.get("rows_out") != table.current().rows_written:
            stored_df = table.read()
            counts = stored_df.agg(*_cell_count_aggregates(stored_df)).first()
        rows_in = bronze_customer_count if name == CUSTOMERS else counts["rows_out"]
        return (
            name,
            rows_in,
            counts["rows_out"],
            counts["null_cells"],
            counts["na_cells"],
        )

    summary_schema = columns(
        table_name=TEXT, rows_in=LONG, rows_out=LONG, null_cells=LONG, na_cells=LONG
    )
    summary_df = from_rows(
        spark, [summarize_table(name) for name in SILVER], summary_schema
    ).coalesce(1)
    return add_load_timestamp(
        summary_df.withColumn("status", lit("loaded")), load.batch.time
    )


def load_silver_table(
    spark: SparkSession,
    source: Source,
    table: str,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load one silver table and return the stored rows."""
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    write_silver(load, open_layers(spark, source).bronze, [table])
    return load.warehouse.read(SILVER[table])


def load_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load the latest record for each customer, with names trimmed and codes mapped to labels."""
    return load_silver_table(spark, source, CUSTOMERS, warehouse, batch)


def load_products(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load all product versions, each end-dated the day before the next version starts."""
    return load_silver_table(spark, source, PRODUCTS, warehouse, batch)


def load_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load all sales lines, with parsed dates and corrected amounts and prices."""
    return load_silver_table(spark, source, SALES, warehouse, batch)


def load_demographics(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load ERP birth dates and genders, with customer numbers normalized to the CRM format."""
    return load_silver_table(spark, source, DEMOGRAPHICS, warehouse, batch)


def load_locations(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load ERP countries as country names, with customer numbers normalized to the CRM format."""
    return load_silver_table(spark, source, LOCATIONS, warehouse, batch)


def load_categories(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load ERP product categories unchanged."""
    return load_silver_table(spark, source, CATEGORIES, warehouse, batch)
