"""Publish the gold star schema. A table is not published if its joins changed the row count.

Rebuilding a dimension may reassign its surrogate keys, so the fact table records the dimension versions it uses.
After a dimension is published on its own, jobs refuse to read the fact table until it is also republished.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from starmill.frames import Layer
from starmill.loads.batch import BatchLoad, StagedTable
from starmill.operators.joins import lookup_dimensions
from starmill.plans import gold
from starmill.plans.layers import Layers, Source, open_layers, get_key_lookups
from starmill.schemas import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    SALES,
    FACT_WITH_LINEAGE,
    SALES_WITH_LINEAGE,
    TableSpec,
)
from starmill.session import run_concurrently
from starmill.storage.audit import Batch
from starmill.storage.marks import (
    DIMENSION_LOADS,
    get_dimension_load_versions,
    silver_sales_state,
)
from starmill.storage.warehouse import Target, open_warehouse

# Columns of the joined star schema returned by build_gold.
_FACT_COLUMNS = ("order_number", "order_date", "sales", "quantity")
_CUSTOMER_COLUMNS = (
    "customer_key",
    "customer_id",
    "country",
    "gender",
    "marital_status",
)
_PRODUCT_COLUMNS = (
    "product_key",
    "product_number",
    "category",
    "subcategory",
    "line",
    "cost",
)


def _write_dimension(
    load: BatchLoad,
    silver: Layer,
    spec: TableSpec,
    build: Callable[..., DataFrame],
    enrich: Callable[..., DataFrame],
) -> StagedTable:
    """Stage a dimension. Key assignment materializes its members, so counting them does not rerun silver cleaning."""
    get_members = cache(lambda: build(silver, spec.schema.names))
    return load.write(
        spec,
        lambda: enrich(get_members(), silver, spec.schema.names),
        one_row_per=get_members,
    )


def _write_customers(load: BatchLoad, silver: Layer) -> StagedTable:
    return _write_dimension(
        load, silver, DIM_CUSTOMERS, gold.customer_members, gold.enrich_customers
    )


def _write_products(load: BatchLoad, silver: Layer) -> StagedTable:
    return _write_dimension(
        load, silver, DIM_PRODUCTS, gold.product_members, gold.enrich_products
    )


def write_fact(
    load: BatchLoad,
    layers: Layers,
    lookups: dict[str, DataFrame],
    dim_versions: list[int],
) -> StagedTable:
    """Stage the full fact table using the surrogate key ``lookups`` from dimension load versions ``dim_versions``."""
    marks = {DIMENSION_LOADS: dim_versions}
    if layers.home and layers.home.location == load.warehouse.location:
        marks |= silver_sales_state(load.warehouse)

    def read_sales() -> DataFrame:
        return (
            layers.home.read(SALES_WITH_LINEAGE)
            if layers.home
            else layers.silver[SALES]
        )

    row_counter = (
        layers.home.table(SALES_WITH_LINEAGE).current().known_rows
        if layers.home
        else None
    )
    return load.write(
        FACT_WITH_LINEAGE,
        lambda: gold.traced_fact(read_sales(), lookups),
        read_sales,
        marks,
        row_counter,
    )


def write_gold(load: BatchLoad, layers: Layers) -> None:
    """Rebuild the three gold tables from ``layers.silver``.

    A rebuild may reassign surrogate keys, so nothing is published until the new fact table is also staged.
    """
    if load.is_done(*GOLD.values()):
        return
    silver = layers.silver
    with load.layer("gold"):
        staged_customers, staged_products = run_concurrently(
            load.warehouse.spark,
            [
                lambda: _write_customers(load, silver),
                lambda: _write_products(load, silver),
            ],
        )
        lookups = gold.key_lookups(
            load.read(staged_customers), load.read(staged_products)
        )
        staged_fact = write_fact(
            load,
            layers,
            lookups,
            [staged_customers.version.load, staged_products.version.load],
        )
        for staged in (staged_customers, staged_products, staged_fact):
            load.publish(staged)


def build_gold(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Publish the full star schema and return the stored fact table joined to its dimensions."""
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    write_gold(load, open_layers(spark, source, load.batch.as_of))
    dimensions = {
        "customer_key": load.warehouse.read(DIM_CUSTOMERS).select(*_CUSTOMER_COLUMNS),
        "product_key": load.warehouse.read(DIM_PRODUCTS).select(*_PRODUCT_COLUMNS),
    }
    joined_df = lookup_dimensions(load.warehouse.read(FACT_SALES), dimensions)
    return joined_df.select(*_FACT_COLUMNS, *_CUSTOMER_COLUMNS, *_PRODUCT_COLUMNS)


def _start_load(
    spark: SparkSession, source: Source, warehouse: Target, batch: Batch | None
) -> tuple[BatchLoad, Layers]:
    load = BatchLoad(open_warehouse(spark, warehouse), batch)
    return load, open_layers(spark, source, load.batch.as_of)


def publish_dim_customers(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Publish only the customer dimension: CRM customers with a surrogate key and ERP attributes."""
    load, layers = _start_load(spark, source, warehouse, batch)
    load.publish(_write_customers(load, layers.silver))
    return load.warehouse.read(DIM_CUSTOMERS)


def publish_dim_products(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Publish only the product dimension: current versions with a surrogate key and their category."""
    load, layers = _start_load(spark, source, warehouse, batch)
    load.publish(_write_products(load, layers.silver))
    return load.warehouse.read(DIM_PRODUCTS)


def publish_fact_sales(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Publish only the fact table: every cleaned sales line with its customer and product surrogate keys.

    Keys come from the warehouse's dimensions or, if those are missing, are derived as they would be in a full build.
    """
    load, layers = _start_load(spark, source, warehouse, batch)
    load.publish(
        write_fact(
            load,
            layers,
            get_key_lookups(load.warehouse, layers),
            get_dimension_load_versions(load.warehouse),
        )
    )
    return load.warehouse.read(FACT_SALES)
