"""A single interface to the bronze, silver and gold layers, whether stored or derived on demand."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count

from starmill.frames import Layer, LazyLayer
from starmill.plans.gold import dim_customers, dim_products, fact_sales, key_lookups
from starmill.plans.silver import clean_layer
from starmill.schemas import (
    BRONZE,
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    GOLD,
    SALES,
    SILVER,
    SALES_WITH_LINEAGE,
    TableSpec,
)
from starmill.session import run_concurrently
from starmill.sources.tables import read_source_tables
from starmill.storage.audit import DEFAULT_AS_OF
from starmill.storage.marks import NET_LINES, require_matching_fact
from starmill.storage.warehouse import Warehouse


class Layers:
    """Access to bronze and silver tables by name, and to the gold star schema. Omitted layers are derived.

    Request only the dimension columns you need, so a derived dimension can skip computing the others.
    ``home`` is the warehouse that stores the silver tables, if any.
    """

    def __init__(
        self,
        bronze: Layer,
        silver: Layer | None = None,
        gold: Layer | None = None,
        as_of: date = DEFAULT_AS_OF,
        home: Warehouse | None = None,
    ):
        self.bronze = bronze
        self.silver = silver or clean_layer(bronze, as_of)
        self._gold = gold
        self.home = home

    @property
    def gold_is_stored(self) -> bool:
        return bool(self._gold)

    def dim_customers(self, *columns: str) -> DataFrame:
        """Return the given ``columns`` of the customer dimension, or all columns by default."""
        names = columns or DIM_CUSTOMERS.schema.names
        return (
            self._gold[DIM_CUSTOMERS.name].select(*names)
            if self._gold
            else dim_customers(self.silver, names)
        )

    def dim_products(self, *columns: str) -> DataFrame:
        """Return the given ``columns`` of the product dimension, or all columns by default."""
        names = columns or DIM_PRODUCTS.schema.names
        return (
            self._gold[DIM_PRODUCTS.name].select(*names)
            if self._gold
            else dim_products(self.silver, names)
        )

    @cached_property
    def dimension_keys(self) -> list[DataFrame]:
        """The natural and surrogate keys of the customer and product dimensions, in that order."""
        load_customers = partial(self.dim_customers, "customer_id", "customer_key")
        load_products = partial(self.dim_products, "product_number", "product_key")
        if self._gold:
            return [load_customers(), load_products()]
        return run_concurrently(
            self.silver[CUSTOMERS].sparkSession, [load_customers, load_products]
        )

    def surrogate_keys(self) -> dict[str, DataFrame]:
        """Return the surrogate key lookup tables for both dimensions."""
        return key_lookups(*self.dimension_keys)

    def fact_sales(self) -> DataFrame:
        """Return the sales fact table."""
        return (
            self._gold[FACT_SALES.name]
            if self._gold
            else fact_sales(self.silver[SALES], self.surrogate_keys())
        )

    def delivered_lines(self) -> Column:
        """Return the expected fact row count: bronze sales rows plus the net rows added by merges and streams."""
        base_layer, target_specs = self.bronze, (
            [SALES_WITH_LINEAGE, FACT_SALES] if self.home else []
        )
        if self.home and not self.home.table(BRONZE[SALES]).exists():
            base_layer, target_specs = self.silver, [FACT_SALES]
        net_rows_added = sum(
            self.home.table(spec).current().marks.get(NET_LINES, 0)
            for spec in target_specs
        )
        return base_layer[SALES].agg(count("*")).scalar() + net_rows_added


# Job input: a folder of typed source tables, a loaded warehouse, or DataFrames.
Source = str | Warehouse | Layers


def read_gold_layer(warehouse: Warehouse) -> Layer:
    """Read the gold tables lazily. Accessing the fact table raises if its keys are out of sync with the dimensions."""

    def read_table(name: str) -> DataFrame:
        if name == FACT_SALES.name:
            require_matching_fact(warehouse)
        return warehouse.read(GOLD[name])

    return LazyLayer(GOLD, read_table)


def _build_warehouse_layers(
    bronze: Layer, warehouse: Warehouse, as_of: date = DEFAULT_AS_OF
) -> Layers:
    gold = read_gold_layer(warehouse) if warehouse.has_layer(GOLD) else None
    if not warehouse.has_layer(SILVER):
        return Layers(bronze, None, gold, as_of)
    return Layers(bronze, warehouse.layer(SILVER), gold, as_of, warehouse)


def open_layers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> Layers:
    """Open the layers of ``source``. ``as_of`` only applies when silver has to be derived."""
    if isinstance(source, Layers):
        return source
    if isinstance(source, Warehouse):
        return _build_warehouse_layers(source.layer(BRONZE), source, as_of)
    return Layers(read_source_tables(spark, source), as_of=as_of)


def open_base_layers(warehouse: Warehouse, folder: str) -> Layers:
    """Open the warehouse layers that the extracts in ``folder`` apply to, using the folder's tables if bronze is missing."""
    bronze = (
        warehouse.layer(BRONZE)
        if warehouse.has_layer(BRONZE)
        else read_source_tables(warehouse.spark, folder)
    )
    return _build_warehouse_layers(bronze, warehouse)


def get_key_lookups(warehouse: Warehouse, layers: Layers) -> dict[str, DataFrame]:
    """Build surrogate key lookups from the dimensions in ``warehouse``, falling back to ``layers`` for missing ones."""

    def load_dimension(
        spec: TableSpec, derive: Callable[..., DataFrame], *columns: str
    ) -> DataFrame:
        return (
            warehouse.read(spec) if warehouse.table(spec).exists() else derive(*columns)
        )

    load_customers = partial(
        load_dimension,
        DIM_CUSTOMERS,
        layers.dim_customers,
        "customer_id",
        "customer_key",
    )
    load_products = partial(
        load_dimension,
        DIM_PRODUCTS,
        layers.dim_products,
        "product_number",
        "product_key",
    )
    return key_lookups(
        *run_concurrently(warehouse.spark, [load_customers, load_products])
    )
