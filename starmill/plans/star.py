"""The reporting interface to the star schema: sales lines and their joins to customers and products."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.operators.joins import lookup_dimensions
from starmill.plans import gold
from starmill.plans.layers import Layers, Source, open_layers
from starmill.schemas import SALES
from starmill.storage.scratch import materialize_all


class Star:
    """A star schema backed by stored gold tables.

    ``lines`` joins to ``customers`` on ``customer`` and to ``products`` on ``product``. Each line
    matches at most one row per dimension; its join keys may be null or unmatched.
    """

    _customer_link = "customer_key"

    def __init__(self, layers: Layers):
        self.layers = layers

    @cached_property
    def lines(self) -> DataFrame:
        """The fact table's order number, dates, measures and both join keys."""
        return self.layers.fact_sales().withColumnsRenamed(
            {"customer_key": "customer", "product_key": "product"}
        )

    def customers(self, *columns: str) -> DataFrame:
        """Return the join key and the given dimension ``columns`` for all customers."""
        dimension = self.layers.dim_customers(*sorted({self._customer_link, *columns}))
        return dimension.select(col(self._customer_link).alias("customer"), *columns)

    def products(self, *columns: str) -> DataFrame:
        """Return the join key and the given dimension ``columns`` for the products that sales lines can join to."""
        return self.layers.dim_products().select(
            col("product_key").alias("product"), *columns
        )

    def joined(
        self, *columns: str, customer: Sequence[str] = (), product: Sequence[str] = ()
    ) -> DataFrame:
        """Return ``columns`` for all sales lines, with the given ``customer`` and ``product`` attributes, null if unmatched."""
        dimensions = {}
        if customer:
            dimensions["customer"] = self.customers(*customer)
        if product:
            dimensions["product"] = self.products(*product)
        lines = self.lines.select(*sorted({*columns, *dimensions}))
        return lookup_dimensions(lines, self._sized(dimensions)).select(
            *columns, *customer, *product
        )

    def with_buyer(self, *columns: str) -> DataFrame:
        """Return ``columns`` for all sales lines, with the customer join key as ``buyer``, null if unmatched."""
        return self.lines.select(*columns, col("customer").alias("buyer"))

    def of_known_customers(self, totals: DataFrame) -> DataFrame:
        """Inner join ``totals`` (a few rows per ``customer``) to the customer dimension, adding ``customer_id``."""
        return totals.join(self.customers("customer_id"), "customer")

    def all_products_with(self, totals: DataFrame, *columns: str) -> DataFrame:
        """Return every product's surrogate key and ``columns``, left joined to ``totals`` (one row per ``product``)."""
        totals_by_key = totals.withColumnRenamed("product", "product_key")
        return self.layers.dim_products("product_key", *columns).join(
            totals_by_key, "product_key", "left"
        )

    def _sized(self, dimensions: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Return ``dimensions`` in a form with known size statistics, so Spark picks the right join strategy."""
        return dimensions


class DerivedStar(Star):
    """A star schema derived from silver. It joins on natural keys, so most reports skip surrogate key generation."""

    _customer_link = "customer_id"

    @cached_property
    def lines(self) -> DataFrame:
        return gold.sale_lines(self.layers.silver[SALES])

    def products(self, *columns: str) -> DataFrame:
        return gold.deduplicate_products(self.layers.silver, columns)

    def with_buyer(self, *columns: str) -> DataFrame:
        return self.joined(*columns, customer=["customer_id"]).withColumnRenamed(
            "customer_id", "buyer"
        )

    def all_products_with(self, totals: DataFrame, *columns: str) -> DataFrame:
        dimension = self.layers.dim_products(
            *sorted({"product_key", "product_number", *columns})
        )
        totals_by_key = totals.join(
            gold.build_product_key_lookup(dimension), "product"
        ).drop("product")
        return dimension.select("product_key", *columns).join(
            totals_by_key, "product_key", "left"
        )

    def _sized(self, dimensions: dict[str, DataFrame]) -> dict[str, DataFrame]:
        # Spark cannot estimate a derived dimension's size and would shuffle all sales lines before finding it is small.
        return materialize_all(self.lines.sparkSession, dimensions)


def open_star(spark: SparkSession, source: Source) -> Star:
    """Open the star schema of ``source``, using stored gold tables if available and deriving it from silver otherwise."""
    layers = open_layers(spark, source)
    return Star(layers) if layers.gold_is_stored else DerivedStar(layers)
