"""Row previews for manual inspection."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, lit, row_number

from starmill.frames import prepend_labels, union_all
from starmill.functions.text import normalize_key
from starmill.plans import gold
from starmill.plans.layers import Layers, Source, open_layers
from starmill.schemas import CATEGORIES, CUSTOMERS, PRODUCTS, SALES, SOURCE_SCHEMAS
from starmill.storage.scratch import materialize


def trace_customer(
    spark: SparkSession, source: Source, customer_id: int = 29449
) -> DataFrame:
    """Return a customer's bronze records and deduplicated silver record. The filter is pushed down to the file scans."""
    layers = open_layers(spark, source)
    records = union_all(
        prepend_labels(
            layer[CUSTOMERS].select(SOURCE_SCHEMAS[CUSTOMERS].names), layer=name
        )
        for name, layer in (("bronze", layers.bronze), ("silver", layers.silver))
    )
    return records.filter(col("cst_id") == customer_id)


def get_first_rows(df: DataFrame, rows: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the first ``rows`` rows with a ``row_no``, ordered by ``by`` and then all other columns, nulls last."""
    sort_keys = [asc_nulls_last(name) for name in dict.fromkeys([*by, *df.columns])]
    return (
        df.orderBy(sort_keys)
        .limit(rows)
        .select(row_number().over(Window.orderBy(sort_keys)).alias("row_no"), "*")
    )


def _filter_earliest_days(sales: DataFrame, rows: int) -> DataFrame:
    """Filter silver sales to the earliest order dates needed to cover ``rows`` rows. Null dates sort last."""
    order_date = coalesce("sls_order_dt", lit(date.max))
    cutoff_date = (
        sales.select(order_date.alias("day"))
        .orderBy("day")
        .limit(rows)
        .agg(F.max("day"))
        .scalar()
    )
    return sales.filter(order_date <= cutoff_date)


def preview_fact(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return a deterministic preview of the earliest sales fact rows.

    If the fact table is not stored, surrogate keys are looked up only for the candidate rows.
    """
    layers = open_layers(spark, source)
    if layers.gold_is_stored:
        fact = layers.fact_sales()
    else:
        fact = gold.fact_sales(
            materialize(_filter_earliest_days(layers.silver[SALES], rows)),
            layers.surrogate_keys(),
        )
    return get_first_rows(fact, rows, by=["order_date"])


def preview_customers(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return the customer dimension rows with the lowest surrogate keys. If gold is not stored, derive only those rows."""
    layers = open_layers(spark, source)
    if not layers.gold_is_stored:
        first_customers = materialize(
            layers.silver[CUSTOMERS].orderBy("cst_id").limit(rows)
        )
        join_condition = normalize_key("cid") == normalize_key("cst_key")
        erp_tables = {
            table: layers.silver[table].join(
                first_customers, join_condition, "left_semi"
            )
            for table in gold.ERP_ATTRIBUTES
        }
        layers = Layers(layers.bronze, {CUSTOMERS: first_customers, **erp_tables})
    return get_first_rows(layers.dim_customers(), rows).drop("row_no")


def preview_products(spark: SparkSession, source: Source, rows: int = 5) -> DataFrame:
    """Return the product dimension rows with the lowest surrogate keys. If gold is not stored, derive only those rows."""
    layers = open_layers(spark, source)
    if not layers.gold_is_stored:
        silver_names = {new: old for old, new in gold.PRODUCT_COLUMN_MAP.items()}
        current_products = layers.silver[PRODUCTS].filter(gold.IS_CURRENT_VERSION)
        first_products = materialize(
            current_products.orderBy(
                [silver_names[name] for name in gold.PRODUCT_ORDER]
            ).limit(rows)
        )
        layers = Layers(
            layers.bronze,
            {PRODUCTS: first_products, CATEGORIES: layers.silver[CATEGORIES]},
        )
    return get_first_rows(layers.dim_products(), rows).drop("row_no")
