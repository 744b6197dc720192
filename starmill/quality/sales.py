"""Row-level data quality checks on sales lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullifzero

from starmill.frames import with_column_no_inline
from starmill.functions.dates import int_date_error_reason
from starmill.functions.text import normalize_key, concat_flag_names
from starmill.operators.joins import balanced_join, lookup
from starmill.operators.ranks import exact_percentiles
from starmill.plans.layers import Layers, Source, open_layers
from starmill.plans.silver import repaired_measures
from starmill.quality import rules
from starmill.schemas import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SALES_DATES,
    SOURCE_SCHEMAS,
    TEXT,
    TableSpec,
    columns,
)
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Target, open_warehouse

SALES_REVIEW = TableSpec(
    "quality", "sales_review", columns(SOURCE_SCHEMAS[SALES], failed_rules=TEXT)
)


def _read_raw_sales(spark: SparkSession, source: Source) -> DataFrame:
    return open_layers(spark, source).bronze[SALES].select(SOURCE_SCHEMAS[SALES].names)


def malformed_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per raw line and invalid date column, with the reason in ``problem``. Zero is shown as null."""
    int_date = col("number")
    return (
        _read_raw_sales(spark, source)
        .filter(rules.has_bad_date())
        .unpivot(
            ["sls_ord_num", "sls_prd_key"], list(SALES_DATES), "column_name", "number"
        )
        .withColumns(
            {
                "bad_value": nullifzero(int_date),
                "problem": int_date_error_reason(int_date),
            }
        )
        .filter("problem IS NOT NULL")
        .drop("number")
    )


def dates_out_of_order(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw lines whose order date is after the shipping or due date, compared as raw integers."""
    return _read_raw_sales(spark, source).filter(rules.has_dates_out_of_order())


def inconsistent_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw lines with an inconsistent amount, quantity and price, along with the repaired values."""
    repaired_exprs = repaired_measures()
    return (
        _read_raw_sales(spark, source)
        .filter(rules.has_bad_amounts())
        .select(
            "sls_ord_num",
            "sls_prd_key",
            "sls_quantity",
            col("sls_sales").alias("raw_sales"),
            col("sls_price").alias("raw_price"),
            repaired_exprs["sls_sales"].alias("repaired_sales"),
            repaired_exprs["sls_price"].alias("repaired_price"),
        )
    )


def price_outliers(spark: SparkSession, source: Source, factor: float = 5) -> DataFrame:
    """Return cleaned lines priced more than ``factor`` times above or below their product's exact lower median."""
    sales_df = (
        open_layers(spark, source)
        .silver[SALES]
        .filter("sls_prd_key IS NOT NULL AND sls_price > 0")
    )
    prices_df = sales_df.select(
        "sls_ord_num",
        normalize_key("sls_prd_key").alias("product_number"),
        "sls_order_dt",
        "sls_price",
    )
    medians_df = exact_percentiles(
        prices_df, "sls_price", [50], within=["product_number"]
    )
    medians_df = materialize(
        medians_df.selectExpr("product_number", "sls_price AS median_price")
    )
    price = col("sls_price")
    median = col("median_price")
    joined_df = balanced_join(prices_df, medians_df, "product_number")
    return joined_df.filter(
        (price > median * factor) | (price * factor < median)
    ).select(*prices_df.columns, median)


def find_invalid_lines(layers: Layers) -> DataFrame:
    """Return raw lines that fail validation, listing every violated rule in ``failed_rules``."""
    raw_df = layers.bronze[SALES].select(SOURCE_SCHEMAS[SALES].names)
    customers_df = layers.silver[CUSTOMERS].select(col("cst_id").alias("sls_cust_id"))
    products_df = layers.silver[PRODUCTS].select(
        normalize_key("prd_key").alias("product")
    )
    joined_df = lookup(
        raw_df.withColumn("product", normalize_key("sls_prd_key")),
        {
            "sls_cust_id": customers_df.distinct().withColumn(
                "known_customer", lit(True)
            ),
            "product": products_df.distinct().withColumn("known_product", lit(True)),
        },
    )
    violation_conditions = {
        "order_number": rules.has_bad_order_number(),
        "product": isnull("known_product"),
        "customer": isnull("known_customer"),
        "date_format": rules.has_bad_date(),
        "date_order": rules.has_dates_out_of_order(),
        "equation": rules.has_bad_amounts(),
    }
    invalid_df = with_column_no_inline(
        joined_df, "failed_rules", concat_flag_names(violation_conditions)
    ).filter("failed_rules != ''")
    return invalid_df.select(*raw_df.columns, "failed_rules")


def review_sales_lines(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Validate raw lines in one pass and overwrite the review table with the failures. Bronze is not modified."""
    return (
        open_warehouse(spark, warehouse)
        .table(SALES_REVIEW)
        .replace(find_invalid_lines(open_layers(spark, source)))
    )
