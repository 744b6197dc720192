"""Cross-row consistency checks for records that are individually valid but conflict with each other.

The checks aggregate only counts, minimums and maximums per key, so key skew adds no extra cost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from starmill.functions.text import normalize_key, null_if_unknown, concat_flag_names
from starmill.plans.layers import Source, open_layers
from starmill.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES, SOURCE_SCHEMAS


def _has_multiple_values(col_name: str) -> Column:
    """Return whether a column has multiple distinct values within a group, counting null as a value."""
    return (F.min(col_name) < F.max(col_name)) | count(col_name).between(
        1, count("*") - 1
    )


def repeated_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate raw sales lines with their count in ``copies``. Every duplicate counts toward revenue."""
    sales_df = open_layers(spark, source).bronze[SALES]
    return (
        sales_df.groupBy(SOURCE_SCHEMAS[SALES].names)
        .agg(count("*").alias("copies"))
        .filter("copies > 1")
    )


def mixed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose cleaned lines have conflicting customers or order dates.

    Reports double-count these orders. A mix of null and non-null values is also a conflict.
    """
    conflict_flags = concat_flag_names(
        {
            "customer": _has_multiple_values("sls_cust_id"),
            "order_date": _has_multiple_values("sls_order_dt"),
        }
    )
    return (
        open_layers(spark, source)
        .silver[SALES]
        .filter("sls_ord_num IS NOT NULL")
        .groupBy("sls_ord_num")
        .agg(count("*").alias("sale_lines"), conflict_flags.alias("differs_in"))
        .filter("differs_in != ''")
    )


def erp_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer numbers with conflicting birth dates, genders or countries in the ERP.

    The dimension uses the minimum known value, reported as ``chosen``; ``rejected`` is the maximum.
    """
    silver = open_layers(spark, source).silver
    demographics_df = silver[DEMOGRAPHICS].select(
        "cid", col("bdate").cast("string"), "gen"
    )
    attributes_df = demographics_df.unpivot(
        "cid", ["bdate", "gen"], "column_name", "value"
    ).unionByName(silver[LOCATIONS].unpivot("cid", ["cntry"], "column_name", "value"))
    value = null_if_unknown(col("value"))
    return (
        attributes_df.filter("cid IS NOT NULL")
        .groupBy(normalize_key("cid").alias("cid"), "column_name")
        .agg(F.min(value).alias("chosen"), F.max(value).alias("rejected"))
        .filter("chosen < rejected")
    )


def early_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return products sold before their first version's start date. Those sales lines have no cost."""
    silver = open_layers(spark, source).silver
    start_dates_df = (
        silver[PRODUCTS]
        .groupBy(normalize_key("prd_key").alias("product_number"))
        .agg(F.min("prd_start_dt").alias("first_start_date"))
    )
    daily_counts_df = (
        silver[SALES]
        .groupBy(normalize_key("sls_prd_key").alias("product_number"), "sls_order_dt")
        .count()
    )
    return (
        daily_counts_df.join(start_dates_df, "product_number")
        .filter("sls_order_dt < first_start_date")
        .groupBy("product_number", "first_start_date")
        .agg(
            F.min("sls_order_dt").alias("first_order_date"),
            F.sum("count").alias("early_lines"),
        )
    )
