"""Data quality checks on the gold star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    posexplode,
    when,
)

from starmill.frames import union_all
from starmill.functions.numbers import total
from starmill.functions.text import UNKNOWN, normalize_key, null_if_unknown
from starmill.operators.joins import lookup
from starmill.operators.tally import count_conditions, count_key_violations
from starmill.plans.gold import MASTER_GENDER, erp_attributes
from starmill.plans.layers import Layers, Source, open_layers
from starmill.plans.silver import CRM_GENDERS
from starmill.schemas import CUSTOMERS, DEMOGRAPHICS, FACT_SALES


def gender_disagreements(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers whose gender differs between the CRM and ERP, with the value used in the dimension.

    ``finding`` is 'filled' when the ERP supplies a missing value and 'conflict' when the CRM takes precedence.
    """
    silver = open_layers(spark, source).silver
    crm_df = silver[CUSTOMERS].select(
        "cst_id",
        col("cst_gndr").alias("crm_gender"),
        normalize_key("cst_key").alias("person"),
    )
    joined_df = lookup(crm_df, {"person": erp_attributes(silver, [DEMOGRAPHICS])})
    return joined_df.filter("erp_gender != crm_gender").select(
        "cst_id",
        "crm_gender",
        "erp_gender",
        expr(MASTER_GENDER).alias("gender"),
        when(col("crm_gender") == UNKNOWN, "filled")
        .otherwise("conflict")
        .alias("finding"),
    )


def star_orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Return fact rows with unmatched surrogate keys. ``missing`` is 'customer', 'product' or 'both'."""
    layers = open_layers(spark, source)
    customers_df, products_df = layers.dimension_keys
    dimensions = {
        "customer_key": customers_df.selectExpr("customer_key", "true AS has_customer"),
        "product_key": products_df.selectExpr("product_key", "true AS has_product"),
    }
    no_customer = isnull("has_customer")
    no_product = isnull("has_product")
    missing_dimension = (
        when(no_customer & no_product, "both")
        .when(no_customer, "customer")
        .otherwise("product")
    )
    orphans_df = lookup(layers.fact_sales(), dimensions).filter(
        no_customer | no_product
    )
    return orphans_df.select(
        *FACT_SALES.schema.names, missing_dimension.alias("missing")
    )


def _fact_violations(
    layers: Layers, customers_df: DataFrame, products_df: DataFrame
) -> DataFrame:
    """Run the three fact table checks in one pass by aggregating both foreign keys with the dimension keys."""
    fact_keys_df = layers.fact_sales().select(
        posexplode(array("customer_key", "product_key"))
    )
    dim_keys_df = customers_df.select(lit(0), "customer_key").union(
        products_df.select(lit(1), "product_key")
    )
    all_keys_df = (
        fact_keys_df.select("*", lit(1))
        .union(dim_keys_df.select("*", lit(0)))
        .toDF("link", "key", "lines")
    )
    key_counts_df = all_keys_df.groupBy("link", "key").agg(
        F.sum("lines").alias("lines"), (F.min("lines") == 0).alias("found")
    )
    is_orphan = isnull("key") | ~col("found")

    def count_fact_rows(key_index: int, condition: Column) -> Column:
        return total(when((col("link") == key_index) & condition, col("lines")))

    row_count = count_fact_rows(0, lit(True))
    metrics_df = key_counts_df.agg(
        row_count.alias("rows"),
        count_fact_rows(0, is_orphan).alias("fact_has_customer"),
        count_fact_rows(1, is_orphan).alias("fact_has_product"),
    )
    violation_counts_df = metrics_df.withColumn(
        "fact_row_count", F.abs(col("rows") - layers.delivered_lines())
    )
    return violation_counts_df.unpivot("rows", None, "name", "hits")


def star_violations(layers: Layers) -> DataFrame:
    """Return ``rows_checked`` and the violation count for each of the eight pass/fail star schema checks."""
    customers_df = layers.dim_customers("customer_key", "customer_id", "gender")
    products_df = layers.dim_products("product_key", "product_number")

    def find_duplicate_keys(key_col: str) -> DataFrame:
        return (
            customers_df.groupBy(key_col)
            .agg(count("*").alias(f"{key_col}_rows"))
            .filter(f"{key_col}_rows > 1")
        )

    crm_genders_df = layers.silver[CUSTOMERS].select(
        "cst_id", null_if_unknown(col("cst_gndr")).alias("master")
    )
    enriched_df = lookup(
        customers_df.withColumn("cst_id", col("customer_id")),
        {
            "cst_id": crm_genders_df,
            "customer_id": find_duplicate_keys("customer_id"),
            "customer_key": find_duplicate_keys("customer_key"),
        },
    )
    gender = col("gender")
    crm_gender = col("master")
    is_duplicate = coalesce("customer_key_rows", "customer_id_rows").isNotNull()
    customer_rules = {
        "customer_unique": isnull("customer_key")
        | isnull("customer_id")
        | is_duplicate,
        "gender_domain": gender.isNull() | ~gender.isin(*CRM_GENDERS, UNKNOWN),
        "gender_master": crm_gender.isNotNull() & ~gender.eqNullSafe(crm_gender),
    }
    result_dfs = [
        count_conditions(enriched_df, customer_rules),
        count_key_violations(products_df, "product_key", "product_key_unique"),
        count_key_violations(
            products_df, normalize_key("product_number"), "product_number_unique"
        ),
        _fact_violations(layers, customers_df, products_df),
    ]
    return union_all(result_dfs).selectExpr(
        "name AS check_name", "rows AS rows_checked", "hits AS violations"
    )
