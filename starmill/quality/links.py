"""Referential integrity checks on join keys.

String keys are matched ignoring case and trailing spaces. Unless a check returns individual sales lines,
both sides are counted per key in a single aggregation, without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.frames import Layer, prepend_labels, union_all
from starmill.functions.text import normalize_key
from starmill.operators.joins import balanced_join
from starmill.operators.overlap import key_counts, missing_keys, overlap_summary
from starmill.plans.gold import IS_CURRENT_VERSION
from starmill.plans.layers import Source, open_layers
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

Relationships = dict[str, tuple[DataFrame, DataFrame]]


def _select_normalized_keys(df: DataFrame, col_name: str) -> DataFrame:
    return df.select(normalize_key(col_name))


def _summarize_overlaps(relationships: Relationships, label_col: str) -> DataFrame:
    return union_all(
        prepend_labels(overlap_summary(*key_dfs), **{label_col: name})
        for name, key_dfs in relationships.items()
    )


def _customer_relationships(layer: Layer) -> Relationships:
    customer_keys_df = _select_normalized_keys(layer[CUSTOMERS], "cst_key")
    return {
        "customer_demographics": (
            customer_keys_df,
            _select_normalized_keys(layer[DEMOGRAPHICS], "cid"),
        ),
        "customer_location": (
            customer_keys_df,
            _select_normalized_keys(layer[LOCATIONS], "cid"),
        ),
    }


def unknown_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return product numbers in raw sales that match no current or historical product version."""
    layers = open_layers(spark, source)
    sales_keys_df = _select_normalized_keys(layers.bronze[SALES], "sls_prd_key")
    product_keys_df = _select_normalized_keys(layers.silver[PRODUCTS], "prd_key")
    return missing_keys(sales_keys_df, product_keys_df).toDF(
        "product_number", "sale_lines"
    )


def unknown_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw sales lines that reference a customer missing from the CRM."""
    layers = open_layers(spark, source)
    sales_df = (
        layers.bronze[SALES]
        .filter("sls_cust_id IS NOT NULL")
        .select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    )
    customers_df = layers.silver[CUSTOMERS].selectExpr("cst_id AS sls_cust_id")
    return balanced_join(sales_df, customers_df, "sls_cust_id", "left_anti").select(
        sales_df.columns
    )


def orphan_locations(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned location keys that do not match any customer's latest record."""
    silver = open_layers(spark, source).silver
    return missing_keys(
        _select_normalized_keys(silver[LOCATIONS], "cid"),
        _select_normalized_keys(silver[CUSTOMERS], "cst_key"),
    ).toDF("cid", "row_count")


def unmatched_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Return cleaned customer numbers found on only one ``side`` (CRM or ERP demographics), with row counts."""
    counts_df = key_counts(
        *_customer_relationships(open_layers(spark, source).silver)[
            "customer_demographics"
        ]
    )
    return counts_df.filter(
        "key IS NOT NULL AND least(left_rows, right_rows) = 0"
    ).selectExpr(
        "key AS key_value",
        "if(left_rows > 0, 'crm', 'erp') AS side",
        "left_rows + right_rows AS row_count",
    )


def unused_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return ERP category IDs that no product version references."""
    layers = open_layers(spark, source)
    erp_categories_df = _select_normalized_keys(layers.bronze[CATEGORIES], "id")
    product_categories_df = _select_normalized_keys(layers.silver[PRODUCTS], "cat_id")
    return missing_keys(erp_categories_df, product_categories_df).toDF(
        "id", "row_count"
    )


def unlisted_categories(spark: SparkSession, source: Source) -> DataFrame:
    """Return product category IDs missing from the ERP. These products have no category in the star schema."""
    layers = open_layers(spark, source)
    product_categories_df = _select_normalized_keys(layers.silver[PRODUCTS], "cat_id")
    erp_categories_df = _select_normalized_keys(layers.silver[CATEGORIES], "id")
    return missing_keys(product_categories_df, erp_categories_df).toDF(
        "category_id", "product_versions"
    )


def not_in_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Compare actual orphan row counts with SQL NOT IN counts (``strict_rows``) for four foreign keys.

    NOT IN returns no rows if any parent key is null. Spark would execute it by broadcasting all parent
    keys regardless of size, so the result is derived from the key counts instead.
    """
    layers = open_layers(spark, source)
    bronze, silver = layers.bronze, layers.silver
    relationships = {
        "sales_product": (
            _select_normalized_keys(bronze[SALES], "sls_prd_key"),
            _select_normalized_keys(silver[PRODUCTS], "prd_key"),
        ),
        "sales_customer": (
            bronze[SALES].select("sls_cust_id"),
            silver[CUSTOMERS].select("cst_id"),
        ),
        "location_customer": (
            _select_normalized_keys(silver[LOCATIONS], "cid"),
            _select_normalized_keys(silver[CUSTOMERS], "cst_key"),
        ),
        "category_product": (
            _select_normalized_keys(bronze[CATEGORIES], "id"),
            _select_normalized_keys(silver[PRODUCTS], "cat_id"),
        ),
    }
    return _summarize_overlaps(relationships, "reference_name").selectExpr(
        "reference_name",
        "left_rows AS child_rows",
        "right_nulls AS parent_nulls",
        "orphan_rows",
        "CASE WHEN right_rows = 0 THEN left_rows WHEN right_nulls > 0 THEN 0 ELSE orphan_rows END AS strict_rows",
    )


def key_alignment(spark: SparkSession, source: Source) -> DataFrame:
    """Count the distinct keys shared by both sides of each relationship, before and after cleaning."""
    layers = open_layers(spark, source)

    def summarize_layer(layer_name: str, layer: Layer, category_col: str) -> DataFrame:
        relationships = {
            **_customer_relationships(layer),
            "product_sales": (
                _select_normalized_keys(layer[PRODUCTS], "prd_key"),
                _select_normalized_keys(layer[SALES], "sls_prd_key"),
            ),
            "product_category": (
                _select_normalized_keys(layer[PRODUCTS], category_col),
                _select_normalized_keys(layer[CATEGORIES], "id"),
            ),
        }
        return prepend_labels(
            _summarize_overlaps(relationships, "link").select(
                "link", "in_both", "left_only", "right_only"
            ),
            layer=layer_name,
        )

    return summarize_layer("bronze", layers.bronze, "prd_key").unionByName(
        summarize_layer("silver", layers.silver, "cat_id")
    )


def join_fanout(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows each gold layer join would produce if all matches were retained."""
    silver = open_layers(spark, source).silver
    current_products_df = silver[PRODUCTS].filter(IS_CURRENT_VERSION)
    relationships = {
        **_customer_relationships(silver),
        "product_category": (
            _select_normalized_keys(current_products_df, "cat_id"),
            _select_normalized_keys(silver[CATEGORIES], "id"),
        ),
        "sales_customer": (
            silver[SALES].select("sls_cust_id"),
            silver[CUSTOMERS].select("cst_id"),
        ),
        "sales_product": (
            _select_normalized_keys(silver[SALES], "sls_prd_key"),
            _select_normalized_keys(current_products_df, "prd_key"),
        ),
    }
    count_cols = ("left_rows", "unmatched_rows", "multiplied_rows", "joined_rows")
    return _summarize_overlaps(relationships, "join_name").selectExpr(
        "join_name", *count_cols, "joined_rows = left_rows AS passed"
    )
