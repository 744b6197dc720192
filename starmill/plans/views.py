"""SQL view definitions for the gold star schema over silver, using the same rules as the stored tables.

A view cannot sample its input for hot keys, so its joins are structured to let AQE skew join
optimization split them. Null keys never match and are salted to distribute them across tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from starmill.functions.text import normalize_key_sql
from starmill.operators.numbering import (
    last_row_numbers_sql,
    row_number_sql,
    running_total_sql,
)
from starmill.plans import gold
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Spark does not split a skewed join that shares a stage with an aggregation or window. This hint adds a stage boundary.
_REBALANCE_HINT = "/*+ REBALANCE */"


def _aliases_sql(column_map: Mapping[str, str]) -> str:
    return ", ".join(f"{old} AS {new}" for old, new in column_map.items())


def _salted_join_condition(left_key: str, right_key: str, salt_columns: str) -> str:
    """Build an equi-join condition that salts null left keys to distribute those rows across tasks."""
    return f"{left_key} = {right_key} AND if({left_key} IS NULL, hash({salt_columns}), 0) = int({right_key} IS NULL)"


def _numbered_customers(spark: SparkSession, silver_schema: str) -> str:
    crm_sql = f"(SELECT {_aliases_sql(gold.CUSTOMER_COLUMN_MAP)} FROM {silver_schema}.{CUSTOMERS})"
    return running_total_sql(spark, crm_sql, ["customer_id"], "customer_key")


def _current_products(silver_schema: str) -> str:
    return f"(SELECT {_aliases_sql(gold.PRODUCT_COLUMN_MAP)} FROM {silver_schema}.{PRODUCTS} WHERE {gold.IS_CURRENT_VERSION})"


def _dim_customers(spark: SparkSession, silver_schema: str) -> str:
    attributes = ", ".join(
        gold.ERP_ATTRIBUTES[DEMOGRAPHICS] + gold.ERP_ATTRIBUTES[LOCATIONS]
    )
    erp_sql = f"""
        SELECT {_REBALANCE_HINT} {normalize_key_sql("cid")} AS person, {attributes}
        FROM (
            SELECT cid, bdate, gen, NULL AS cntry FROM {silver_schema}.{DEMOGRAPHICS}
            UNION ALL
            SELECT cid, NULL, NULL, cntry FROM {silver_schema}.{LOCATIONS})
        GROUP BY person"""
    return f"""
        SELECT {", ".join(DIM_CUSTOMERS.schema.names)}
        FROM (
            SELECT *, {gold.MASTER_GENDER} AS gender
            FROM ({_numbered_customers(spark, silver_schema)})
            LEFT JOIN ({erp_sql}) ON {_salted_join_condition(normalize_key_sql("customer_number"), "person", "customer_id")})"""


def _dim_products(spark: SparkSession, silver_schema: str) -> str:
    nulls_last_fields = ", ".join(
        f"{old} IS NULL, {old} AS {new}"
        for old, new in gold.CATEGORY_COLUMN_MAP.items()
    )
    categories_sql = f"""
        SELECT {_REBALANCE_HINT} {normalize_key_sql("id")} AS listed_id, min(struct({nulls_last_fields})) AS labels
        FROM {silver_schema}.{CATEGORIES}
        GROUP BY listed_id"""
    return f"""
        SELECT {", ".join(DIM_PRODUCTS.schema.names)}
        FROM ({row_number_sql(spark, _current_products(silver_schema), gold.PRODUCT_ORDER, "product_key")})
        LEFT JOIN (SELECT listed_id, labels.* FROM ({categories_sql})) ON listed_id = {normalize_key_sql("category_id")}"""


def _fact_sales(spark: SparkSession, silver_schema: str) -> str:
    natural_keys = {
        "sls_cust_id": "customer",
        normalize_key_sql("sls_prd_key"): "product",
    }
    product_keys_sql = f"""
        SELECT {_REBALANCE_HINT} {normalize_key_sql("product_number")} AS listed_product, max(product_key) AS product_key
        FROM ({last_row_numbers_sql(spark, _current_products(silver_schema), gold.PRODUCT_ORDER, "product_key")})
        GROUP BY listed_product"""
    salt_columns = "order_number, order_date"
    return f"""
        SELECT {", ".join(FACT_SALES.schema.names)}
        FROM (SELECT {_aliases_sql(gold.SALES_COLUMN_MAP | natural_keys)} FROM {silver_schema}.{SALES})
        LEFT JOIN ({product_keys_sql}) ON {_salted_join_condition("product", "listed_product", salt_columns)}
        LEFT JOIN (SELECT {_REBALANCE_HINT} customer_id, customer_key FROM ({_numbered_customers(spark, silver_schema)}))
            ON {_salted_join_condition("customer", "customer_id", salt_columns)}"""


def gold_view_statements(spark: SparkSession, silver_schema: str) -> dict[str, str]:
    """Return the SELECT statement for each gold view, keyed by view name."""
    return {
        DIM_CUSTOMERS.name: _dim_customers(spark, silver_schema),
        DIM_PRODUCTS.name: _dim_products(spark, silver_schema),
        FACT_SALES.name: _fact_sales(spark, silver_schema),
    }
