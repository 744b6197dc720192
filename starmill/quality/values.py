"""Column value checks on individual tables, before and after cleaning."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, to_date

from starmill.frames import prepend_labels, union_all
from starmill.functions.text import normalize_key, has_surrounding_spaces, has_prefix
from starmill.plans.layers import Layers, Source, open_layers
from starmill.plans.silver import ERP_PREFIX
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from starmill.storage.audit import DEFAULT_AS_OF

# String columns that must be trimmed. Those in REQUIRED_TEXT must also be non-null.
TRIMMED_COLUMNS = {
    CUSTOMERS: ["cst_firstname", "cst_lastname"],
    PRODUCTS: ["prd_key", "prd_nm"],
    SALES: ["sls_ord_num"],
    CATEGORIES: ["cat"],
}
REQUIRED_TEXT = ["sls_ord_num"]

# Categorical columns that should contain a small set of labels after cleaning.
CODED_COLUMNS = {
    CUSTOMERS: ["cst_marital_status", "cst_gndr"],
    PRODUCTS: ["prd_line"],
    DEMOGRAPHICS: ["gen"],
    LOCATIONS: ["cntry"],
    CATEGORIES: ["cat"],
}


def is_untrimmed(col_name: Column, value: Column) -> Column:
    """Return whether the value has leading or trailing spaces, or is null in a required column."""
    return has_surrounding_spaces(value) | (
        value.isNull() & col_name.isin(REQUIRED_TEXT)
    )


def has_bad_cost() -> Column:
    """Return whether the product version's cost is null or negative."""
    return col("prd_cost").isNull() | (col("prd_cost") < 0)


def ends_before_start() -> Column:
    """Return whether the product version's end date precedes its start date."""
    return col("prd_end_dt") < col("prd_start_dt")


def _union_bronze_and_silver(
    layers: Layers, table: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Union the selected ``columns`` of a table's bronze and silver rows, labeled by ``layer``."""
    bronze_df = prepend_labels(layers.bronze[table].select(*columns), layer="bronze")
    return bronze_df.unionByName(
        prepend_labels(layers.silver[table].select(*columns), layer="silver")
    )


def duplicate_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return duplicate customer and product IDs. Null product IDs are also reported."""
    layers = open_layers(spark, source)

    def find_violations(table: str, key_col: str, condition: str) -> DataFrame:
        keys_df = _union_bronze_and_silver(
            layers, table, [col(key_col).alias("key_value")]
        )
        counts_df = (
            keys_df.groupBy("layer", "key_value")
            .agg(count("*").alias("row_count"))
            .filter(condition)
        )
        return counts_df.select(
            "layer", lit(table).alias("table_name"), "key_value", "row_count"
        )

    customer_duplicates_df = find_violations(CUSTOMERS, "cst_id", "row_count > 1")
    return customer_duplicates_df.unionByName(
        find_violations(PRODUCTS, "prd_id", "row_count > 1 OR key_value IS NULL")
    )


def untrimmed_text(spark: SparkSession, source: Source) -> DataFrame:
    """Return names, keys and labels with leading or trailing spaces, and null order numbers, with row counts."""
    layers = open_layers(spark, source)

    def unpivot_invalid_rows(table: str, col_names: list[str]) -> DataFrame:
        df = _union_bronze_and_silver(layers, table, col_names)
        df = df.filter(
            reduce(
                or_,
                (is_untrimmed(lit(col_name), col(col_name)) for col_name in col_names),
            )
        )
        return prepend_labels(
            df.unpivot("layer", col_names, "column_name", "bad_value"), table_name=table
        )

    return (
        union_all(
            unpivot_invalid_rows(table, col_names)
            for table, col_names in TRIMMED_COLUMNS.items()
        )
        .filter(is_untrimmed(col("column_name"), col("bad_value")))
        .groupBy("layer", "table_name", "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def value_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Return value counts for each categorical column by layer, to show the effect of cleaning."""
    layers = open_layers(spark, source)
    dfs = [
        _union_bronze_and_silver(layers, table, col_names)
        for table, col_names in CODED_COLUMNS.items()
    ]
    dfs.append(prepend_labels(layers.dim_customers("gender"), layer="gold"))
    unpivoted_df = union_all(
        df.unpivot("layer", None, "column_name", "code_value") for df in dfs
    )
    return unpivoted_df.groupBy("layer", "column_name", "code_value").agg(
        count("*").alias("row_count")
    )


def bad_product_costs(spark: SparkSession, source: Source) -> DataFrame:
    """Return product versions whose cost is null or negative."""
    versions_df = _union_bronze_and_silver(
        open_layers(spark, source), PRODUCTS, ["prd_id", "prd_nm", "prd_cost"]
    )
    return versions_df.filter(has_bad_cost())


def reversed_product_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return product versions that end before they start. In silver, these were superseded on their start date."""
    validity_cols = [
        to_date("prd_start_dt").alias("start_date"),
        to_date("prd_end_dt").alias("end_date"),
        ends_before_start().alias("reversed"),
    ]
    versions_df = _union_bronze_and_silver(
        open_layers(spark, source), PRODUCTS, ["prd_id", *validity_cols]
    )
    return versions_df.filter("reversed").drop("reversed")


def future_birth_dates(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return birth dates after ``as_of`` with row counts. None should remain after cleaning."""
    birth_dates_df = _union_bronze_and_silver(
        open_layers(spark, source, as_of), DEMOGRAPHICS, ["bdate"]
    )
    return (
        birth_dates_df.filter(col("bdate") > lit(as_of))
        .groupBy("layer", "bdate")
        .agg(count("*").alias("row_count"))
    )


def leftover_key_prefixes(spark: SparkSession, source: Source) -> DataFrame:
    """Return customer numbers that still have the ERP prefix in silver and therefore fail to join across systems."""
    silver = open_layers(spark, source).silver
    keys_df = union_all(
        prepend_labels(
            silver[table].select(normalize_key(key_col).alias("key_value")),
            table_name=table,
        )
        for table, key_col in ((CUSTOMERS, "cst_key"), (DEMOGRAPHICS, "cid"))
    )
    prefixed_df = keys_df.filter(has_prefix(col("key_value"), ERP_PREFIX))
    return prefixed_df.groupBy("table_name", "key_value").agg(
        count("*").alias("row_count")
    )
