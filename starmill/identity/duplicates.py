"""Find potential duplicate customers for manual review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import upper

from starmill.functions.text import normalize_key
from starmill.operators.components import label_groups, build_shared_key_edges
from starmill.operators.fuzzy import find_near_matches
from starmill.plans.layers import Source, open_layers
from starmill.schemas import CUSTOMERS


def duplicate_candidates(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer pairs with the same birth date and uppercased names within an edit distance of 1."""
    name_cols = ["first_name", "last_name"]
    customers = open_layers(spark, source).dim_customers(
        "customer_id", "birth_date", *name_cols
    )
    normalized = customers.withColumns(
        {col_name: upper(col_name) for col_name in name_cols}
    )
    matchable = normalized.filter(
        "birth_date IS NOT NULL AND first_name != '' AND last_name != ''"
    )
    pairs = find_near_matches(
        matchable, "customer_id", exact=["birth_date"], spelled=name_cols
    )
    return pairs.selectExpr(
        "id_a AS customer_id", "id_b AS other_id", "birth_date", "distance"
    )


def identity_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Label each customer id with its connected component, linking ids that share a customer number."""
    customers = (
        open_layers(spark, source).bronze[CUSTOMERS].filter("cst_id IS NOT NULL")
    )
    numbers = customers.select(
        "cst_id", normalize_key("cst_key").alias("number")
    ).filter("number != ''")
    return label_groups(
        customers.select("cst_id").distinct(),
        build_shared_key_edges(numbers, "cst_id", "number"),
    )
