"""Conditional row counts, computed in a single pass."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, lit, when

from starmill.functions.numbers import total


def count_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return one row per condition with its ``name``, the total row count (``rows``) and its match count (``hits``)."""
    match_counts = (
        count_if(condition).alias(name) for name, condition in conditions.items()
    )
    return df.agg(count("*").alias("rows"), *match_counts).unpivot(
        "rows", list(conditions), "name", "hits"
    )


def count_key_violations(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    """Count the rows with a null or duplicate ``key``, as a single row in the ``count_conditions`` schema."""
    row_count = col("count")
    key_counts = df.groupBy(key).count().toDF("key", "count")
    violation_count = total(when(col("key").isNull() | (row_count > 1), row_count))
    return key_counts.agg(
        total(row_count).alias("rows"),
        lit(name).alias("name"),
        violation_count.alias("hits"),
    )
