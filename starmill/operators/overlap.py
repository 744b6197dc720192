"""Key overlap analysis between two tables, without a row-level join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit, when

from starmill.functions.numbers import total


def key_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count ``left_rows`` and ``right_rows`` per ``key``, including null, for two single-column DataFrames.

    Uses a single aggregation, so a hot key shuffles only one row per task.
    """

    def tag_side(keys: DataFrame, is_left: bool) -> DataFrame:
        return keys.toDF("key").withColumn("is_left", lit(is_left))

    is_left = col("is_left")
    combined = tag_side(left, True).unionByName(tag_side(right, False))
    return combined.groupBy("key").agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )


def missing_keys(child: DataFrame, parent: DataFrame) -> DataFrame:
    """Return the non-null ``child`` keys missing from ``parent``, as ``key`` and ``left_rows``."""
    return (
        key_counts(child, parent)
        .filter("key IS NOT NULL AND right_rows = 0")
        .select("key", "left_rows")
    )


def overlap_summary(left: DataFrame, right: DataFrame) -> DataFrame:
    """Summarize the overlap between two key columns in a single row. Null keys never match.

    ``in_both``, ``left_only`` and ``right_only`` count distinct non-null keys. The other columns count
    rows: ``orphan_rows`` are unmatched left rows with a non-null key, and ``joined_rows`` is the row count
    of the left join. Spark prunes any columns that are not selected downstream.
    """
    has_key = col("key").isNotNull()
    left_rows = col("left_rows")
    right_rows = col("right_rows")
    match_count = when(has_key, right_rows).otherwise(0)
    return key_counts(left, right).agg(
        count_if((left_rows > 0) & (match_count > 0)).alias("in_both"),
        count_if(has_key & (right_rows == 0)).alias("left_only"),
        count_if(has_key & (left_rows == 0)).alias("right_only"),
        total(left_rows).alias("left_rows"),
        total(right_rows).alias("right_rows"),
        total(when(~has_key, right_rows)).alias("right_nulls"),
        total(when(match_count == 0, left_rows)).alias("unmatched_rows"),
        total(when(has_key & (right_rows == 0), left_rows)).alias("orphan_rows"),
        total(when(match_count > 1, left_rows)).alias("multiplied_rows"),
        total(left_rows * greatest(match_count, lit(1))).alias("joined_rows"),
    )
