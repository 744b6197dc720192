"""Profile raw tables in a single scan, using sketches to avoid shuffling keys."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    xxhash64,
)

from starmill.frames import prepend_labels, union_all
from starmill.functions.numbers import total
from starmill.functions.sketches import SKETCH_BITS, merge_group
from starmill.functions.text import normalize_key
from starmill.plans.layers import Source, open_layers
from starmill.schemas import SALES, SOURCE_SCHEMAS

# A frequent-items sketch that tracks k keys has a maximum error of about 3 / k of the row count.
TRACKED_KEYS = 10_000


def profile_columns(df: DataFrame) -> DataFrame:
    """Return the row count, null count and approximate distinct count for each column of ``df``."""

    def build_partial_stats(col_name: str) -> Column:
        # Hashing supports any data type and includes empty strings, which the sketch would otherwise skip.
        sketch = hll_sketch_agg(
            when(isnotnull(col_name), xxhash64(col_name)), SKETCH_BITS
        )
        return struct(
            count("*").alias("rows"),
            count(col_name).alias("filled"),
            sketch.alias("sketch"),
        ).alias(col_name)

    def merge_partial_stats(col_name: str) -> Column:
        stats = col(col_name)
        return struct(
            lit(col_name).alias("column_name"),
            total(stats["rows"]).alias("row_count"),
            total(stats["rows"] - stats["filled"]).alias("null_count"),
            hll_sketch_estimate(hll_union_agg(stats["sketch"])).alias(
                "distinct_estimate"
            ),
        )

    partial_stats_df = df.groupBy(merge_group()).agg(
        *map(build_partial_stats, df.columns)
    )
    return partial_stats_df.agg(
        array(*map(merge_partial_stats, df.columns)).alias("profiles")
    ).select(inline("profiles"))


def column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return row, null and approximate distinct counts for every column of the six bronze tables."""
    bronze = open_layers(spark, source).bronze
    return union_all(
        prepend_labels(
            profile_columns(bronze[table].select(schema.names)), table_name=table
        )
        for table, schema in SOURCE_SCHEMAS.items()
    )


def heavy_keys(
    spark: SparkSession, source: Source, min_share: float = 0.01
) -> DataFrame:
    """Return hot customer and product keys, such as catch-all accounts, in at least ``min_share`` of sales lines.

    The reporting threshold is 75% of ``min_share`` to allow for sketch error.
    """
    threshold = 0.75 * min_share
    # The maximum number of keys that can reach the threshold, plus one because null also takes a top-k slot.
    top_k = math.ceil(1 / threshold) + 1
    max_items_tracked = max(TRACKED_KEYS, 20 * top_k)
    keys_df = (
        open_layers(spark, source)
        .bronze[SALES]
        .select("sls_cust_id", normalize_key("sls_prd_key").alias("sls_prd_key"))
    )
    sketches = (
        expr(f"approx_top_k_accumulate({col_name}, {max_items_tracked}) AS {col_name}")
        for col_name in keys_df.columns
    )

    def estimate_top_keys(col_name: str) -> Column:
        top_keys = expr(
            f"approx_top_k_estimate(approx_top_k_combine({col_name}, {max_items_tracked}), {top_k})"
        )
        return top_keys.cast(
            "array<struct<key_value string, row_estimate long>>"
        ).alias(col_name)

    return (
        keys_df.groupBy(merge_group())
        .agg(count("*").alias("lines"), *sketches)
        # Use a grouping key so that empty input produces no groups. Spark cannot combine an empty set of sketches.
        .groupBy((col("lines") > 0).alias("has_lines"))
        .agg(F.sum("lines").alias("lines"), *map(estimate_top_keys, keys_df.columns))
        .unpivot("lines", keys_df.columns, "column_name", "top")
        .select("lines", "column_name", inline("top"))
        .filter(
            col("key_value").isNotNull()
            & (col("row_estimate") >= col("lines") * threshold)
        )
        .drop("lines")
    )
