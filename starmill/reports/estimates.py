"""Approximate metrics computed with sketches, at a fraction of the cost of exact aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    posexplode,
    when,
    year,
)

from starmill.functions.dates import month_index, month_start
from starmill.functions.numbers import total
from starmill.functions.sketches import SKETCH_BITS, merge_group
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import open_star
from starmill.schemas import SALES

ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers, including unknown customers, per month and over the trailing twelve months.

    Each month's HyperLogLog sketch is built once, and the trailing estimates merge those sketches.
    """
    lines = (
        open_layers(spark, source)
        .silver[SALES]
        .filter("sls_order_dt IS NOT NULL AND sls_cust_id IS NOT NULL")
    )
    monthly = (
        lines.groupBy(month_start("sls_order_dt").alias("order_month"), merge_group())
        .agg(
            count("*").alias("sale_lines"),
            hll_sketch_agg("sls_cust_id", SKETCH_BITS).alias("buyers"),
        )
        .groupBy("order_month")
        .agg(
            F.sum("sale_lines").alias("sale_lines"),
            hll_union_agg("buyers").alias("buyers"),
        )
    )
    window_12m = Window.orderBy(month_index("order_month")).rangeBetween(-11, 0)
    return monthly.select(
        "order_month",
        "sale_lines",
        hll_sketch_estimate("buyers").alias("buyers_month"),
        hll_sketch_estimate(hll_union_agg("buyers").over(window_12m)).alias(
            "buyers_12m"
        ),
    )


def order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's order count and approximate median, 90th and 99th percentile order values."""
    orders = (
        open_star(spark, source)
        .lines.filter("order_number IS NOT NULL")
        .groupBy("order_number")
        .agg(
            year(F.min("order_date")).alias("order_year"), total("sales").alias("value")
        )
        .filter("order_year IS NOT NULL")
    )
    quantiles = percentile_approx(
        "value", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    yearly = orders.groupBy("order_year").agg(
        count("*").alias("order_count"), quantiles.alias("quantiles")
    )
    # The sketch uses doubles, which lose precision beyond 2**53. Join back to the orders to recover an exact value.
    rounded = col("value").cast("double").alias("rounded")
    large_orders = orders.filter(~col("value").between(1 - 2**53, 2**53 - 1))
    exact_values = large_orders.groupBy("order_year", rounded).agg(
        F.min("value").alias("exact")
    )
    estimates = yearly.select(
        "order_year", "order_count", posexplode("quantiles").alias("place", "value")
    )
    joined = estimates.select("*", rounded).join(
        exact_values, ["order_year", "rounded"], "left"
    )
    quantile_cols = (
        F.max(when(col("place") == index, coalesce("exact", "value"))).alias(name)
        for index, name in enumerate(ORDER_VALUE_QUANTILES)
    )
    return joined.groupBy("order_year", "order_count").agg(*quantile_cols)
