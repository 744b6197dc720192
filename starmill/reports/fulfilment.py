"""Fulfilment reports: shipping lead times and open order backlog."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, isnotnull, lit, when

from starmill.functions.dates import month_start
from starmill.functions.numbers import total
from starmill.operators.ranks import quantile_position
from starmill.plans.layers import Source
from starmill.plans.star import open_star


def shipping_lead_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean, exact median and exact 95th percentile of days to shipment, per order month and country.

    Lines that are unshipped, or shipped before their order date, are excluded from the lead time statistics.
    """
    star = open_star(spark, source)
    lines = star.joined("order_date", "shipping_date", customer=["country"]).filter(
        "order_date IS NOT NULL"
    )
    days = datediff("shipping_date", "order_date")
    histogram = lines.groupBy(
        month_start("order_date").alias("order_month"),
        "country",
        when(days >= 0, days).alias("days"),
    ).agg(count("*").alias("lines"))

    window = Window.partitionBy("order_month", "country")
    shipped_count = F.sum(when(isnotnull("days"), col("lines")))
    cumulative = histogram.withColumns(
        {
            "so_far": shipped_count.over(window.orderBy("days")),
            "shipped": shipped_count.over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(
                col("so_far") >= quantile_position(col("shipped"), percent), col("days")
            )
        )

    return cumulative.groupBy("order_month", "country").agg(
        F.sum("lines").alias("sale_lines"),
        coalesce(shipped_count, lit(0)).alias("shipped_lines"),
        (F.sum(col("days") * col("lines")) / shipped_count).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
    )


def open_order_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return the end-of-day count and revenue of open sales lines for each day with orders or shipments.

    Each line is added to a running total on its order date and subtracted on its shipping date, which avoids
    exploding it into one row per day.
    """
    intervals = (
        open_star(spark, source)
        .lines.groupBy("order_date", "shipping_date")
        .agg(count("*").alias("lines"), total("sales").alias("sales"))
        .filter("shipping_date >= order_date")
    )
    deltas = intervals.selectExpr(
        "stack(2, order_date, lines, 0L, sales, shipping_date, 0L, lines, -sales) AS (backlog_date, up, down, sales)"
    )
    daily = deltas.groupBy("backlog_date").agg(
        F.sum("up").alias("ordered_lines"),
        F.sum("down").alias("shipped_lines"),
        F.sum("sales").alias("sales"),
    )
    running_window = Window.orderBy("backlog_date")
    return daily.select(
        "backlog_date",
        "ordered_lines",
        "shipped_lines",
        F.sum(col("ordered_lines") - col("shipped_lines"))
        .over(running_window)
        .alias("open_lines"),
        F.sum("sales").over(running_window).alias("open_revenue"),
    )
