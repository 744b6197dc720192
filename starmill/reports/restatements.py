"""Restatements of previously reported revenue caused by the weekly extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_set, count, isnotnull, isnull

from starmill.functions.dates import month_start
from starmill.functions.numbers import total
from starmill.operators.joins import lookup
from starmill.plans.silver import clean_sales
from starmill.schemas import EXTRACT_DATE, SALES
from starmill.sources.tables import read_feed, read_source_tables
from starmill.storage.scratch import materialize


def restatements(initial: DataFrame, feed: DataFrame) -> DataFrame:
    """Return lines added and replaced, and revenue before and after, per extract and affected order month.

    A line is valid from its extract date until the next extract that contains its order. Aggregating by validity
    interval and order month avoids building any snapshot of the table.
    """
    extract_dates = feed.groupBy("sls_ord_num").agg(
        collect_set(EXTRACT_DATE).alias("sent_on")
    )
    lines = clean_sales(initial.unionByName(feed, allowMissingColumns=True)).select(
        "sls_ord_num",
        col(EXTRACT_DATE).alias("since"),
        month_start("sls_order_dt").alias("order_month"),
        "sls_sales",
    )
    valid_until = array_min(
        F.filter("sent_on", lambda day: isnull("since") | (day > col("since")))
    )
    intervals = (
        lookup(lines, {"sls_ord_num": materialize(extract_dates)})
        .withColumn("until", valid_until)
        .groupBy("order_month", "since", "until")
        .agg(count("*").alias("lines"), total("sls_sales").alias("revenue"))
    )
    events = intervals.selectExpr(
        "order_month",
        f"""inline(array(
            struct(since AS {EXTRACT_DATE}, lines AS added, 0L AS replaced, revenue AS change),
            struct(until AS {EXTRACT_DATE}, 0L AS added, lines AS replaced, if(until IS NULL, 0, -revenue) AS change)
        ))""",
    )
    changes = events.groupBy(EXTRACT_DATE, "order_month").agg(
        F.sum("added").alias("lines_added"),
        F.sum("replaced").alias("lines_replaced"),
        F.sum("change").alias("change"),
    )
    # The initial load has a null extract date, so it sorts first within each month.
    revenue_after = F.sum("change").over(
        Window.partitionBy("order_month").orderBy(EXTRACT_DATE)
    )
    metrics = {
        "revenue_before": revenue_after - col("change"),
        "revenue_after": revenue_after,
    }
    return changes.withColumns(metrics).filter(isnotnull(EXTRACT_DATE)).drop("change")


def revenue_restatements(spark: SparkSession, source: str) -> DataFrame:
    """Report each extract's changes to monthly revenue from late-arriving, resent and corrected orders."""
    return restatements(
        read_source_tables(spark, source)[SALES], read_feed(spark, source, SALES)
    )
