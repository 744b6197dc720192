"""Customer reports: purchase history, demographics, cohorts and RFM scores."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    desc,
    floor,
    get,
    grouping,
    lit,
    row_number,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    year,
)

from starmill.functions.dates import age_on, month_index, month_start
from starmill.functions.numbers import total
from starmill.operators.hot_keys import find_hot_keys, has_small_inputs
from starmill.operators.ranks import exact_percentiles
from starmill.plans.gold import sale_lines
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import open_star
from starmill.schemas import SALES
from starmill.storage.audit import DEFAULT_AS_OF
from starmill.storage.scratch import materialize

# Target number of sales lines per aggregation task. A customer with over a quarter of this is treated as a hot key,
# which bounds the size of the collect_set results below.
LINES_PER_TASK = 250_000


def _aggregate_by_customer(
    rows: DataFrame, count_values: Callable[[str], Column]
) -> DataFrame:
    return rows.groupBy("customer").agg(
        count_values("order_number").cast("long").alias("order_count"),
        count_values("product").cast("long").alias("product_count"),
        F.sum("sales").alias("revenue"),
        sort_array(collect_set("order_date")).alias("days"),
    )


def _summarize_purchases(lines: DataFrame) -> DataFrame:
    """Return each customer's order count, product count, revenue and sorted distinct order dates (``days``).

    All aggregates share one shuffle by customer. Hot keys would skew that shuffle, so their values are first
    deduplicated across all tasks, and only their order dates are collected into a set.
    """
    value_cols = ["order_number", "product", "order_date"]
    lines = lines.filter("customer IS NOT NULL").select(
        "customer", *value_cols, "sales"
    )
    num_partitions, hot_keys = lines.sparkSession.sparkContext.defaultParallelism, []
    if not has_small_inputs(lines):
        key_stats = find_hot_keys(lines, ["customer"], num_partitions, LINES_PER_TASK)
        num_partitions, hot_keys = (
            max(num_partitions, math.ceil(key_stats.rows / LINES_PER_TASK)),
            key_stats["customer"],
        )
    is_hot = xxhash64("customer").isin([key.hash for key in hot_keys])

    regular_lines = lines.filter(~is_hot).repartition(num_partitions, "customer")
    hot_distinct = (
        lines.filter(is_hot)
        .groupingSets(
            [["customer", name] for name in value_cols], "customer", *value_cols
        )
        .agg(when(grouping("order_date") == 0, F.sum("sales")).alias("sales"))
    )
    return _aggregate_by_customer(
        regular_lines, lambda name: size(collect_set(name))
    ).union(_aggregate_by_customer(hot_distinct, count))


def customer_report(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each customer's order and product counts, revenue, first and last order dates, and longest order gap."""
    layers = open_layers(spark, source, as_of)
    # Read from silver because the fact table cannot distinguish between unknown products.
    lines = sale_lines(layers.silver[SALES])
    gaps = transform("days", lambda day, index: datediff(day, get("days", index - 1)))
    purchase_metrics = _summarize_purchases(lines).select(
        col("customer").alias("customer_id"),
        "order_count",
        "product_count",
        "revenue",
        array_min("days").alias("first_order_date"),
        array_max("days").alias("last_order_date"),
        datediff(lit(as_of), array_max("days")).alias("days_since_last"),
        array_max(gaps).alias("longest_gap_days"),
    )
    customers = layers.dim_customers("customer_id", "country", "gender")
    return customers.join(purchase_metrics, "customer_id", "left").fillna(
        0, ["order_count", "product_count", "revenue"]
    )


def customer_demographics(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Aggregate customers, buyers and revenue by country, gender, marital status and ten-year age band on ``as_of``."""
    star = open_star(spark, open_layers(spark, source, as_of))
    buyers = star.lines.groupBy("customer").agg(total("sales").alias("sales"))
    decade = (floor(age_on(col("birth_date"), as_of) / 10) * 10).cast("int")
    return (
        star.customers("country", "gender", "marital_status", "birth_date")
        .join(buyers, "customer", "left")
        .groupBy("country", "gender", "marital_status", decade.alias("age_decade"))
        .agg(
            count("*").alias("customers"),
            count("sales").alias("buyers"),
            total("sales").alias("revenue"),
        )
    )


def customer_cohorts(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly active customers, retention and revenue for each cohort, defined by month of first purchase."""
    star = open_star(spark, source)
    monthly = (
        star.lines.filter("order_date IS NOT NULL")
        .groupBy("customer", month_start("order_date").alias("month"))
        .agg(F.sum("sales").alias("sales"))
    )
    months_since = (month_index("month") - month_index("cohort_month")).alias(
        "months_since"
    )
    cohort_activity = (
        star.of_known_customers(monthly)
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer")))
        .groupBy("cohort_month", months_since)
        .agg(count("*").alias("active_customers"), total("sales").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum active count is the cohort size.
    cohorts = cohort_activity.withColumn(
        "cohort_size",
        F.max("active_customers").over(Window.partitionBy("cohort_month")),
    )
    return cohorts.selectExpr(
        "cohort_month",
        "months_since",
        "active_customers",
        "cohort_size",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def rfm_measures(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each known buyer's days since last order, distinct order count and revenue, up to ``as_of``."""
    star = open_star(spark, source)
    measures = (
        star.lines.filter(col("order_date") <= lit(as_of))
        .groupBy("customer")
        .agg(
            datediff(lit(as_of), F.max("order_date")).alias("recency_days"),
            count_distinct("order_number").alias("frequency"),
            total("sales").alias("monetary"),
        )
    )
    return star.of_known_customers(measures).select(
        "customer_id", "recency_days", "frequency", "monetary"
    )


def rfm_scores(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Assign each buyer a quintile score from 1 (worst) to 5 (best) for recency, frequency and revenue.

    Outranking 20% of buyers is equivalent to exceeding the exact 20th percentile, so twelve cut points
    replace three global rankings, and tied values get the same score.
    """
    buyers = materialize(rfm_measures(spark, source, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": col("monetary"),
    }
    values = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    cut_points = exact_percentiles(
        values, "merit", [20, 40, 60, 80], within=["score"]
    ).collect()

    def compute_score(name: str) -> Column:
        return sum(
            (
                (metrics[name] > row.merit).cast("int")
                for row in cut_points
                if row.score == name
            ),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})


def top_customers_by_country(
    spark: SparkSession, source: Source, top_n: int = 10
) -> DataFrame:
    """Return the top customers by revenue for each country and order year, breaking ties by lowest customer ID.

    Spark applies the ``top_n`` limit per group within each task before shuffling by country.
    """
    star = open_star(spark, source)
    yearly = (
        star.lines.filter("order_date IS NOT NULL")
        .groupBy("customer", year("order_date").alias("order_year"))
        .agg(total("sales").alias("revenue"))
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("revenue"), "customer_id"
    )
    return (
        yearly.join(
            star.customers("customer_id", "first_name", "last_name", "country"),
            "customer",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "country",
            "order_year",
            "place",
            "customer_id",
            "first_name",
            "last_name",
            "revenue",
        )
    )
