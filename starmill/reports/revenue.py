"""Revenue by time, market and category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    grouping_id,
    isnotnull,
    lit,
    row_number,
    try_divide,
    unix_date,
    when,
    year,
)

from starmill.functions.dates import month_index, month_start
from starmill.functions.numbers import total
from starmill.operators.overlap import overlap_summary
from starmill.plans.layers import Source
from starmill.plans.star import Star, open_star
from starmill.schemas import INT, LONG, TEXT, TableSpec, columns
from starmill.storage.warehouse import Target, open_warehouse

REVENUE_CUBE = TableSpec(
    "gold",
    "revenue_cube",
    columns(
        rolled_up=INT,
        order_year=INT,
        country=TEXT,
        category=TEXT,
        sale_lines=LONG,
        revenue=LONG,
        buyers=LONG,
    ),
)


def revenue_by_month_category(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lines, distinct orders, units and revenue by order month and product category (null if unknown)."""
    lines = open_star(spark, source).joined(
        "order_date", "order_number", "quantity", "sales", product=["category"]
    )
    return lines.groupBy(
        month_start("order_date").alias("order_month"), "category"
    ).agg(
        count("*").alias("sale_lines"),
        count_distinct("order_number").alias("order_count"),
        total("quantity").alias("quantity"),
        total("sales").alias("revenue"),
    )


def revenue_by_market(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate lines, units and revenue by order year, customer country and gender, and product category and line."""
    lines = open_star(spark, source).joined(
        "order_date",
        "quantity",
        "sales",
        customer=["country", "gender"],
        product=["category", "line"],
    )
    return lines.groupBy(
        year("order_date").alias("order_year"), "country", "gender", "category", "line"
    ).agg(
        count("*").alias("sale_lines"),
        total("quantity").alias("quantity"),
        total("sales").alias("revenue"),
    )


def sales_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Return the sales dashboard KPIs as a single row."""
    star = open_star(spark, source)

    def count_rows(df: DataFrame) -> Column:
        return df.agg(count("*")).scalar()

    def count_with_sales(dimension: DataFrame, join_key: str) -> Column:
        return (
            overlap_summary(star.lines.select(join_key), dimension.select(join_key))
            .select("in_both")
            .scalar()
        )

    totals = star.lines.agg(
        count("*").alias("sale_lines"),
        count_distinct("order_number").alias("order_count"),
        total("sales").alias("revenue"),
        total("quantity").alias("quantity"),
        total(when(isnotnull("order_number"), col("sales"))).alias("order_revenue"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    return totals.select(
        "sale_lines",
        "order_count",
        count_with_sales(star.customers(), "customer").alias("buyers"),
        count_with_sales(star.products(), "product").alias("products_sold"),
        count_rows(star.customers()).alias("customers"),
        count_rows(star.layers.dim_products("product_id")).alias("products"),
        "revenue",
        "quantity",
        try_divide("order_revenue", "order_count").alias("avg_order_value"),
        "first_order_date",
        "last_order_date",
    )


def _cube_cells(star: Star) -> DataFrame:
    """Aggregate by year, country and category, with four additive buyer counts for exact rollups.

    ``buyers`` counts a customer once per cell, ``yearly`` once per year, ``by_category`` once per category and
    ``overall`` once in total. Each customer has one country, so all four are additive across countries.
    """

    def is_first_row(*group_cols: str) -> Column:
        return (
            row_number().over(
                Window.partitionBy("customer", *group_cols).orderBy(
                    "order_year", "category"
                )
            )
            == 1
        )

    first_row_flags = {
        "yearly": is_first_row("order_year"),
        "overall": is_first_row(),
        "by_category": is_first_row("category"),
    }
    purchases = (
        star.joined("customer", "order_date", "sales", product=["category"])
        .groupBy("customer", year("order_date").alias("order_year"), "category")
        .agg(count("*").alias("sale_lines"), F.sum("sales").alias("revenue"))
        .repartition("customer")
        .withColumns(first_row_flags)
        .join(
            star.customers("country").withColumn("is_buyer", lit(True)),
            "customer",
            "left",
        )
    )
    return purchases.groupBy("order_year", "country", "category").agg(
        F.sum("sale_lines").alias("sale_lines"),
        F.sum("revenue").alias("revenue"),
        count_if("is_buyer").alias("buyers"),
        *(
            count_if(col("is_buyer") & col(name)).alias(name)
            for name in first_row_flags
        ),
    )


def build_revenue_cube(
    spark: SparkSession, source: Source, warehouse: Target = None
) -> DataFrame:
    """Write a cube of line counts, revenue and exact distinct buyers by year, country and category.

    ``rolled_up`` is the grouping ID, a bitmask of the rolled-up dimensions: year = 4, country = 2, category = 1.
    """
    all_years = grouping("order_year") == 1
    all_categories = grouping("category") == 1
    buyers = (
        when(all_years & all_categories, F.sum("overall"))
        .when(all_years, F.sum("by_category"))
        .when(all_categories, F.sum("yearly"))
        .otherwise(F.sum("buyers"))
    )
    cube = (
        _cube_cells(open_star(spark, source))
        .cube("order_year", "country", "category")
        .agg(
            grouping_id().alias("rolled_up"),
            F.sum("sale_lines").alias("sale_lines"),
            total("revenue").alias("revenue"),
            buyers.alias("buyers"),
        )
    )
    return open_warehouse(spark, warehouse).table(REVENUE_CUBE).replace(cube)


def monthly_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly revenue with year-to-date and running totals, month-over-month change and year-over-year ratio."""
    monthly = (
        open_star(spark, source)
        .lines.filter("order_date IS NOT NULL")
        .groupBy(month_start("order_date").alias("order_month"))
        .agg(total("sales").alias("revenue"))
    )
    window = Window.orderBy(month_index("order_month"))
    revenue = F.sum("revenue")
    return monthly.select(
        "*",
        revenue.over(window.partitionBy(year("order_month"))).alias("ytd_revenue"),
        revenue.over(window).alias("running_revenue"),
        (col("revenue") - revenue.over(window.rangeBetween(-1, -1))).alias(
            "month_change"
        ),
        try_divide("revenue", revenue.over(window.rangeBetween(-12, -12))).alias(
            "year_ratio"
        ),
    )


def rolling_daily_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue per category and day with sales, plus rolling totals over 7 and 28 calendar days."""
    lines = (
        open_star(spark, source)
        .joined("order_date", "sales", product=["category"])
        .filter("order_date IS NOT NULL")
    )
    daily = lines.groupBy("category", "order_date").agg(total("sales").alias("revenue"))
    window = Window.partitionBy("category").orderBy(unix_date("order_date"))
    return daily.withColumns(
        {
            f"revenue_{days}d": F.sum("revenue").over(window.rangeBetween(1 - days, 0))
            for days in (7, 28)
        }
    )
