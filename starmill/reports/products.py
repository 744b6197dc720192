"""Product reports: sales, margins, ABC classification and market basket analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    struct,
    when,
)

from starmill.functions.numbers import total
from starmill.functions.text import normalize_key
from starmill.operators.cooccurrence import frequent_pairs
from starmill.operators.joins import lookup_as_of
from starmill.operators.numbering import number_rows
from starmill.operators.ranks import rank_descending, running_sums
from starmill.plans.gold import category_labels
from starmill.plans.layers import Source, open_layers
from starmill.plans.star import Star, open_star
from starmill.schemas import CATEGORIES, PRODUCTS, SALES
from starmill.storage.scratch import materialize

# A product is class A (or else B) if higher-ranked products account for less than this percentage of total revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def _products_with_revenue(star: Star, *columns: str) -> DataFrame:
    """Return each product's key, ``columns`` and ``revenue``, which is null for products with no sales."""
    return star.all_products_with(
        star.lines.groupBy("product").agg(total("sales").alias("revenue")), *columns
    )


def product_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each current product's line and buyer counts, units, revenue, margin at current cost and category rank."""
    star = open_star(spark, source)
    is_complete = isnotnull("sales") & isnotnull("quantity")
    totals = (
        star.with_buyer("product", "order_date", "quantity", "sales")
        .groupBy("product")
        .agg(
            count("*").alias("sale_lines"),
            count_distinct("buyer").alias("buyers"),
            F.sum("quantity").alias("quantity"),
            F.sum("sales").alias("revenue"),
            F.sum(when(is_complete, col("sales"))).alias("costed_sales"),
            F.sum(when(is_complete, col("quantity"))).alias("costed_units"),
            F.max("order_date").alias("last_order_date"),
        )
    )
    metric_cols = ["sale_lines", "buyers", "quantity", "revenue", "margin"]
    report = (
        star.all_products_with(totals, "product_number", "category", "cost")
        .withColumn("margin", col("costed_sales") - col("costed_units") * col("cost"))
        .select(
            "product_key", "product_number", "category", *metric_cols, "last_order_date"
        )
        .fillna(0, metric_cols)
    )
    return rank_descending(
        materialize(report), "revenue", "category_rank", within=["category"]
    )


def abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products with positive revenue, highest first, and add their cumulative revenue share and ABC class."""
    products = _products_with_revenue(open_star(spark, source), "product_number")
    ranked = number_rows(
        products.filter("revenue > 0"), [desc("revenue"), "product_key"], "place"
    )
    overall = col("overall")
    # Use decimals to keep the comparison exact when revenue * 100 would overflow a long.
    preceding_scaled = (col("running") - col("revenue")).cast("decimal(20)") * 100
    grand_total = overall.cast("decimal(20)")
    abc_class = (
        when(preceding_scaled < grand_total * CLASS_A_PERCENT, "A")
        .when(preceding_scaled < grand_total * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return running_sums(ranked, "place", "revenue").select(
        *products.columns,
        "place",
        (col("running") / overall).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def category_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Return product count, products sold and revenue per CRM or ERP category ID, and whether the ERP lists it."""
    star = open_star(spark, source)
    erp_categories = category_labels(star.layers.silver[CATEGORIES]).selectExpr(
        "listed_id AS category_id", "true AS listed", "category", "subcategory"
    )
    totals = (
        _products_with_revenue(star, "category_id")
        .groupBy(normalize_key("category_id").alias("category_id"))
        .agg(
            count("*").alias("products"),
            count("revenue").alias("products_sold"),
            F.sum("revenue").alias("revenue"),
        )
    )
    return (
        erp_categories.join(totals, "category_id", "full")
        .filter("category_id IS NOT NULL")
        .fillna(0)
        .fillna(False)
    )


def margin_at_order_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return each sales line with the product version, cost and margin as of its order date.

    A product's versions have contiguous validity periods, so the as-of join only needs their start dates.
    """
    silver = open_layers(spark, source).silver
    versions = (
        silver[PRODUCTS]
        .filter("prd_end_dt IS NULL OR prd_end_dt >= prd_start_dt")
        .groupBy(normalize_key("prd_key").alias("product"), "prd_start_dt")
        .agg(F.max(struct("prd_id", "prd_cost")).alias("chosen"))
        .selectExpr(
            "product", "prd_start_dt", "chosen.prd_id", "chosen.prd_cost AS unit_cost"
        )
    )
    lines = (
        silver[SALES]
        .select(
            "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity"
        )
        .withColumn("product", normalize_key("sls_prd_key"))
    )
    with_cost = lookup_as_of(
        lines, versions, "product", at="sls_order_dt", since="prd_start_dt"
    ).drop("product")
    return with_cost.withColumn(
        "margin", col("sls_sales") - col("sls_quantity").cast("long") * col("unit_cost")
    )


def bought_together(
    spark: SparkSession, source: Source, min_orders: int = 3
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders.

    A ``lift`` above 1 means the pair occurs more often than expected by chance.
    """
    order_items = (
        open_layers(spark, source)
        .silver[SALES]
        .select("sls_ord_num", normalize_key("sls_prd_key"))
    )
    pairs = frequent_pairs(order_items, min_orders)
    return pairs.toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b", "lift"
    )
