"""Running aggregates of the sales feed, updated incrementally by each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from starmill.functions.dates import decode_int_date
from starmill.functions.numbers import total
from starmill.plans.layers import open_base_layers
from starmill.plans.silver import clean_sales
from starmill.quality import rules
from starmill.schemas import (
    CUSTOMERS,
    DATE,
    EXTRACT_DATE,
    LONG,
    SALES,
    TEXT,
    TableSpec,
    partition_by_leading_digits,
    columns,
)
from starmill.sources.tables import stream_feed
from starmill.storage.scratch import materialize
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Target, open_warehouse
from starmill.streaming.runner import MicroBatch, process_available_batches

_METRIC_COLUMNS = columns(sale_lines=LONG, quantity=LONG, revenue=LONG)
DAILY_REVENUE = TableSpec(
    "gold", "daily_revenue", columns(columns(order_date=DATE), _METRIC_COLUMNS)
)
# Append-only log of what each version of an order contributed to each day, so it can be retracted later.
ORDER_DAYS = TableSpec(
    "gold",
    "daily_revenue_orders",
    columns(DAILY_REVENUE.schema, sls_ord_num=TEXT, extract_dt=DATE),
    partitioned_by=partition_by_leading_digits("sls_ord_num"),
)
EXTRACT_QUALITY = TableSpec(
    "quality",
    "sales_extracts",
    columns(
        extract_dt=DATE,
        sale_lines=LONG,
        bad_date_lines=LONG,
        bad_amount_lines=LONG,
        unknown_customer_lines=LONG,
        late_lines=LONG,
    ),
)


def _add_to_summary(batch: MicroBatch, spec: TableSpec, deltas_df: DataFrame) -> None:
    """Add ``deltas_df`` to the metrics of a summary table keyed by date. Dates left with no lines are dropped."""

    def merge_deltas(summary: Table, marks: Marks) -> None:
        date_col, *metric_cols = summary.schema.names
        combined_df = summary.read().unionByName(
            deltas_df.select(date_col, *metric_cols)
        )
        totals_df = combined_df.groupBy(date_col).agg(
            *(F.sum(name).alias(name) for name in metric_cols)
        )
        summary.rewrite(None, totals_df.filter("sale_lines > 0"), marks)

    batch.change(spec, merge_deltas)


def _compute_order_deltas(lines_df: DataFrame, order_days: Table) -> DataFrame:
    """Return the existing and incoming contributions of the orders in ``lines_df``, each with a ``sign``.

    The sign is 1 to add, -1 to retract and 0 for no change. Only the relevant partitions of ``order_days`` are read.
    """
    incoming_df = materialize(
        lines_df.groupBy(
            "sls_ord_num", EXTRACT_DATE, col("sls_order_dt").alias("order_date")
        ).agg(
            count("*").alias("sale_lines"),
            total("sls_quantity").alias("quantity"),
            total("sls_sales").alias("revenue"),
        )
    )
    order_keys_df = incoming_df.select("sls_ord_num").dropna()
    existing_df = order_days.read_parts(order_days.count_by_part(order_keys_df)).join(
        order_keys_df, "sls_ord_num", "left_semi"
    )
    contributions_df = incoming_df.withColumn("is_new", lit(True)).unionByName(
        existing_df.withColumn("is_new", lit(False))
    )
    order_window = Window.partitionBy("sls_ord_num")
    stored_extract_date = when(~col("is_new"), col(EXTRACT_DATE))
    should_count = isnull("sls_ord_num") | (
        col(EXTRACT_DATE) == F.max(EXTRACT_DATE).over(order_window)
    )
    already_counted = coalesce(
        stored_extract_date == F.max(stored_extract_date).over(order_window), lit(False)
    )
    return contributions_df.withColumn(
        "sign", should_count.cast("int") - already_counted.cast("int")
    )


def track_daily_revenue(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain line count, quantity and revenue per order date, counting only the latest version of each order."""
    warehouse = open_warehouse(spark, warehouse)
    summary = warehouse.table(DAILY_REVENUE)
    order_days = warehouse.table(ORDER_DAYS)

    def process_batch(batch: MicroBatch) -> None:
        # The order table is written last, so a retried micro-batch computes the same deltas.
        if not batch.is_new_to(ORDER_DAYS):
            return
        contributions_df = materialize(_compute_order_deltas(batch.rows, order_days))
        deltas_df = contributions_df.withColumns(
            {name: col("sign") * col(name) for name in _METRIC_COLUMNS.names}
        )
        _add_to_summary(batch, DAILY_REVENUE, deltas_df)
        batch.append(
            ORDER_DAYS, contributions_df.filter("sign = 1 AND sls_ord_num IS NOT NULL")
        )

    cleaned_df = clean_sales(stream_feed(spark, source, SALES, files_per_batch))
    projected_df = cleaned_df.select(
        "sls_ord_num", EXTRACT_DATE, "sls_order_dt", "sls_quantity", "sls_sales"
    )
    process_available_batches(projected_df, warehouse, "daily_revenue", process_batch)
    return summary.read()


def count_violations(
    lines_df: DataFrame, customers_df: DataFrame, late_after_days: int
) -> DataFrame:
    """Count raw feed lines and violations of each data quality rule, per extract and customer."""
    age_days = datediff(EXTRACT_DATE, decode_int_date(col("sls_order_dt")))
    counts_df = lines_df.groupBy(EXTRACT_DATE, "sls_cust_id").agg(
        count("*").alias("sale_lines"),
        count_if(rules.has_bad_date()).alias("bad_date_lines"),
        count_if(rules.has_bad_amounts()).alias("bad_amount_lines"),
        count_if(age_days > late_after_days).alias("late_lines"),
    )
    joined_df = counts_df.join(
        customers_df.select("cst_id"), col("sls_cust_id") == col("cst_id"), "left"
    )
    return joined_df.withColumn(
        "unknown_customer_lines", expr("if(sls_cust_id <=> cst_id, 0, sale_lines)")
    )


def monitor_quality(
    spark: SparkSession,
    source: str,
    warehouse: Target = None,
    files_per_batch: int | None = None,
    late_after_days: int = 14,
) -> DataFrame:
    """Maintain per-extract counts of lines that arrive late or have bad dates, bad amounts or unknown customers."""
    warehouse = open_warehouse(spark, warehouse)
    summary = warehouse.table(EXTRACT_QUALITY)
    customers_df = open_base_layers(warehouse, source).silver[CUSTOMERS]

    def process_batch(batch: MicroBatch) -> None:
        _add_to_summary(
            batch,
            EXTRACT_QUALITY,
            count_violations(batch.rows, customers_df, late_after_days),
        )

    process_available_batches(
        stream_feed(spark, source, SALES, files_per_batch),
        warehouse,
        "extract_quality",
        process_batch,
    )
    return summary.read()
