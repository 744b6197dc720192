"""Load multiple layers in one batch.

To resume an interrupted load, rerun it with ``warehouse.audit.last_batch()``. Tables that the batch has
already published are skipped, and the remaining tables get the same load timestamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from starmill.frames import prepend_labels, union_all
from starmill.loads.batch import BatchLoad
from starmill.loads.bronze import write_bronze
from starmill.loads.gold import write_gold
from starmill.loads.silver import write_silver
from starmill.plans.bronze import MAX_BAD_LINES
from starmill.plans.layers import Source, open_layers
from starmill.quality.suites import run_gold_checks, run_silver_checks
from starmill.reports.revenue import revenue_by_market
from starmill.schemas import BRONZE, GOLD, SILVER
from starmill.session import run_concurrently
from starmill.storage.audit import Batch
from starmill.storage.warehouse import Target, open_warehouse


def refresh_warehouse(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Rebuild bronze, silver and gold from a delivery, run data quality checks and return revenue by market.

    Rejected files and failed checks are recorded in the warehouse but do not abort the refresh.
    """
    warehouse = open_warehouse(spark, warehouse)
    load = BatchLoad(warehouse, batch)
    write_bronze(load, delivery, max_bad_lines=max_bad_lines)
    write_silver(load, warehouse.layer(BRONZE))

    def build_and_check_gold() -> None:
        write_gold(load, open_layers(spark, warehouse))
        run_gold_checks(spark, warehouse, warehouse, load.batch)

    run_concurrently(
        spark,
        [
            build_and_check_gold,
            lambda: run_silver_checks(spark, warehouse, warehouse, load.batch),
        ],
    )
    return revenue_by_market(spark, warehouse)


def load_warehouse(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Load silver and gold from bronze tables.

    Returns each table's row count and its number of failed and successful writes across all attempts of the batch.
    """
    warehouse = open_warehouse(spark, warehouse)
    load = BatchLoad(warehouse, batch)
    write_silver(load, open_layers(spark, source).bronze)
    write_gold(load, open_layers(spark, warehouse))

    row_counts_df = union_all(
        prepend_labels(
            warehouse.read(spec).selectExpr("count(*) AS row_count"),
            layer=spec.layer,
            table_name=spec.name,
        )
        for spec in (*SILVER.values(), *GOLD.values())
    )
    attempts_df = (
        warehouse.audit.read()
        .filter(col("batch_id") == load.batch.id)
        .groupBy("layer", "table_name")
        .agg(
            count_if(col("status") == "failed").cast("int").alias("failures"),
            count_if(col("status") == "loaded").cast("int").alias("times_written"),
        )
    )
    return row_counts_df.join(attempts_df, ["layer", "table_name"], "left")
