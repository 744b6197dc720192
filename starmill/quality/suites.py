"""Run each layer's pass/fail checks and store the results per batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starmill.frames import prepend_labels
from starmill.loads.batch import BatchLoad
from starmill.loads.gold import write_gold
from starmill.plans.layers import Layers, Source, open_layers, read_gold_layer
from starmill.plans.silver import add_load_timestamp
from starmill.quality.findings import count_findings
from starmill.quality.star import star_violations
from starmill.schemas import BOOLEAN, LONG, TEXT, TIMESTAMP, TableSpec, columns
from starmill.storage.audit import Batch
from starmill.storage.table import Table
from starmill.storage.warehouse import Target, open_warehouse

_RUN_COLUMNS = columns(batch_id=TEXT, dwh_load_date=TIMESTAMP, check_name=TEXT)
SILVER_CHECKS = TableSpec(
    "quality", "silver_checks", columns(_RUN_COLUMNS, findings=LONG, passed=BOOLEAN)
)
GOLD_CHECKS = TableSpec(
    "quality",
    "gold_checks",
    columns(_RUN_COLUMNS, rows_checked=LONG, violations=LONG, passed=BOOLEAN),
)


def _save_check_results(table: Table, results_df: DataFrame, batch: Batch) -> DataFrame:
    """Save and return the batch's check results, replacing any from a previous attempt of the same batch."""
    is_current_batch = col("batch_id") == batch.id
    history_df = (
        table.read()
        .filter(~is_current_batch)
        .unionByName(
            add_load_timestamp(
                prepend_labels(results_df, batch_id=batch.id), batch.time
            )
        )
    )
    return table.replace(history_df).filter(is_current_batch).select(results_df.columns)


def run_silver_checks(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Run thirteen checks on bronze and silver in one pass per table, then save and return one result per check.

    Checks that cover both layers count only the findings that remain after cleaning.
    """
    batch = batch or Batch()
    findings_df = count_findings(open_layers(spark, source, batch.as_of), batch.as_of)
    results_df = findings_df.withColumn("passed", col("findings") == 0)
    return _save_check_results(
        open_warehouse(spark, warehouse).table(SILVER_CHECKS), results_df, batch
    )


def run_gold_checks(
    spark: SparkSession,
    source: Source,
    warehouse: Target = None,
    batch: Batch | None = None,
) -> DataFrame:
    """Run eight checks on the published star schema, then save and return the results.

    If ``source`` has no gold tables yet, they are first published to ``warehouse``.
    """
    batch = batch or Batch()
    warehouse = open_warehouse(spark, warehouse)
    layers = open_layers(spark, source, batch.as_of)
    if not layers.gold_is_stored:
        write_gold(BatchLoad(warehouse, batch), layers)
        layers = Layers(
            layers.bronze, layers.silver, read_gold_layer(warehouse), home=layers.home
        )
    results_df = star_violations(layers).withColumn("passed", col("violations") == 0)
    return _save_check_results(warehouse.table(GOLD_CHECKS), results_df, batch)
