"""Ingest sales files as they land."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental.sales import to_silver_lines
from starmill.plans.bronze import MAX_BAD_LINES, FileIngestion
from starmill.schemas import BRONZE, FILE_AUDIT, QUARANTINE, SALES, SALES_WITH_LINEAGE
from starmill.session import run_concurrently
from starmill.sources.deliveries import Delivery, stream_delivery
from starmill.storage.audit import Batch
from starmill.storage.marks import InconsistentTablesError
from starmill.storage.scratch import materialize
from starmill.storage.warehouse import Target, open_warehouse
from starmill.streaming.runner import (
    MicroBatch,
    process_available_batches,
    versioned_stream_name,
    stream_progress_key,
)

_STREAM = "sales_files"


def ingest_sales_files(
    spark: SparkSession,
    delivery: str,
    warehouse: Target = None,
    batch: Batch | None = None,
    files_per_batch: int | None = None,
    max_bad_lines: int = MAX_BAD_LINES,
) -> DataFrame:
    """Append each new sales file exactly once to bronze and, after cleaning, to silver. Return the silver table.

    Files are validated as in a full load and produce the same quarantine and file audit rows. A file is
    skipped if a full load or an earlier run has already recorded its name in the file audit.
    """
    warehouse, batch = open_warehouse(spark, warehouse), batch or Batch()
    stream_name = versioned_stream_name(_STREAM, warehouse.table(BRONZE[SALES]))
    silver_table = warehouse.table(SALES_WITH_LINEAGE)
    marks = silver_table.current().marks
    if any(
        key.startswith(stream_progress_key(_STREAM))
        and key != stream_progress_key(stream_name)
        for key in marks
    ):
        raise InconsistentTablesError(
            f"{silver_table.location} has files that were streamed before bronze was reloaded; run silver_load"
        )

    def ingest_batch(micro_batch: MicroBatch) -> None:
        ingestion = FileIngestion(
            Delivery(micro_batch.rows),
            [SALES],
            max_bad_lines,
            known=warehouse.table(FILE_AUDIT).read(),
        )
        raw_df = materialize(ingestion.rows(SALES))
        cleaned_df = to_silver_lines(raw_df, marks, batch)
        appends = [
            (BRONZE[SALES], raw_df),
            (SALES_WITH_LINEAGE, cleaned_df),
            (QUARANTINE, ingestion.quarantine()),
        ]
        run_concurrently(
            spark, (partial(micro_batch.append, *args) for args in appends)
        )
        # Commit the file audit last, so a retried micro-batch still treats the same files as new.
        micro_batch.append(FILE_AUDIT, ingestion.file_audit())

    process_available_batches(
        stream_delivery(spark, delivery, [SALES], files_per_batch),
        warehouse,
        stream_name,
        ingest_batch,
        batch=batch,
    )
    return silver_table.read().select(BRONZE[SALES].schema.names)
