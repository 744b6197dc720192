"""Run a streaming query so that each micro-batch is committed to each table exactly once."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.schemas import TableSpec
from starmill.storage.audit import Batch
from starmill.storage.scratch import scratch_scope
from starmill.storage.table import Marks, Table
from starmill.storage.warehouse import Warehouse


@dataclass(frozen=True)
class MicroBatch:
    """One micro-batch of a stream. After a restart, Spark replays an incomplete micro-batch with the same rows."""

    warehouse: Warehouse
    batch: Batch
    stream: str
    number: int
    rows: DataFrame

    def is_new_to(self, spec: TableSpec) -> bool:
        """Return whether this micro-batch has yet to be committed to the table."""
        return (
            self.warehouse.table(spec).current().marks.get(self.stream, -1)
            < self.number
        )

    def change(
        self, spec: TableSpec, write_fn: Callable[[Table, Marks], object]
    ) -> None:
        """Call ``write_fn`` to commit data with the progress metadata, unless the table already has this micro-batch."""
        if self.is_new_to(spec):
            with self.warehouse.audited(spec, self.batch) as table:
                write_fn(table, {self.stream: self.number})

    def append(self, spec: TableSpec, df: DataFrame) -> None:
        """Append ``df`` to a table, unless this micro-batch has already been committed to it."""
        self.change(spec, lambda table, marks: table.append(df, marks))


def stream_progress_key(stream_name: str) -> str:
    """Return the metadata key under which a table stores the stream's last committed micro-batch ID."""
    return f"stream:{stream_name}"


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    stream_name: str,
    batch_handler: Callable[[MicroBatch], None],
    mode: str = "append",
    batch: Batch | None = None,
) -> None:
    """Pass all unprocessed input to ``batch_handler``, checkpointing in the warehouse under ``stream_name``.

    Every write is audited, and each micro-batch's intermediate results are deleted when it ends.
    """
    batch = batch or Batch()

    def process_batch(df: DataFrame, micro_batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            batch_handler(
                MicroBatch(
                    warehouse,
                    batch,
                    stream_progress_key(stream_name),
                    micro_batch_id,
                    df,
                )
            )

    query = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .option("checkpointLocation", f"{warehouse.location}/_streams/{stream_name}")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def versioned_stream_name(base_name: str, table: Table) -> str:
    """Return a stream name that changes with each full load of ``table``, so overwritten data is reprocessed."""
    load_version = table.current().load
    return f"{base_name}-{load_version}" if load_version else base_name
