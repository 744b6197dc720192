"""Audit log of each batch's row counts, durations and errors."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.schemas import DOUBLE, LONG, TEXT, TIMESTAMP, columns
from starmill.storage import filesystem

log = logging.getLogger(__name__)

# Load and report results never depend on the system clock. They use this time unless one is provided.
DEFAULT_BATCH_TIME = datetime(2025, 6, 1)
DEFAULT_AS_OF = DEFAULT_BATCH_TIME.date()

AUDIT_SCHEMA = columns(
    batch_id=TEXT,
    batch_time=TIMESTAMP,
    layer=TEXT,
    table_name=TEXT,
    status=TEXT,
    finished_at=TIMESTAMP,
    seconds=DOUBLE,
    rows_written=LONG,
    error=TEXT,
)


@dataclass(frozen=True)
class Batch:
    """A single load. Its timestamp is written to every silver row and is the cutoff for future dates."""

    time: datetime = DEFAULT_BATCH_TIME
    id: str = field(default_factory=lambda: uuid4().hex)

    @property
    def as_of(self) -> date:
        return self.time.date()


class AuditLog:
    """An event log that writes each event to its own file immediately, so it survives a job crash."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._batches = f"{location}/batches"
        self._events = f"{location}/events"

    def begin(self, batch: Batch) -> None:
        """Record ``batch`` as the batch to resume after a restart."""
        last_record = filesystem.read_last_record(self.spark, self._batches)
        if last_record and last_record["id"] == batch.id:
            return
        record = {
            "number": last_record["number"] + 1 if last_record else 1,
            "id": batch.id,
            "time": batch.time.isoformat(),
        }
        filesystem.write_record(
            self.spark, f"{self._batches}/{record['number']:010d}.json", record
        )

    def last_batch(self) -> Batch | None:
        """Return the most recently started batch, whether or not it finished."""
        record = filesystem.read_last_record(self.spark, self._batches)
        return (
            Batch(datetime.fromisoformat(record["time"]), record["id"])
            if record
            else None
        )

    def record(
        self,
        batch: Batch,
        layer: str,
        table_name: str | None,
        elapsed_seconds: float,
        rows_written: int | None = None,
        error: BaseException | None = None,
    ) -> None:
        """Record the outcome of loading a table, or a whole layer if ``table_name`` is None."""
        event = {
            "batch_id": batch.id,
            "batch_time": batch.time.replace(tzinfo=None).isoformat(
                timespec="milliseconds"
            ),
            "layer": layer,
            "table_name": table_name,
            "status": "failed" if error else "loaded",
            "finished_at": datetime.now(timezone.utc)
            .replace(tzinfo=None)
            .isoformat(timespec="milliseconds"),
            "seconds": round(elapsed_seconds, 3),
            "rows_written": rows_written,
            "error": f"{type(error).__name__}: {error}" if error else None,
        }
        filesystem.write_record(self.spark, f"{self._events}/{uuid4().hex}.json", event)
        log.info(
            "%s %s %s in %.1f s",
            layer,
            table_name or "layer",
            event["status"],
            elapsed_seconds,
        )

    def read(self) -> DataFrame:
        """Read all recorded events."""
        paths = [self._events] if filesystem.exists(self.spark, self._events) else []
        return self.spark.read.schema(AUDIT_SCHEMA).format("json").load(paths)
