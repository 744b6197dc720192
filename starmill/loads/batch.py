"""Batch table writes that are timed, audited and safe to rerun after an interruption."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.schemas import TableSpec
from starmill.session import run_concurrently
from starmill.storage.audit import Batch
from starmill.storage.table import Marks, Version
from starmill.storage.warehouse import Warehouse

# DataFrames are passed as factories so that planning failures, such as a missing input, are also audited.
DataFrameFactory = Callable[[], DataFrame]
# Returns a row count that is available after the write without an extra Spark job, or None.
RowCounter = Callable[[], int | None]

# Table metadata key for the id of the batch that wrote the table.
_BATCH_KEY = "batch"


class LoadFailed(RuntimeError):
    """Raised when a write fails, leaving the table unchanged. The cause is chained and recorded in the audit log."""

    def __init__(self, spec: TableSpec, batch: Batch):
        super().__init__(f"could not load {spec.layer}.{spec.name} in batch {batch.id}")
        self.spec = spec
        self.batch = batch


@dataclass(frozen=True)
class StagedTable:
    """A table version that is fully written but not yet published."""

    spec: TableSpec
    version: Version
    seconds: float


class BatchLoad:
    """Stages, publishes and audits one batch's writes to a warehouse."""

    def __init__(self, warehouse: Warehouse, batch: Batch | None = None):
        self.warehouse = warehouse
        self.batch = batch or Batch()
        warehouse.audit.begin(self.batch)

    def is_done(self, *specs: TableSpec) -> bool:
        """Return whether this batch has already published all the given tables."""
        return all(
            self.warehouse.table(spec).current().marks.get(_BATCH_KEY) == self.batch.id
            for spec in specs
        )

    def write(
        self,
        spec: TableSpec,
        build_df: DataFrameFactory,
        one_row_per: DataFrameFactory | None = None,
        marks: Marks | None = None,
        tally: RowCounter | None = None,
    ) -> StagedTable:
        """Stage a new table version and validate its row count against ``one_row_per``, if given.

        If ``tally`` supplies the expected count, ``one_row_per`` is rescanned only when it fails to confirm the write.
        """
        table = self.warehouse.table(spec)
        start_time = time.monotonic()
        with self._failure_audited(spec):
            df = build_df()
            tasks = [
                lambda: table.stage_load(
                    df, {_BATCH_KEY: self.batch.id, **(marks or {})}
                )
            ]
            if one_row_per and not tally:
                tasks.append(lambda: one_row_per().count())
            version, *expected_counts = run_concurrently(self.warehouse.spark, tasks)
            # Spark drops observed metrics when a plan turns out to be empty, and retried tasks may double-count.
            if (
                one_row_per
                and tally
                and (not version.rows_written or tally() != version.rows_written)
            ):
                expected_counts = [one_row_per().count()]
            if expected_counts and version.rows_written != expected_counts[0]:
                raise ValueError(
                    f"{expected_counts[0]} rows went in, but {version.rows_written} came out"
                )
        return StagedTable(spec, version, time.monotonic() - start_time)

    def read(self, staged: StagedTable) -> DataFrame:
        """Read a staged version before it is published."""
        return self.warehouse.table(staged.spec).read(staged.version.paths)

    def publish(self, staged: StagedTable) -> None:
        """Publish a staged version as the table's current version."""
        spec = staged.spec
        with self._failure_audited(spec):
            self.warehouse.table(spec).publish(staged.version)
        self.warehouse.audit.record(
            self.batch,
            spec.layer,
            spec.name,
            staged.seconds,
            staged.version.rows_written,
        )

    def replace(
        self,
        spec: TableSpec,
        build_df: DataFrameFactory,
        one_row_per: DataFrameFactory | None = None,
        marks: Marks | None = None,
        tally: RowCounter | None = None,
    ) -> None:
        """Stage and publish a table, unless this batch has already published it."""
        if not self.is_done(spec):
            self.publish(self.write(spec, build_df, one_row_per, marks, tally))

    @contextmanager
    def layer(self, name: str) -> Iterator[None]:
        """Record a layer-level audit entry with the duration and outcome of the enclosed loads."""
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.warehouse.audit.record(
                self.batch, name, None, time.monotonic() - start_time, error=error
            )
            raise
        self.warehouse.audit.record(
            self.batch, name, None, time.monotonic() - start_time
        )

    @contextmanager
    def _failure_audited(self, spec: TableSpec) -> Iterator[None]:
        start_time = time.monotonic()
        try:
            yield
        except Exception as error:
            self.warehouse.audit.record(
                self.batch,
                spec.layer,
                spec.name,
                time.monotonic() - start_time,
                error=error,
            )
            raise LoadFailed(spec, self.batch) from error
