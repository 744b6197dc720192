"""A warehouse directory with a subdirectory per layer and table, optionally registered in the Spark catalog."""

from __future__ import annotations

import re
import time
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.frames import Layer, LazyLayer
from starmill.schemas import TableSpec
from starmill.storage import filesystem
from starmill.storage.audit import AuditLog, Batch
from starmill.storage.scratch import scratch_path
from starmill.storage.table import Table, Version


def _sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


class Warehouse:
    """The tables and audit log under ``location``, which defaults to a new scratch directory.

    If ``catalog_prefix`` is set (it may be empty), every table is also kept in sync in the Spark catalog
    as ``<prefix><layer>.<table>`` for SQL access.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        catalog_prefix: str | None = None,
    ):
        if catalog_prefix and not re.fullmatch(r"\w+", catalog_prefix, re.ASCII):
            raise ValueError(f"not a valid start of a schema name: {catalog_prefix!r}")
        self.spark = spark
        self.location = filesystem.qualify_path(
            spark, str(location or scratch_path(spark, "warehouse"))
        )
        self.catalog_prefix = catalog_prefix
        self.audit = AuditLog(spark, f"{self.location}/_audit")

    def table(self, spec: TableSpec) -> Table:
        """Return the table described by ``spec``."""
        on_publish = (
            None if self.catalog_prefix is None else partial(self._register, spec)
        )
        return Table(self.spark, self._folder(spec), spec, on_publish)

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current version of a table, raising if it has not been loaded."""
        table = self.table(spec)
        version = table.current()
        if not version.number:
            raise FileNotFoundError(
                f"{spec.layer}.{spec.name} has not been loaded into {self.location}"
            )
        return table.read(version.paths)

    def layer(self, specs: Mapping[str, TableSpec]) -> Layer:
        """Return a layer's tables, keyed by name."""
        return LazyLayer(specs, lambda name: self.read(specs[name]))

    def has_layer(self, specs: Mapping[str, TableSpec]) -> bool:
        """Return whether all tables in a layer have been loaded."""
        return all(self.table(spec).exists() for spec in specs.values())

    @contextmanager
    def audited(self, spec: TableSpec, batch: Batch) -> Iterator[Table]:
        """Yield the table for ``spec`` and record an audit event if the enclosed block modifies it or fails."""
        table = self.table(spec)
        start_time = time.monotonic()
        start_version_number = table.current().number
        try:
            yield table
        except Exception as error:
            self.audit.record(
                batch, spec.layer, spec.name, time.monotonic() - start_time, error=error
            )
            raise
        end_version = table.current()
        if end_version.number > start_version_number:
            self.audit.record(
                batch,
                spec.layer,
                spec.name,
                time.monotonic() - start_time,
                end_version.rows_written,
            )

    def schema_name(self, layer: str) -> str:
        """Return the catalog schema name for ``layer``, creating the schema if needed."""
        if self.catalog_prefix is None:
            raise ValueError("this warehouse was opened without a catalog prefix")
        name = f"{self.catalog_prefix}{layer}"
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {_sql_string_literal(f'{self.location}/{layer}')}"
        )
        return name

    def tables(self) -> Iterator[TableSpec]:
        """Yield a spec for each stored table, using the schema of its latest version."""
        for layer in filesystem.list_names(self.spark, f"{self.location}/[a-z]*"):
            for name in filesystem.list_names(
                self.spark, f"{self.location}/{layer}/[a-z]*"
            ):
                version = self.table(TableSpec(layer, name, StructType())).current()
                if version.number:
                    schema = StructType.fromDDL(version.columns)
                    yield TableSpec(
                        layer,
                        name,
                        schema,
                        tuple(version.sorted_by),
                        version.partitioned_by,
                    )

    def register_tables(self, specs: Iterable[TableSpec] | None = None) -> None:
        """Register tables (all by default) in the catalog. Required for sessions without a persistent metastore."""
        for spec in specs or self.tables():
            self._register(spec, self.table(spec).current())

    def _folder(self, spec: TableSpec) -> str:
        return f"{self.location}/{spec.layer}/{spec.name}"

    def _register(self, spec: TableSpec, version: Version) -> None:
        """Create or update an external catalog table to point at the files of ``version``."""
        spark = self.spark
        table_name = f"{self.schema_name(spec.layer)}.{spec.name}"
        path_glob = (
            version.paths[0]
            if len(version.paths) == 1
            else "{" + ",".join(version.paths) + "}"
        )
        location_clause = (
            f"LOCATION {_sql_string_literal(f'{self._folder(spec)}/{path_glob}')}"
        )
        if not spark.catalog.tableExists(table_name):
            storage_clause = (
                f"USING parquet OPTIONS (recursiveFileLookup true) {location_clause}"
            )
            spark.sql(f"CREATE TABLE {table_name} ({version.columns}) {storage_clause}")
            return
        spark.sql(f"ALTER TABLE {table_name} SET {location_clause}")
        existing_cols = spark.table(table_name).columns
        for column in spec.schema:
            if column.name not in existing_cols:
                spark.sql(
                    f"ALTER TABLE {table_name} ADD COLUMN {column.name} {column.dataType.simpleString()}"
                )


# A job's write target: a warehouse, its location, or None for a temporary warehouse.
Target = Warehouse | str | None


def open_warehouse(spark: SparkSession, warehouse: Target) -> Warehouse:
    """Return the given warehouse, open the one at that location, or create one in scratch space if None."""
    return (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )
