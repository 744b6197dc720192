"""A versioned Parquet table with atomic commits.

New rows are always written to a new directory. A small numbered manifest then lists the directories that make
up the table, so a failed write leaves the table unchanged and concurrent readers are unaffected. The manifest also
stores commit metadata (``marks``), such as the last batch or extract applied, keeping it consistent with the
data. A table may be partitioned, for example by month, and each partition overwritten independently; an unpartitioned
table is treated as partition 0. This module never deletes files. Only one writer per table is supported at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructField

from starmill.operators.hot_keys import has_small_inputs
from starmill.schemas import TableSpec
from starmill.session import sortable_splits
from starmill.storage import filesystem

Marks = Mapping[str, Any]

_DATA_FOLDER = "data-"
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class Version:
    """A table snapshot. ``paths`` are relative to the table location, and ``load`` counts the full loads so far."""

    number: int = 0
    paths: list[str] = field(default_factory=list)
    marks: dict[str, Any] = field(default_factory=dict)
    columns: str = ""
    sorted_by: list[str] = field(default_factory=list)
    partitioned_by: str = ""
    load: int = 0
    rows_written: int = 0

    def known_rows(self) -> int | None:
        """Return the table's row count if all rows come from the last write, otherwise None."""
        return self.rows_written if len(self.paths) == 1 else None


def _cast_to_declared_type(column: StructField) -> str:
    not_null_expr = (
        f"coalesce({column.name}, raise_error('{column.name} must not be null'))"
    )
    return f"CAST({column.name if column.nullable else not_null_expr} AS {column.dataType.simpleString()}) AS {column.name}"


def part_of(folder: str) -> int:
    """Parse the partition value from a path returned by ``Table.folders``."""
    return int(folder.partition(f"/{PARTITION_COLUMN}=")[2] or 0)


class Table:
    """A stored table with a declared schema; ``on_publish`` is called with each new version."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec,
        on_publish: Callable[[Version], None] | None = None,
    ):
        self.spark = spark
        self.location = location
        self.spec = spec
        self.schema = spec.schema
        self._on_publish = on_publish

    def current(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written."""
        manifest = filesystem.read_last_record(self.spark, f"{self.location}/_versions")
        return (
            Version(**manifest)
            if manifest
            else Version(partitioned_by=self.spec.partitioned_by)
        )

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.current().number > 0

    def read(self, paths: Sequence[str] | None = None) -> DataFrame:
        """Read the latest version, or only ``paths`` if given."""
        paths = self.current().paths if paths is None else paths
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*(f"{self.location}/{path}" for path in paths))

    def _part_folders(self, path: str) -> list[str]:
        return [
            f"{path}/{name}"
            for name in filesystem.list_names(
                self.spark, f"{self.location}/{path}/{PARTITION_COLUMN}=*"
            )
        ]

    def folders(self) -> list[str]:
        """List the latest version's data directories, each containing rows from a single partition."""
        version = self.current()
        if not version.partitioned_by:
            return version.paths
        return [
            folder
            for path in version.paths
            for folder in ([path] if "/" in path else self._part_folders(path))
        ]

    def read_parts(self, partitions: Collection[int]) -> DataFrame:
        """Read the given partitions without listing files in the others."""
        return self.read(
            [folder for folder in self.folders() if part_of(folder) in partitions]
        )

    def part(self) -> Column:
        """Return the partition expression, aliased as ``PARTITION_COLUMN``."""
        return expr(self.current().partitioned_by or "0").alias(PARTITION_COLUMN)

    def count_by_part(self, df: DataFrame) -> dict[int, int]:
        """Count the rows of ``df`` by target partition."""
        return dict(df.select(self.part()).groupBy(PARTITION_COLUMN).count().collect())

    def _stage(self, df: DataFrame, base_version: Version) -> Version:
        """Write the declared columns of ``df`` to a new directory and return a version adding it to ``base_version``."""
        output_df = df.selectExpr(*map(_cast_to_declared_type, self.schema))
        sort_cols = list(self.spec.sorted_by)
        partition_cols = [PARTITION_COLUMN] if base_version.partitioned_by else []
        if partition_cols:
            output_df = output_df.withColumn(
                PARTITION_COLUMN, expr(base_version.partitioned_by)
            )
            if has_small_inputs(df):
                # Repartition so that a single task does not write every partition sequentially.
                output_df = output_df.repartition(
                    self.spark.sparkContext.defaultParallelism, PARTITION_COLUMN
                )
        path = f"{_DATA_FOLDER}{uuid4().hex}"
        observation = Observation()
        output_df = output_df.observe(observation, count("*").alias("rows"))
        if partition_cols or sort_cols:
            output_df = output_df.sortWithinPartitions(partition_cols + sort_cols)
        with (
            sortable_splits(self.spark)
            if partition_cols or sort_cols
            else nullcontext()
        ):
            output_df.write.parquet(
                f"{self.location}/{path}", partitionBy=partition_cols or None
            )
        return replace(
            base_version,
            number=base_version.number + 1,
            paths=[*base_version.paths, path],
            columns=", ".join(
                f"{column.name} {column.dataType.simpleString()}"
                for column in self.schema
            ),
            sorted_by=sort_cols,
            rows_written=observation.get["rows"],
        )

    def stage_load(self, df: DataFrame, marks: Marks | None = None) -> Version:
        """Stage ``df`` as a full load and return the unpublished version, which replaces all rows and metadata."""
        current_version = self.current()
        empty_version = Version(
            current_version.number,
            marks=dict(marks or {}),
            partitioned_by=self.spec.partitioned_by,
        )
        return self._stage(df, replace(empty_version, load=current_version.load + 1))

    def publish(self, version: Version) -> None:
        """Commit a staged version. Fails if another version has been committed since it was staged."""
        filesystem.write_record(
            self.spark,
            f"{self.location}/_versions/{version.number:010d}.json",
            asdict(version),
        )
        if self._on_publish:
            self._on_publish(version)

    def replace(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Overwrite all rows and commit metadata, and return the written rows."""
        version = self.stage_load(df, marks)
        self.publish(version)
        return self.read(version.paths)

    def append(self, df: DataFrame, marks: Marks | None = None) -> DataFrame:
        """Append ``df``, merge ``marks`` into the existing commit metadata, and return the appended rows."""
        return self.rewrite([], df, marks)

    def rewrite(
        self,
        partitions: Collection[int] | None,
        df: DataFrame,
        marks: Marks | None = None,
    ) -> DataFrame:
        """Overwrite ``partitions`` (all if None) with ``df`` and return the new rows. Keep other files and metadata."""
        current_version = self.current()
        retained_paths = [] if partitions is None else current_version.paths
        if partitions:
            retained_paths = [
                folder for folder in self.folders() if part_of(folder) not in partitions
            ]
        version = self._stage(
            df,
            replace(
                current_version,
                paths=retained_paths,
                marks={**current_version.marks, **(marks or {})},
            ),
        )
        self.publish(version)
        return self.read(version.paths[-1:])

    def compact(self) -> None:
        """Compact the small files produced by merges and streams into fewer, larger files."""
        partition_cols = [PARTITION_COLUMN] if self.current().partitioned_by else []
        self.rewrite(
            None,
            self.read().select("*", self.part()).hint("rebalance", *partition_cols),
        )

    def unused_folders(self) -> list[str]:
        """List directories left by superseded versions and incomplete writes, for a retention job to delete."""
        active_paths = set(self.current().paths)
        partially_active_dirs = {
            path.partition("/")[0] for path in active_paths
        } - active_paths
        candidate_dirs = (
            set(filesystem.list_names(self.spark, f"{self.location}/{_DATA_FOLDER}*"))
            - partially_active_dirs
        )
        candidate_dirs.update(*map(self._part_folders, partially_active_dirs))
        return [
            f"{self.location}/{folder}"
            for folder in sorted(candidate_dirs - active_paths)
        ]
