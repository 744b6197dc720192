"""Bronze ingestion: split delivered lines into valid rows and quarantined lines, with an audit record per file."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    format_string,
    isnotnull,
    lit,
    struct,
    when,
)

from starmill.functions.numbers import total
from starmill.operators.joins import balanced_join, lookup
from starmill.schemas import DELIVERY_GAPS, SOURCE_SCHEMAS, SOURCE_TABLES
from starmill.session import run_concurrently
from starmill.sources import delimited
from starmill.sources.deliveries import FILE_KEY, Delivery
from starmill.storage.scratch import materialize, materialize_with_count

# A file with more bad lines than this is treated as corrupt, and none of its rows are loaded.
MAX_BAD_LINES = 10


class FileIngestion:
    """Ingestion of the files in ``delivery`` for ``tables``, skipping those already listed in ``known``.

    The constructor eagerly validates every line and materializes the bad ones.
    """

    def __init__(
        self,
        delivery: Delivery,
        tables: Sequence[str] = SOURCE_TABLES,
        max_bad_lines: int = MAX_BAD_LINES,
        known: DataFrame | None = None,
    ):
        self._delivery = delivery
        self._max_bad_lines = max_bad_lines
        bad_df = delimited.find_bad_lines(
            delivery.lines, {table: SOURCE_SCHEMAS[table] for table in tables}
        )
        bad_df, self._files = run_concurrently(
            bad_df.sparkSession,
            [partial(materialize, bad_df.hint("rebalance")), delivery.files],
        )
        self._bad_lines = delivery.numbered(bad_df)
        self._flawed_files = self._bad_lines.groupBy(FILE_KEY).agg(
            count("*").alias("bad_lines"),
            F.min(struct("line_no", "reason")).alias("first_bad"),
        )
        failed_files = self._flawed_files.filter(col("bad_lines") > max_bad_lines)
        rejected_files = failed_files.select(*FILE_KEY, lit(True).alias("is_new"))
        if known is not None:
            duplicate_files = self._files.join(known, FILE_KEY, "left_semi").select(
                *FILE_KEY, lit(False).alias("is_new")
            )
            rejected_files = (
                rejected_files.union(duplicate_files)
                .groupBy(FILE_KEY)
                .agg(bool_and("is_new").alias("is_new"))
            )
            self._files = self._files.join(known, FILE_KEY, "left_anti")
        # Materialize so Spark knows the list is small and can apply it without shuffling the valid rows.
        self._refused_files, self._refusals = materialize_with_count(rejected_files)

    def rows(self, table: str) -> DataFrame:
        """Return the typed rows for ``table``, excluding failed and already known files."""
        parsed = delimited.parse_valid_lines(
            self._delivery.of(table).lines, table, SOURCE_SCHEMAS[table]
        )
        if not self._refusals:
            return parsed
        rejected_files = self._refused_files.filter(col("table_name") == table).select(
            "file_name"
        )
        return balanced_join(parsed, rejected_files, "file_name", "left_anti").select(
            parsed.columns
        )

    def quarantine(self) -> DataFrame:
        """Return each bad line in the new files with its location, rejection reason and ``file_failed`` flag."""
        file_key = struct(*FILE_KEY).alias("file")
        flagged = lookup(
            self._bad_lines.select("*", file_key),
            {"file": self._refused_files.select(file_key, "is_new")},
        )
        new_bad_lines = flagged.filter("is_new IS NOT false")
        return new_bad_lines.withColumn("file_failed", isnotnull("is_new")).drop(
            "file", "is_new"
        )

    def file_audit(self) -> DataFrame:
        """Return the counts, status and any error for each new file, including files with no data lines."""
        is_failed = col("bad_lines") > self._max_bad_lines
        error_format = (
            f"%d bad lines, {self._max_bad_lines} allowed; the first is line %d (%s)"
        )
        audit_columns = {
            "rows_loaded": when(is_failed, 0).otherwise(
                col("data_lines") - col("bad_lines")
            ),
            "status": when(is_failed, "failed").otherwise("loaded"),
            "error": when(
                is_failed,
                format_string(
                    error_format, "bad_lines", "first_bad.line_no", "first_bad.reason"
                ),
            ),
        }
        file_counts = self._files.join(self._flawed_files, FILE_KEY, "left").fillna(
            {"bad_lines": 0}
        )
        return file_counts.withColumns(audit_columns).drop("first_bad")


def delivery_gaps(file_audit: DataFrame, skipped_files: DataFrame) -> DataFrame:
    """Report source tables with no file ('no_file') or no loaded rows ('no_rows'), and skipped files ('passed_over')."""
    expected_tables = file_audit.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(SOURCE_TABLES)))
    )
    files = file_audit.unionByName(
        expected_tables.toDF("table_name"), allowMissingColumns=True
    )
    table_stats = files.groupBy("table_name").agg(
        when(count("file_name") == 0, "no_file").otherwise("no_rows").alias("finding"),
        total("data_lines").alias("data_lines"),
        total("rows_loaded").alias("rows_loaded"),
    )
    skipped_findings = skipped_files.withColumn("finding", lit("passed_over"))
    findings = table_stats.filter("rows_loaded = 0").unionByName(
        skipped_findings, allowMissingColumns=True
    )
    return findings.select(DELIVERY_GAPS.schema.names)
