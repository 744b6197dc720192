"""Pre-ingestion checks on delivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lower, regexp_replace

from starmill.frames import prepend_labels, union_all
from starmill.functions.text import map_codes_to_labels
from starmill.plans.bronze import MAX_BAD_LINES, FileIngestion, delivery_gaps
from starmill.schemas import FILE_LINES, SOURCE_SCHEMAS, TRIAL_FILE_LINES
from starmill.sources.deliveries import (
    Delivery,
    has_lines_table,
    find_skipped_files,
    read_delivery,
    read_stored_delivery,
)


def file_headers(spark: SparkSession, delivery: str) -> DataFrame:
    """Return each file's header, with ``passed`` set if it lists the table's columns in schema order.

    Columns are loaded by position, so swapping two of the same type would otherwise go undetected. The
    comparison ignores case, a byte order mark and a trailing carriage return.
    """
    tables_by_header = {
        ",".join(schema.names): [table] for table, schema in SOURCE_SCHEMAS.items()
    }
    return (
        read_delivery(spark, delivery)
        .headers()
        .select(
            "table_name",
            "file_name",
            regexp_replace("line_text", r"^\x{FEFF}|\r\z", "").alias("header"),
            map_codes_to_labels(col("table_name"), tables_by_header).alias("expected"),
        )
        .withColumn("passed", lower("header") == col("expected"))
    )


def find_delivery_gaps(
    spark: SparkSession, delivery: str, max_bad_lines: int = MAX_BAD_LINES
) -> DataFrame:
    """Return the source tables a delivery would leave empty and the files a load would skip.

    A directory of stored lines may contain both a regular and a trial delivery. Each is checked
    separately and labeled with its table name.
    """

    def find_gaps(name: str, files: Delivery, skipped_files_df: DataFrame) -> DataFrame:
        audit_df = FileIngestion(files, max_bad_lines=max_bad_lines).file_audit()
        return prepend_labels(delivery_gaps(audit_df, skipped_files_df), delivery=name)

    stored_tables = [
        name
        for name in (FILE_LINES, TRIAL_FILE_LINES)
        if has_lines_table(spark, delivery, name)
    ]
    if not stored_tables:
        return find_gaps(
            delivery,
            read_delivery(spark, delivery),
            find_skipped_files(spark, delivery),
        )
    return union_all(
        find_gaps(
            name,
            read_stored_delivery(spark, delivery, name),
            find_skipped_files(spark, delivery, name),
        )
        for name in stored_tables
    )
