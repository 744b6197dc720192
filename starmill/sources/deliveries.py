"""Read a delivery of text files.

A delivery is a directory containing either ``.csv`` files, plain or compressed, or a ``source_file_lines`` table in
which a transfer tool has staged those files line by line. Files are mapped to tables by a case-insensitive match on
their path: ``source_crm/cust_info.csv`` and ``crm/cust_info/monday.csv.gz`` both load into ``crm_cust_info``.
Other files are skipped without being opened.

Text files are read in place, one file block per task. A line's position within its task is therefore its position
within its block, which is enough to identify the header. Absolute line numbers are computed only for invalid lines.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    lower,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)

from starmill.schemas import FILE_LINES, FILE_LINES_SCHEMA, SOURCE_TABLES
from starmill.session import clone_session
from starmill.sources.tables import file_stream, read_table, stream_table, table_path
from starmill.storage import filesystem
from starmill.storage.scratch import materialize

FILE_KEY = ["table_name", "file_name"]

# Split lines on LF only; CR is preserved as part of the text.
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}
_TABLE_IN_PATH = rf"(?:^|_)({'|'.join(SOURCE_TABLES)})[._-]"
_READABLE_NAME = r"\.(?i:csv)(\.(gz|bz2|deflate|lz4|snappy|zst))?$"
# A very high file open cost stops Spark from packing multiple blocks into one task.
_ONE_BLOCK_PER_TASK = {
    "spark.sql.files.openCostInBytes": str(2**36),
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def has_lines_table(
    spark: SparkSession, folder: str, table_name: str = FILE_LINES
) -> bool:
    """Return whether ``folder`` contains the staged lines table ``table_name``."""
    return filesystem.exists(spark, table_path(folder, table_name))


def _relative_file_path(spark: SparkSession, folder: str) -> Column:
    """Return each row's source file path, relative to ``folder``."""
    uri_prefix = r"^[^/]*(?://[^/]*)?"
    depth = (
        re.sub(uri_prefix, "", filesystem.qualify_path(spark, folder))
        .rstrip("/")
        .count("/")
    )
    encoded_path = regexp_replace(
        "_metadata.file_path", f"{uri_prefix}(?:/[^/]+){{{depth}}}/", ""
    )
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def _infer_table_name(file_path: Column) -> Column:
    """Return a file's target table, or null if no table matches or the format is unsupported."""
    table = regexp_extract(
        replace(lower(file_path), lit("/"), lit("_")), _TABLE_IN_PATH, 1
    )
    return when(file_path.rlike(_READABLE_NAME) & (table != ""), table)


def _add_file_metadata(
    text_df: DataFrame, folder: str, tables: Collection[str]
) -> DataFrame:
    """Filter lines to ``tables`` and add file metadata. Spark prunes the other files before opening any."""
    file_path = _relative_file_path(text_df.sparkSession, folder)
    return text_df.filter(_infer_table_name(file_path).isin(*tables)).select(
        file_path.alias("file_name"),
        _infer_table_name(file_path).alias("table_name"),
        col("_metadata.file_block_start").alias("block"),
        col("value").alias("line_text"),
    )


class Delivery:
    """A set of complete files, read from a staged lines table or directly from text.

    ``lines`` has the columns of ``FILE_LINES_SCHEMA``. After the first block of a text file, ``line_no`` is null
    until ``numbered`` populates it.
    """

    def __init__(self, raw_df: DataFrame):
        self._is_text = "block" in raw_df.columns
        self.lines = self._arrived = raw_df
        if self._is_text:
            indexed_df = raw_df.withColumn(
                "place", monotonically_increasing_id() % 2**33 + 1
            )
            self.lines = indexed_df.withColumn(
                "line_no", when(col("block") == 0, col("place"))
            )

    def of(self, table: str) -> Delivery:
        """Filter the delivery to one table; files for other tables are not opened."""
        return Delivery(self._arrived.filter(col("table_name") == table))

    def headers(self) -> DataFrame:
        """Return the first line of each file."""
        return self.lines.filter("line_no = 1")

    @cached_property
    def _blocks(self) -> DataFrame:
        multi_block_error = raise_error(
            "a task has read more than one block, so headers cannot be told from data"
        )
        line_count = when(F.min("place") == 1, count("*")).otherwise(multi_block_error)
        return materialize(
            self.lines.groupBy(*FILE_KEY, "block").agg(line_count.alias("lines"))
        )

    def files(self) -> DataFrame:
        """Return each file's ``table_name``, ``file_name`` and ``data_lines`` count."""
        if self._is_text:
            return self._blocks.groupBy(FILE_KEY).agg(
                (F.sum("lines") - 1).alias("data_lines")
            )
        return self.lines.groupBy(FILE_KEY).agg(
            count_if(col("line_no") != 1).alias("data_lines")
        )

    def numbered(self, lines_df: DataFrame) -> DataFrame:
        """Populate ``line_no`` for a subset of ``lines``."""
        if not self._is_text:
            return lines_df
        offset = F.sum("lines").over(
            Window.partitionBy(FILE_KEY).orderBy("block")
        ) - col("lines")
        # Skew is bounded: each block was read by one task, so one task can also join it.
        joined_df = lines_df.join(
            self._blocks.select(*FILE_KEY, "block", offset.alias("before")),
            [*FILE_KEY, "block"],
        )
        return joined_df.withColumn("line_no", col("before") + col("place")).drop(
            "block", "place", "before"
        )


def read_delivery(
    spark: SparkSession, folder: str, tables: Collection[str] = SOURCE_TABLES
) -> Delivery:
    """Read the files for ``tables`` from ``folder``."""
    if has_lines_table(spark, folder):
        return read_stored_delivery(spark, folder, FILE_LINES, tables)
    reader = clone_session(spark, _ONE_BLOCK_PER_TASK).read.options(**_TEXT_OPTIONS)
    return Delivery(_add_file_metadata(reader.text(folder), folder, tables))


def read_stored_delivery(
    spark: SparkSession,
    folder: str,
    lines_table: str,
    tables: Collection[str] = SOURCE_TABLES,
) -> Delivery:
    """Read the files for ``tables`` that are staged in ``lines_table``."""
    return Delivery(
        read_table(spark, folder, lines_table, FILE_LINES_SCHEMA).filter(
            col("table_name").isin(*tables)
        )
    )


def find_skipped_files(
    spark: SparkSession, folder: str, lines_table: str = FILE_LINES
) -> DataFrame:
    """List files that map to no source table, in ``Delivery.files`` format. Unstaged files report only their name."""
    if has_lines_table(spark, folder, lines_table):
        lines_df = read_table(spark, folder, lines_table, FILE_LINES_SCHEMA)
        return Delivery(
            lines_df.filter(~col("table_name").isin(*SOURCE_TABLES))
        ).files()
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )
    file_names_df = files_df.select(
        _relative_file_path(spark, folder).alias("file_name")
    )
    skipped_df = file_names_df.filter(_infer_table_name(col("file_name")).isNull())
    return skipped_df.selectExpr(
        "string(NULL) AS table_name", "file_name", "bigint(NULL) AS data_lines"
    )


def stream_delivery(
    spark: SparkSession,
    folder: str,
    tables: Collection[str],
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files for ``tables`` as they land in ``folder``; each micro-batch forms a ``Delivery``.

    Files must land atomically. For staged lines, a file's lines must arrive in one Parquet file or between two runs.
    """
    if has_lines_table(spark, folder):
        lines_df = stream_table(
            spark, folder, FILE_LINES, FILE_LINES_SCHEMA, files_per_batch
        )
        return lines_df.filter(col("table_name").isin(*tables))
    reader = file_stream(
        clone_session(spark, _ONE_BLOCK_PER_TASK), "value string", files_per_batch
    )
    return _add_file_metadata(
        reader.options(**_TEXT_OPTIONS).text(folder), folder, tables
    )
