"""Readers for typed source data, stored as one ``<name>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from starmill.frames import Layer, LazyLayer
from starmill.schemas import FEED_SCHEMAS, FEEDS, SOURCE_SCHEMAS
from starmill.storage import filesystem


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType
) -> DataFrame:
    """Read a table with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_source_tables(spark: SparkSession, folder: str) -> Layer:
    """Read the six source tables in ``folder`` as the bronze layer."""
    return LazyLayer(
        SOURCE_SCHEMAS,
        lambda name: read_table(spark, folder, name, SOURCE_SCHEMAS[name]),
    )


def read_feed(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read all extracts delivered so far for a CRM table."""
    return read_table(spark, folder, FEEDS[table], FEED_SCHEMAS[table])


def file_stream(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader that processes each new file once, up to ``files_per_batch`` per micro-batch."""
    # The default maxFileAge would skip files more than a week older than the newest one.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's rows as Parquet files are added to its directory."""
    path = table_path(folder, name)
    if filesystem.is_file(spark, path):
        # File streams require a directory or a glob, so express a single file as a glob.
        path = table_path(folder, f"{{{name}}}")
    return file_stream(spark, schema, files_per_batch).parquet(path)


def stream_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the extracts for a CRM table."""
    return stream_table(
        spark, folder, FEEDS[table], FEED_SCHEMAS[table], files_per_batch
    )
