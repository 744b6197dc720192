"""Helpers for directories and small JSON records on any Hadoop file system (HDFS, object stores, local disk)."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return ``location`` as an absolute path, including its scheme."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a regular file."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def list_names(spark: SparkSession, pattern: str) -> list[str]:
    """List the names of files and directories matching a glob pattern, in ascending order."""
    fs, path = _resolve(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(path) or ()]


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory in ``parent`` that is deleted when the application exits."""
    location = f"{parent.rstrip('/')}/{prefix}-{uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return location


@contextmanager
def passing_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a uniquely named temporary directory in ``parent`` and delete it when the context exits."""
    location = f"{parent}/{prefix}-{uuid4().hex}"
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)
    try:
        yield location
    finally:
        fs.delete(path, True)


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a small file atomically, so readers never see a partial write."""
    fs, target_path = _resolve(spark, location)
    _, temp_path = _resolve(
        spark, f"{location.rpartition('/')[0]}/.draft-{uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{location} was written by another job in the meantime")


def write_record(spark: SparkSession, location: str, record: dict[str, Any]) -> None:
    """Write a JSON record atomically using ``write_bytes``."""
    write_bytes(spark, location, json.dumps(record).encode())


def read_last_record(spark: SparkSession, folder: str) -> dict[str, Any] | None:
    """Read the JSON file in ``folder`` whose name sorts last, or return None if there is none."""
    fs, pattern = _resolve(spark, f"{folder}/*.json")
    statuses = fs.globStatus(pattern)
    if not statuses:
        return None
    stream = fs.open(statuses[len(statuses) - 1].getPath())
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
