"""Direct file I/O from Spark tasks, on any shared filesystem that Arrow supports."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from starmill.storage import filesystem


def resolve_new_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of ``folder``. Raise if it already exists, to avoid overwriting data."""
    if filesystem.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already")
    return filesystem.qualify_path(spark, folder)


def task_file_name(file_idx: int, suffix: str) -> str:
    """Return a part file name for the current task. A retried task overwrites the files of its failed attempt."""
    return f"part-{TaskContext.get().partitionId():06d}-{file_idx:05d}{suffix}"


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe="/:@"))


class AtomicFileWriter:
    """Writes to a hidden temporary file in ``folder``, which is renamed once complete."""

    def __init__(self, folder: str):
        self._system, self._folder = _resolve_filesystem(folder)
        self._path = f"{self._folder}/.draft-{uuid4().hex}"

    def open(self) -> pa.NativeFile:
        """Open an output stream to the temporary file."""
        self._system.create_dir(self._folder)
        return self._system.open_output_stream(
            self._path, compression=None, buffer_size=1 << 20
        )

    def publish(self, name: str) -> None:
        """Rename the temporary file to ``name``. The stream must be closed first."""
        self._system.move(self._path, f"{self._folder}/{name}")


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Yield an output stream to a file that becomes visible at ``uri`` only after the write completes."""
    folder, _, name = uri.rpartition("/")
    writer = AtomicFileWriter(folder)
    with writer.open() as stream:
        yield stream
    writer.publish(name)


def open_stream(uri: str) -> pa.NativeFile:
    """Open a file for reading, decompressing it if its extension indicates a compression codec."""
    arrow_fs, path = _resolve_filesystem(uri)
    return arrow_fs.open_input_stream(path)
