"""Helpers for running NumPy code inside Spark tasks, on Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from threading import Lock
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmill
from starmill.session import shuffle_partitions
from starmill.storage import filesystem
from starmill.storage.scratch import application_scratch_path

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Text is processed in slices of this size to keep temporary arrays small. A longer text gets its own slice.
SLICE_BYTES = 4 << 20
# In languages written without spaces a "word" can be a whole paragraph, and caching those would exhaust memory.
MAX_CACHED_WORD_LENGTH = 48

_shipped: set[str] = set()
_ship_library_lock = Lock()


def _ship_library(spark: SparkSession) -> None:
    """Distribute this package so executors can import it, even if it is installed only on the submitting host."""
    package_dir = Path(starmill.__file__).parent
    with _ship_library_lock:
        if spark.sparkContext.applicationId in _shipped or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        # The archive must last for the whole application, since a replacement executor may fetch it at any time.
        zip_path = f"{application_scratch_path(spark, 'library')}.zip"
        filesystem.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(filesystem.qualify_path(spark, zip_path))
        _shipped.add(spark.sparkContext.applicationId)


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, dropping rows with a null id and replacing null text with an empty string."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose ``sizes`` sum to at most ``limit``. An oversized item gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def _text_slices(texts: pa.Array) -> Iterator[slice]:
    return bounded_slices(pc.binary_length(texts).to_numpy(), SLICE_BYTES)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of non-null string or binary values, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap the slices of ``data`` between consecutive ``bounds`` as an Arrow binary array, without copying them."""
    offsets = pa.py_buffer(np.asarray(bounds, np.int64) * data.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )
    return values.cast(pa.binary())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], output_schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's non-empty batches. It must yield columns matching ``output_schema``."""
    _ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def run(batches: Batches) -> Batches:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(run, output_schema)


def iter_document_slices(batches: Batches) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Yield ``(ids, texts)`` from a partition's two-column batches, in slices of bounded size."""
    for batch in batches:
        ids, texts = batch.columns
        for chunk in _text_slices(texts):
            yield ids[chunk], texts[chunk]


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], output_schema: str
) -> Column:
    """Compute a struct column from ``text``. ``func`` maps non-null texts to the fields of ``output_schema``."""
    _ship_library(spark)
    struct_type = StructType.fromDDL(output_schema)
    arrow_schema = to_arrow_schema(struct_type)

    def run(texts: pa.Array) -> pa.Array:
        chunks = [
            pa.RecordBatch.from_pydict(func(texts[chunk]), arrow_schema)
            for chunk in _text_slices(texts)
        ]
        return pa.chunked_array(
            [chunk.to_struct_array() for chunk in chunks], pa.struct(arrow_schema)
        ).combine_chunks()

    return arrow_udf(run, struct_type)(coalesce("text", lit("")))


def repartition_groups_evenly(df: DataFrame, group_col: str) -> DataFrame:
    """Assign groups numbered from 0 to partitions round-robin, avoiding the skew that hash collisions would cause."""
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartitionById(
        num_partitions, (col(group_col) % num_partitions).cast("int")
    )


def find_run_starts(keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys. ``keys`` must not be empty."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


def iter_key_runs(batches: Batches, key: str) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches sorted by the integer column ``key`` into runs of equal keys, yielding ``(key value, rows)``."""
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = find_run_starts(keys).tolist()
        for start, stop in zip(starts, [*starts[1:], len(keys)], strict=True):
            yield int(keys[start]), batch[start:stop]


class WordCache:
    """Memoizes a per-word function, caching about ``capacity`` results.

    When full, it evicts the most recently added third of its entries, since common words tend to appear early.
    """

    def __init__(
        self,
        compute: Callable[[list], Iterable],
        return_type: pa.DataType,
        capacity: int = 500_000,
    ):
        self._compute = compute
        self._returns = return_type
        self._capacity = capacity
        self._known: dict = {}

    def __call__(self, words: pa.Array) -> pa.Array:
        if len(self._known) >= self._capacity:
            for _ in range(len(self._known) - self._capacity * 2 // 3):
                self._known.popitem()
        encoded = words.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, distinct))
        misses = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            misses, self._compute([distinct[index] for index in misses]), strict=True
        ):
            values[index] = value
            if len(distinct[index]) <= MAX_CACHED_WORD_LENGTH:
                self._known[distinct[index]] = value
        return pa.array(values, self._returns).take(encoded.indices)
