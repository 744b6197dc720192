"""Materialize intermediate results in the cluster's shared checkpoint directory."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from starmill.session import run_concurrently
from starmill.storage import filesystem

_application_folders: dict[str, str] = {}
_folder_lock = Lock()
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> str:
    shared_dir = _shared_folder(spark)
    with _folder_lock:
        if shared_dir not in _application_folders:
            _application_folders[shared_dir] = filesystem.make_temporary_folder(
                spark, shared_dir, "starmill"
            )
    return _application_folders[shared_dir]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path, cleaned up when the enclosing ``scratch_scope`` or the application exits."""
    return f"{_scope.get() or _application_folder(spark)}/{prefix}-{uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a scratch path that is retained until the application exits, even inside a ``scratch_scope``."""
    return f"{_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete intermediate results created within this context when it exits."""
    with filesystem.passing_folder(
        spark, _application_folder(spark), "step"
    ) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def _materialize_at(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike an RDD checkpoint, Parquet supports
    column pruning and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _materialize_at(scratch_path(df.sparkSession, "rows"), df)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate results it created."""
    path = scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _materialize_at(path, build_fn())


def materialize_all(
    spark: SparkSession, dfs: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    materialized_dfs = run_concurrently(
        spark, (partial(materialize, df) for df in dfs.values())
    )
    return dict(zip(dfs, materialized_dfs, strict=True))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, count("*").alias("rows")))
    return materialized_df, observation.get["rows"]


class IntermediateResult:
    """A result stored in the current scope, so a step with its own ``scratch_scope`` can pass ``rows`` downstream."""

    def __init__(self, spark: SparkSession):
        self._path = scratch_path(spark, "rows")
        self.rows: DataFrame | None = None

    def leave(self, df: DataFrame) -> None:
        """Materialize ``df`` and expose it as ``rows``."""
        self.rows = _materialize_at(self._path, df)
