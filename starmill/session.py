"""Spark session setup and concurrent execution of independent jobs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Deployment settings (master, memory, shuffle partitions, checkpoint directory) are left to the job submitter.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh generates several hundred classes, but the codegen cache holds only 100 by default.
    "spark.sql.codegen.cache.maxEntries": "1000",
}
# Applied only if not already set by the cluster or the job submitter.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Use a shuffled hash join when every lookup table partition fits this threshold, to avoid sorting the sales lines.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The live views rely on AQE skew join optimization, even when it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one row per customer, so store it on disk instead of on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}
# Spark's default 128 MB split holds about ten million sales lines, far more than a task can sort in memory.
_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
SORTABLE_SPLITS = {
    _SPLIT_BYTES: 16 * 2**20,
    "spark.sql.files.openCostInBytes": 512 * 2**10,
}

_split_settings_lock = Lock()
_split_ref_counts: Counter[SparkSession] = Counter()
_original_split_settings: dict[SparkSession, dict[str, str | None]] = {}


def build_session(
    app_name: str = "starmill", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    for key, value in SQL_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the configuration of ``spark``, overridden by ``settings``.

    Files read through the new session keep using these settings.
    """
    new_session = spark.newSession()
    inherited = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that tasks can sort without spilling.

    A smaller split size is left unchanged. The original settings are restored when the last thread exits the context.
    """
    with _split_settings_lock:
        if (
            spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
            > SORTABLE_SPLITS[_SPLIT_BYTES]
        ):
            _original_split_settings[spark] = {
                key: spark.conf.get(key, None) for key in SORTABLE_SPLITS
            }
            for key, size in SORTABLE_SPLITS.items():
                spark.conf.set(key, size)
        _split_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _split_settings_lock:
            _split_ref_counts[spark] -= 1
            if not _split_ref_counts[spark]:
                del _split_ref_counts[spark]
                for key, value in _original_split_settings.pop(spark, {}).items():
                    if value is None:
                        spark.conf.unset(key)
                    else:
                        spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Concurrently run functions that submit Spark jobs and return their results in input order.

    Every function runs to completion even if another fails; the first exception in input order is then raised.
    """
    tasks = list(tasks)
    if len(tasks) < 2:
        return [task() for task in tasks]
    with ThreadPoolExecutor(len(tasks)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
    return [future.result() for future in futures]
