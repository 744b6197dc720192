"""Equi-joins that handle key skew on the left side.

Filter and project the left side before joining: salting blocks predicate pushdown and column pruning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, last, struct

from starmill.operators.hot_keys import (
    SALT,
    HotKeys,
    get_broadcast_memory_limit,
    find_hot_keys,
    measure,
    has_small_inputs,
    add_salt,
    will_be_broadcast,
)
from starmill.storage.scratch import materialize

# Number of sales lines a task can sort for writing without spilling to disk.
ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_BYTES = 128 * 2**20


def _get_shuffle_join_keys(
    rows: DataFrame, tables: Mapping[str, DataFrame]
) -> list[str]:
    return (
        []
        if has_small_inputs(rows)
        else [key for key, other in tables.items() if not will_be_broadcast(other)]
    )


def _join_each(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    how: str,
    hot_keys: HotKeys,
    tasks: int | None = None,
) -> DataFrame:
    for key, other in tables.items():
        join_keys = [key]
        if hot_keys.get(key):
            rows, other = add_salt(rows, other, key, hot_keys[key])
            join_keys.append(SALT)
        if tasks and key in hot_keys:
            rows = rows.repartition(tasks, *join_keys)
            other = other.repartition(tasks, *join_keys).hint("shuffle_hash")
        rows = rows.join(other, join_keys, how).drop(*join_keys[1:])
    return rows


def balanced_join(
    rows: DataFrame, other: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like ``rows.join(other, key, how)``, salting any hot keys in ``rows``.

    Null keys never match. Use a struct column for a composite key or a null-safe join.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched copies of the right side"
        )
    return _join_each(
        rows,
        {key: other},
        how,
        find_hot_keys(rows, _get_shuffle_join_keys(rows, {key: other})),
    )


def lookup(rows: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Left join ``rows`` to each of ``tables``, a mapping from join key to lookup table.

    Each table must have at most one row per key. Unmatched rows are kept, with nulls in the added columns.
    """
    return _join_each(
        rows, tables, "left", find_hot_keys(rows, _get_shuffle_join_keys(rows, tables))
    )


def lookup_dimensions(
    rows: DataFrame,
    tables: Mapping[str, DataFrame],
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Like ``lookup``, but for large inputs, choosing each join strategy from measured table sizes.

    All inputs should be materialized or cheap to rescan.

    Tables up to ``max_broadcast_bytes`` in memory are broadcast, unless the session's limit is lower. The rest use
    shuffle hash joins, which avoid a sort. The partition count scales with the row count to bound task memory.
    """
    sizes = {key: measure(tables[key]) for key in _get_shuffle_join_keys(rows, tables)}
    broadcast_limit = min(max_broadcast_bytes, get_broadcast_memory_limit(rows))
    large_counts = {
        key: count for key, (count, size) in sizes.items() if size > broadcast_limit
    }
    tables = {
        key: broadcast(df) if key in sizes and key not in large_counts else df
        for key, df in tables.items()
    }
    dimension_tasks = math.ceil(max(large_counts.values(), default=0) / ROWS_PER_TASK)
    tasks = max(dimension_tasks, rows.sparkSession.sparkContext.defaultParallelism)
    hot_keys = find_hot_keys(rows, list(large_counts), tasks, ROWS_PER_TASK)
    return _join_each(
        rows,
        tables,
        "left",
        hot_keys,
        max(tasks, math.ceil(hot_keys.rows / ROWS_PER_TASK)),
    )


def count_matches(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Return the distinct ``rows`` whose ``key`` is in ``keys``, each with its ``count``. Null keys never match.

    The keys and the result are materialized so Spark has accurate size statistics when joining them to a large table.
    """
    matches = balanced_join(rows, materialize(keys.distinct()), key, "left_semi")
    return materialize(matches.groupBy(*rows.columns).count())


def lookup_as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str
) -> DataFrame:
    """As-of join each row to the latest version of its key with ``since`` <= ``at``.

    ``versions`` must have at most one row per key and ``since``. The inputs are unioned and the versions
    forward-filled per key, which avoids pairing each row with every version.
    """
    value_cols = [name for name in versions.columns if name not in (key, since)]
    valid_versions = versions.dropna(subset=[key, since])
    changes = valid_versions.select(
        key, col(since).alias(at), struct(*value_cols).alias("_change")
    )
    left_cols, partition_cols = rows.columns, [key]
    hot_keys = [] if has_small_inputs(rows) else find_hot_keys(rows, [key])[key]
    if hot_keys:
        rows, changes = add_salt(rows, changes, key, hot_keys)
        partition_cols.append(SALT)

    is_left_row = col("_change").isNull()
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(at, is_left_row)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        rows.unionByName(changes, allowMissingColumns=True)
        .withColumn("_version", last("_change", ignorenulls=True).over(window))
        .filter(is_left_row)
        .select(*left_cols, "_version.*")
    )
