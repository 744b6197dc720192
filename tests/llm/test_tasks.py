"""Tests for the helpers that bound task memory usage and balance partitions."""

from __future__ import annotations

from unittest import mock

import numpy as np
import pyarrow as pa

from starmill.llm import tasks
from starmill.llm.tasks import (
    WordCache,
    bounded_slices,
    repartition_groups_evenly,
    map_batches,
)
from starmill.storage import filesystem
from starmill.storage.scratch import scratch_scope
from tests.support import largest_task_share


def test_slices_respect_limit_except_for_oversized_items():
    sizes = np.array([0, 3, 2, 9, 0, 5, 1])
    assert [sizes[part].tolist() for part in bounded_slices(sizes, 5)] == [
        [0, 3, 2],
        [9],
        [0, 5],
        [1],
    ]


def test_full_word_cache_evicts_newest_entries():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words),
        pa.int64(),
        capacity=3,
    )
    for _ in range(2):
        assert cache(pa.array(["", "bb", "", "ccc"])).to_pylist() == [0, 2, 0, 3]
    assert cache_misses == ["", "bb", "ccc", "ccc"]


def test_long_words_are_not_cached():
    cache_misses = []
    cache = WordCache(
        lambda words: cache_misses.extend(words) or map(len, words), pa.int64()
    )
    assert [cache(pa.array(["長" * 500])).to_pylist() for _ in range(2)] == [
        [500],
        [500],
    ] and len(cache_misses) == 2


def test_numbered_groups_are_partitioned_evenly(spark):
    assert (
        largest_task_share(
            repartition_groups_evenly(
                spark.range(1600).selectExpr("id % 16 AS group"), "group"
            )
        )
        == 1 / 8
    )


def test_shipped_code_outlives_scratch_scope(spark):
    with mock.patch.object(tasks, "_shipped", set()), mock.patch.object(
        spark.sparkContext, "addPyFile"
    ) as mock_add_py_file:
        with scratch_scope(spark):
            map_batches(spark.range(1), iter, "id long")
    assert filesystem.exists(spark, *mock_add_py_file.call_args.args)
