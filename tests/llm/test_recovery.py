"""Jobs whose tasks write files or keep state give the same rows when these tasks are lost and run again."""

from __future__ import annotations

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path
from unittest import mock

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from starmill.llm import queries
from starmill.session import build_session
from tests.support import collect_sorted_rows

JOBS = (
    queries.tokenize_to_shards,
    queries.archive_pages,
    queries.packing_layout,
    queries.near_duplicate_groups,
)


def run_with_lost_tasks(tables, folder):
    """Each job's rows and lost tasks, where every first attempt does all its work, files included, and then dies."""
    map_in_arrow = DataFrame.mapInArrow

    def losing_first_attempts(df, function, schema):
        def run(batches):
            yield from function(batches)
            if not TaskContext.get().attemptNumber():
                Path(folder, f"{name}-{TaskContext.get().taskAttemptId()}.lost").touch()
                raise ConnectionError("the executor is gone")

        return map_in_arrow(df, run, schema)

    settings = {
        "spark.master": "local[*,2]",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": folder,
    }
    results = []
    with build_session("lost-tasks", settings) as spark:
        spark.sparkContext.setLogLevel("OFF")
        for job in JOBS:
            name = job.__name__
            with mock.patch.object(DataFrame, "mapInArrow", losing_first_attempts):
                results.append(
                    (
                        collect_sorted_rows(job(spark, tables)),
                        len(list(Path(folder).glob(f"{name}-*.lost"))),
                    )
                )
    return results


def test_lost_tasks_change_no_result(spark, sample, tmp_path):
    # The shared session never repeats a task, and a process can have only one.
    with ProcessPoolExecutor(1, get_context("spawn")) as process:
        disturbed = process.submit(run_with_lost_tasks, sample, str(tmp_path))
        undisturbed = [collect_sorted_rows(job(spark, sample)) for job in JOBS]
    for (rows, lost), wanted in zip(disturbed.result(), undisturbed, strict=True):
        assert lost and rows == wanted
