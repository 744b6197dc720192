"""Tests for table storage and atomic writes."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from types import SimpleNamespace
from uuid import uuid4

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from starmill.operators.components import connected_components
from starmill.schemas import CATEGORIES, LONG, SILVER, TEXT, TableSpec, columns
from starmill.session import run_concurrently
from starmill.storage import filesystem
from starmill.storage.audit import Batch
from starmill.storage.scratch import materialize, scratch_path, scratch_scope
from starmill.storage.warehouse import Warehouse
from tests.support import make_source_df, collect_sorted_rows

NUMBERS = TableSpec("silver", "numbers", columns(id=LONG))
PAIRS = replace(NUMBERS, partitioned_by="id div 2")


@pytest.fixture
def table(warehouse):
    return warehouse.table(NUMBERS)


def ids(df):
    return sorted(row.id for row in df.collect())


def test_replace_keeps_previous_snapshot_readable(spark, table):
    previous_df = table.replace(spark.range(3))
    table.replace(spark.range(5, 7))
    assert (ids(previous_df), ids(table.read())) == ([0, 1, 2], [5, 6])


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, table):
    table.replace(spark.range(3), {"step": 1})
    failing_df = spark.range(0, 8, 1, 4).selectExpr(
        "if(id = 7, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        table.replace(failing_df, {"step": 2})
    assert (ids(table.read()), table.current().marks) == ([0, 1, 2], {"step": 1})


def test_rewrite_preserves_files_in_other_partitions(spark, warehouse):
    table = warehouse.table(PAIRS)
    files_before = set(table.replace(spark.range(0, 8, 1, 4)).inputFiles())
    table.append(spark.range(20, 21, 1, 1))
    for id_to_delete in (3, 6):
        partitions = table.count_by_part(table.read().filter(col("id") == id_to_delete))
        table.rewrite(
            partitions, table.read_parts(partitions).filter(col("id") != id_to_delete)
        )
    assert ids(table.read()) == [0, 1, 2, 4, 5, 7, 20]
    assert (
        len(files_before & set(table.read().inputFiles()))
        == len(table.unused_folders())
        == 2
    )
    assert not any(path.endswith(".parquet") for path in table.current().paths)


def test_partitioning_is_unchanged_until_next_full_load(spark, warehouse, table):
    table.replace(spark.range(4))
    partitioned_table = warehouse.table(PAIRS)
    assert (
        partitioned_table.count_by_part(spark.range(4)),
        ids(partitioned_table.read_parts([0])),
    ) == ({0: 4}, [0, 1, 2, 3])
    partitioned_table.replace(spark.range(4))
    assert ids(partitioned_table.read_parts([0])) == [0, 1]


def test_concurrent_writer_cannot_overwrite_newer_version(spark, table):
    table.replace(spark.range(1))
    staged = table.stage_load(spark.range(5))
    table.append(spark.range(1, 2))
    with pytest.raises(FileExistsError):
        table.publish(staged)
    assert ids(table.read()) == [0, 1]


def test_compaction_preserves_rows_and_metadata(spark, table):
    for step in range(3):
        table.append(spark.range(step, step + 1), {"step": step})
    table.compact()
    assert (ids(table.read()), table.current().marks) == ([0, 1, 2], {"step": 2})
    assert (len(table.read().inputFiles()), len(table.unused_folders())) == (1, 3)


def test_compaction_preserves_declared_sort_order(spark, warehouse):
    table = warehouse.table(
        TableSpec("gold", "sorted", NUMBERS.schema, sorted_by=("id",))
    )
    for start in (9, 8):
        table.append(spark.range(start, -1, -2, 1))
    (stored_spec,) = warehouse.tables()
    warehouse.table(stored_spec).compact()
    assert [row.id for row in table.read().collect()] == list(range(10))


def test_rejects_null_load_timestamp(spark, warehouse):
    table = warehouse.table(SILVER[CATEGORIES])
    with pytest.raises(SparkRuntimeException, match="dwh_load_date must not be null"):
        table.replace(
            make_source_df(spark, CATEGORIES, [("a", "b", "c", "d")]).withColumn(
                "dwh_load_date", lit(None)
            )
        )
    assert not table.exists()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(FileNotFoundError, match="silver.numbers"):
        warehouse.read(NUMBERS)


def test_catalog_reflects_data_and_schema_changes(spark, tmp_path):
    prefix = f"t{uuid4().hex}_"
    warehouse = Warehouse(spark, str(tmp_path / "it's here"), prefix)
    table = warehouse.table(PAIRS)
    table.replace(spark.range(0, 4, 1, 2))
    assert ids(spark.table(f"{prefix}silver.numbers")) == [0, 1, 2, 3]
    table.rewrite([0], spark.range(8, 10))
    warehouse.table(PAIRS.widened(note=TEXT)).append(
        spark.range(1).withColumn("note", lit("new"))
    )
    assert collect_sorted_rows(spark.table(f"{prefix}silver.numbers")) == [
        (0, "new"),
        (2, None),
        (3, None),
        (8, None),
        (9, None),
    ]
    assert list(warehouse.tables()) == [PAIRS.widened(note=TEXT)]


def test_audit_log_persists_last_batch(spark, warehouse):
    assert (warehouse.audit.last_batch(), warehouse.audit.read().count()) == (None, 0)
    batches = [Batch(datetime(2025, 1, 2, 3, 4, 5)), Batch(datetime(2024, 1, 1))]
    for batch in batches:
        warehouse.audit.begin(batch)
    assert Warehouse(spark, warehouse.location).audit.last_batch() == batches[-1]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        inner_files = run_concurrently(
            spark, [lambda: materialize(outer_df).inputFiles()[0]] * 2
        )
    assert ids(outer_df) == [0, 1, 2] and not any(
        filesystem.exists(spark, file) for file in inner_files
    )


def test_connected_components_cleans_up_intermediate_results(spark):
    with scratch_scope(spark):
        components_df = connected_components(spark.range(8).selectExpr("id", "id + 1"))
        scratch_dir = scratch_path(spark, "rows").rpartition("/")[0]
        assert len(filesystem.list_names(spark, f"{scratch_dir}/*")) == 1
        assert [
            size for _, size in components_df.groupBy("component").count().collect()
        ] == [9]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "rows")


def test_failed_task_does_not_cancel_concurrent_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(3).count())]
        )
    assert results == [3]
