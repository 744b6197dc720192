"""Test that sorted writes use small input splits and restore the session configuration."""

from __future__ import annotations

from unittest import mock

import pytest

from starmill.schemas import LONG, TableSpec, columns
from starmill.session import SORTABLE_SPLITS, clone_session, sortable_splits

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_sorted_write_limits_input_split_size(spark, tmp_path, warehouse):
    input_path = str(tmp_path / "in")
    spark.range(0, 4000, 1, 40).write.parquet(input_path)
    table = warehouse.table(
        TableSpec("gold", "numbers", columns(id=LONG), sorted_by=("id",))
    )
    with mock.patch.dict(SORTABLE_SPLITS, {MAX_PARTITION_BYTES_KEY: 2**16}):
        written_df = table.replace(spark.read.parquet(input_path))
    assert [
        count
        for _, count in written_df.groupBy("_metadata.file_path").count().collect()
    ] == [100] * 40


@pytest.mark.parametrize(
    "own, meanwhile", [(None, "16777216"), ("1g", "16777216"), ("1m", "1m")]
)
def test_split_size_is_restored_when_outermost_context_exits(spark, own, meanwhile):
    session = clone_session(spark, {MAX_PARTITION_BYTES_KEY: own} if own else {})
    original_conf = session.conf.getAll
    with sortable_splits(session):
        with pytest.raises(OSError), sortable_splits(session):
            raise OSError("stopped for the test")
        assert session.conf.get(MAX_PARTITION_BYTES_KEY) == meanwhile
    assert session.conf.getAll == original_conf
