"""Test that streams reach the same final state regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import StreamingQueryException

from starmill import crosscheck
from starmill.jobs import JOBS
from starmill.loads.gold import build_gold
from starmill.schemas import (
    BRONZE,
    CUSTOMERS,
    FACT_SALES,
    FEEDS,
    FILE_AUDIT,
    FILE_LINES,
    QUARANTINE,
    SALES,
    SILVER,
)
from starmill.streaming.customers import LATEST_CUSTOMERS
from starmill.streaming.files import ingest_sales_files
from starmill.streaming.sales import DISTINCT_LINES, append_to_fact
from starmill.streaming.summaries import EXTRACT_QUALITY, ORDER_DAYS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    append_parquet_file,
    assert_matches_crosscheck,
    assert_same_rows,
    connect,
    expected_rows,
    failing_publish,
    collect_sorted_rows,
    override_source_table,
    write_files,
    write_source,
)

# Maps each streaming job to its source feed and the last table it writes in a micro-batch.
STREAMS = {
    "stream_fact_sales": (FEEDS[SALES], FACT_SALES),
    "stream_sales_dedupe": (FEEDS[SALES], DISTINCT_LINES),
    "stream_daily_revenue": (FEEDS[SALES], ORDER_DAYS),
    "stream_quality_monitor": (FEEDS[SALES], EXTRACT_QUALITY),
    "stream_latest_customers": (FEEDS[CUSTOMERS], LATEST_CUSTOMERS),
}


def cleaned_file_lines(folder):
    connection = connect(folder)
    override_source_table(
        connection, SALES, crosscheck.build_statement("bronze_load_sales")
    )
    return [
        row[:-1]
        for row in connection.sql(crosscheck.build_statement("silver_sales")).fetchall()
    ]


def remove_last_checkpoint_commit(folder):
    """Force a replay of the last micro-batch, simulating a failure just before Spark committed it."""
    (commits_dir,) = folder.glob("_streams/*/commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / filename).unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows_and_restarts(
    spark, tmp_path, warehouse, name
):
    feed, last_table = STREAMS[name]
    tables = generate_edge_case_tables(seed=2)
    rows = tables.pop(feed)
    random.Random(0).shuffle(rows)
    midpoint = len(rows) // 2
    folder = write_source(tmp_path / "in", **tables, **{feed: rows[:midpoint]})

    with failing_publish(last_table, after=1), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        JOBS[name](spark, folder, warehouse, files_per_batch=1)
    assert_matches_crosscheck(
        JOBS[name](spark, folder, warehouse, files_per_batch=1), folder, name
    )

    remove_last_checkpoint_commit(tmp_path / "warehouse")
    append_parquet_file(folder, feed, rows[midpoint:])
    assert_matches_crosscheck(JOBS[name](spark, folder, warehouse), folder, name)
    audit_df = warehouse.audit.read().filter(f"table_name = '{last_table.name}'")
    assert collect_sorted_rows(audit_df.groupBy("status").count()) == [
        ("failed", 1),
        ("loaded", 4),
    ]


def test_streamed_rows_are_appended_to_published_fact(spark, awkward, warehouse):
    build_gold(spark, awkward, warehouse)
    assert_matches_crosscheck(
        append_to_fact(spark, awkward, warehouse), awkward, "keyed_sales"
    )


def test_stored_lines_are_ingested(spark, source):
    assert_same_rows(
        ingest_sales_files(spark, source).collect(), cleaned_file_lines(source)
    )


def test_new_text_files_are_ingested_exactly_once(spark, tmp_path, awkward, warehouse):
    lines = [
        row
        for row in generate_edge_case_tables(seed=1)[FILE_LINES]
        if row[1] in (SALES, "notes")
    ]
    landing_dir = write_files(
        tmp_path / "in", [row for row in lines if "good" in row[0]]
    )
    with failing_publish(SILVER[SALES]), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        ingest_sales_files(spark, landing_dir, warehouse)
    write_files(landing_dir, [row for row in lines if "good" not in row[0]])
    ingest_sales_files(spark, landing_dir, warehouse, files_per_batch=2)

    assert_same_rows(
        ingest_sales_files(spark, landing_dir, warehouse).collect(),
        cleaned_file_lines(awkward),
    )
    assert_matches_crosscheck(
        warehouse.read(BRONZE[SALES]), awkward, "bronze_load_sales"
    )
    for spec, query_name in (
        (QUARANTINE, "bronze_quarantine"),
        (FILE_AUDIT, "bronze_load"),
    ):
        actual_rows = warehouse.read(spec).drop("line_no", "error").collect()
        assert_same_rows(
            actual_rows,
            [row for row in expected_rows(awkward, query_name) if row[0] == SALES],
        )
