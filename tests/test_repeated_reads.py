"""Test that incremental updates reuse earlier results instead of rescanning tables. All test data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from unittest import mock

import pytest

from starmill.incremental import sales, star
from starmill.incremental.sales import upsert_orders
from starmill.incremental.update import upsert_fact, withdraw_sales_extract
from starmill.loads.batch import BatchLoad, LoadFailed
from starmill.loads.refresh import load_warehouse
from starmill.operators import joins
from starmill.operators.hot_keys import find_hot_keys
from starmill.schemas import LONG, SALES, SALES_WITH_LINEAGE, TableSpec, columns
from tests.awkward import EXTRACTS
from tests.support import (
    assert_matches_crosscheck,
    counted_files,
    collect_sorted_rows,
    write_source,
)

FIRST, SECOND, THIRD, _ = EXTRACTS


def sale(order_number, buyer=7, amount=5, month=1, item="P"):
    return order_number, item, buyer, 20240001 + 100 * month, 0, 0, amount, 1, amount


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write source data with resent orders, duplicate lines, null keys, an invalid date and a late-arriving customer."""
    initial_sales = [
        sale("SO1"),
        sale("SO1"),
        sale("SO1", month=2),
        sale("SO2", buyer=8),
        sale("SO3", buyer=8),
    ]
    initial_sales += [
        sale(None),
        sale("SO4", buyer=None, item=None),
        sale("SO5", month=0),
        sale("SO6", month=6),
    ]
    feed = [
        (*sale("SO1", amount=1), FIRST),
        (*sale(None, amount=1), FIRST),
        (*sale("SO7", item="new"), FIRST),
    ]
    feed += [
        (*sale(order, buyer, 2), SECOND)
        for order, buyer in (("SO2", 8), ("SO5", None), ("SO5", None))
    ]
    return write_source(
        tmp_path_factory.mktemp("resent"),
        crm_cust_info=[(7, "AW7", "Ada", "Moss", "M", "F", date(2024, 1, 1))],
        crm_cust_feed=[(8, "AW8", "Bo", "Lund", "S", "M", None, THIRD)],
        crm_prd_info=[(5, "CA-TE-P", "Tent", 40, "M", datetime(2020, 1, 1), None)],
        crm_sales_details=initial_sales,
        crm_sales_feed=feed,
    )


def test_upsert_avoids_count_only_scans_of_sales_tables(spark, folder, salted_joins):
    with counted_files(spark) as files:
        fact_df = upsert_fact(spark, folder)
    assert not [path for path in files if SALES in path or "fact_sales" in path]
    assert_matches_crosscheck(fact_df, folder, "fact_sales_upsert")


def test_upsert_skips_fact_scan_for_resent_orders_and_looks_up_keys_once(
    spark, folder, warehouse, salted_joins
):
    load_warehouse(spark, folder, warehouse)
    with mock.patch.object(
        star, "count_matches", wraps=star.count_matches
    ) as count_matches_spy:
        with mock.patch.object(joins, "measure", wraps=joins.measure) as measure_spy:
            fact_df = upsert_fact(spark, folder, warehouse)
    assert (count_matches_spy.call_count, measure_spy.call_count) == (0, 2)
    assert_matches_crosscheck(fact_df, folder, "fact_sales_upsert")


def test_upsert_into_stale_fact_replaces_orders_from_earlier_silver_merges(
    spark, folder, warehouse
):
    load_warehouse(spark, folder, warehouse)
    upsert_orders(spark, folder, warehouse, through=FIRST)
    assert_matches_crosscheck(
        upsert_fact(spark, folder, warehouse), folder, "fact_sales_upsert"
    )


@pytest.mark.parametrize("tally", [None, 6])
def test_write_recounts_rows_when_precomputed_count_is_missing_or_mismatched(
    spark, warehouse, tally
):
    load = BatchLoad(warehouse)
    spec = TableSpec("silver", "ids", columns(id=LONG))
    write_result = load.write(
        spec, lambda: spark.range(3), lambda: spark.range(3), tally=lambda: tally
    )
    assert write_result.version.rows_written == 3
    for output_count in (0, 2):
        with pytest.raises(LoadFailed) as exc_info:
            load.write(
                spec,
                spark.range(output_count).distinct,
                lambda: spark.range(3),
                tally=lambda: tally,
            )
        assert (
            str(exc_info.value.__cause__)
            == f"3 rows went in, but {output_count} came out"
        )


def test_find_hot_keys_also_estimates_row_count(spark):
    df = spark.range(400_000).selectExpr("if(id % 20 = 0, NULL, id) AS key", "id")
    assert find_hot_keys(df, ["key"], tasks=2) == {"key": []}
    hot_keys = find_hot_keys(df, ["key", "id"], tasks=2, rows_per_task=10_000)
    assert hot_keys.rows == pytest.approx(400_000, rel=0.05)
    assert hot_keys["id"] == [] and [key.salts for key in hot_keys["key"]] == [
        pytest.approx(8, abs=2)
    ]
    assert find_hot_keys(df.limit(0), ["key"]).rows == 0


WITHOUT_FIRST = [
    *[("SO1", 5, True)] * 3,
    ("SO2", 2, False),
    ("SO3", 5, False),
    ("SO4", 5, False),
    *[("SO5", 2, False)] * 2,
    ("SO6", 5, False),
    (None, 5, False),
]


def test_extract_rollback_scans_only_files_written_by_merges(
    spark, folder, warehouse, salted_joins
):
    load_warehouse(spark, folder, warehouse)
    initial_files = set(warehouse.read(SALES_WITH_LINEAGE).inputFiles())
    with mock.patch.object(
        star, "count_matches", wraps=star.count_matches
    ) as count_matches_spy:
        with mock.patch.object(
            sales, "materialize", wraps=sales.materialize
        ) as materialize_spy:
            fact_df = withdraw_sales_extract(spark, folder, warehouse, day=FIRST)
    scanned_files = {
        path
        for call in materialize_spy.call_args_list
        for path in call.args[0].inputFiles()
    }
    assert (
        scanned_files
        and not scanned_files & initial_files
        and not count_matches_spy.called
    )
    assert (
        collect_sorted_rows(fact_df.select("order_number", "sales", "restored"))
        == WITHOUT_FIRST
    )


@pytest.mark.parametrize("compacted", [False, True])
def test_extract_rollback_finds_lines_from_earlier_merge(
    spark, folder, warehouse, compacted
):
    upsert_orders(spark, folder, warehouse, through=FIRST)
    if compacted:
        warehouse.table(SALES_WITH_LINEAGE).compact()
    fact_df = withdraw_sales_extract(spark, folder, warehouse, day=FIRST)
    assert (
        collect_sorted_rows(fact_df.select("order_number", "sales", "restored"))
        == WITHOUT_FIRST
    )
