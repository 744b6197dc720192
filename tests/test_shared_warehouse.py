"""Test that loads, upserts and streams on one warehouse never drop, duplicate or misassign rows. Data is synthetic."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest

from starmill.jobs import JOBS
from starmill.loads.batch import LoadFailed
from starmill.plans import gold
from starmill.plans.star import open_star
from starmill.quality.suites import GOLD_CHECKS
from starmill.schemas import (
    DIM_CUSTOMERS,
    FACT_SALES,
    FILE_AUDIT,
    QUARANTINE,
    SALES,
    SILVER,
)
from starmill.storage.marks import InconsistentTablesError
from starmill.storage.table import Table
from tests.awkward import EXTRACTS
from tests.support import (
    append_parquet_file,
    failing_publish,
    collect_sorted_rows,
    write_source,
    write_text,
)

FIRST, SECOND, THIRD, _ = EXTRACTS


def customer(customer_id):
    return customer_id, f"AW{customer_id}", "Ada", "Moss", "M", "F", date(2024, 1, 1)


def product(product_id, product_key):
    return product_id, product_key, "Tent", 40, "M", datetime(2020, 1, 1), None


def sale(order, buyer=7, amount=5, month=1, price=None, item="P"):
    return order, item, buyer, 20240001 + 100 * month, 0, 0, amount, 1, price or amount


@pytest.fixture
def run(spark, warehouse):
    """Return a job runner that reads from the given source folder, defaulting to the warehouse itself."""
    return lambda job_name, source=None, **options: JOBS[job_name](
        spark, source or warehouse, warehouse, **options
    )


@pytest.fixture
def delivery(tmp_path):
    files = {
        "cust_info": ["7,AW7,Ada,Moss,M,F,2024-01-01", "8,AW8,Bo,Lund,S,M,2024-01-01"],
        "prd_info": ["5,CA-TE-P,Tent,40,M,2020-01-01,"],
        "sales_details": [
            "SO1,P,7,20240105,0,0,60,1,60",
            "SO2,P,8,20240205,0,0,10,1,10",
            "broken",
        ],
    }
    for name, lines in files.items():
        write_text(tmp_path / f"delivery/crm/{name}.csv", ["header", *lines])
    return str(tmp_path / "delivery")


def revenue_by_customer(spark, warehouse):
    sales_df = open_star(spark, warehouse).joined("sales", customer=["customer_id"])
    return dict(sales_df.groupBy("customer_id").sum("sales").collect())


def test_rejects_fact_and_dimensions_from_different_builds(
    spark, tmp_path, warehouse, delivery, run
):
    run("warehouse_refresh", delivery)
    run(
        "customer_upsert",
        write_source(tmp_path / "in", crm_cust_feed=[(*customer(1), FIRST)]),
    )
    run("dim_customers")
    with pytest.raises(InconsistentTablesError, match="run fact_sales"):
        revenue_by_customer(spark, warehouse)
    run("fact_sales")
    assert revenue_by_customer(spark, warehouse) == {7: 60, 8: 10}

    with failing_publish(FACT_SALES), pytest.raises(LoadFailed):
        run("gold_build")
    for job_name, source in (
        ("gold_quality_suite", None),
        ("stream_fact_sales", str(tmp_path / "in")),
    ):
        with pytest.raises(InconsistentTablesError):
            run(job_name, source)
    run("warehouse_update", str(tmp_path / "in"))
    assert revenue_by_customer(spark, warehouse) == {7: 60, 8: 10}


def test_stream_skips_files_loaded_by_refresh_and_gold_lag_is_detected(
    spark, tmp_path, warehouse, delivery, run
):
    def get_gold_lag():
        return (
            run("gold_quality_suite")
            .filter("check_name = 'fact_row_count'")
            .first()
            .violations
        )

    run("warehouse_refresh", delivery)
    write_text(
        Path(delivery) / "crm/sales_details/later.csv",
        ["header", "SO3,P,8,20240305,0,0,1,1,1"],
    )
    assert [
        row[0] for row in collect_sorted_rows(run("stream_file_ingest", delivery))
    ] == ["SO1", "SO2", "SO3"]
    assert (
        warehouse.read(QUARANTINE).count(),
        warehouse.read(FILE_AUDIT).count(),
        get_gold_lag(),
    ) == (1, 4, 1)
    run("warehouse_update", write_source(tmp_path / "in"))
    assert (get_gold_lag(), revenue_by_customer(spark, warehouse)) == (
        0,
        {7: 60, 8: 11},
    )

    run("bronze_load", delivery)
    with pytest.raises(InconsistentTablesError, match="run silver_load"):
        run("stream_file_ingest", delivery)
    run("silver_load")
    assert run("stream_file_ingest", delivery).count() == 3


def test_streamed_facts_are_replayed_after_rebuild_and_not_duplicated_by_upsert(
    tmp_path, run
):
    folder = write_source(
        tmp_path / "in",
        crm_sales_details=[sale("SO1")],
        crm_sales_feed=[(*sale("SO2"), FIRST)],
    )
    for job_name in ("gold_build", "gold_build", "warehouse_update"):
        run(job_name, folder)
        assert [
            row[0] for row in collect_sorted_rows(run("stream_fact_sales", folder))
        ] == ["SO1", "SO2"]


def test_new_price_rule_preserves_upserted_orders_and_applies_to_later_upserts(
    tmp_path, run
):
    def make_negative_price_sale(order):
        return sale(order, amount=None, price=-10)

    initial_rows = [
        make_negative_price_sale("SO1"),
        sale("SO2"),
        make_negative_price_sale(None),
    ]
    feed_rows = [(*make_negative_price_sale(order), FIRST) for order in ("SO2", None)]
    folder = write_source(
        tmp_path / "in", crm_sales_details=initial_rows, crm_sales_feed=feed_rows
    )
    run("sales_order_upsert", folder)
    assert run("sales_reprocess", folder).count() == 4
    append_parquet_file(
        folder, "crm_sales_feed", [(*make_negative_price_sale("SO3"), SECOND)]
    )
    prices = collect_sorted_rows(
        run("sales_order_upsert", folder).select(
            "sls_ord_num", "sls_price", "extract_dt"
        )
    )
    assert prices == [
        ("SO1", 10, None),
        ("SO2", 10, FIRST),
        ("SO3", 10, SECOND),
        (None, 10, FIRST),
        (None, 10, None),
    ]


def test_rejects_late_arriving_rows_for_merged_extract(tmp_path, run):
    folder = write_source(tmp_path / "in", crm_sales_feed=[(*sale("SO1"), FIRST)])
    run("sales_order_upsert", folder)
    append_parquet_file(folder, "crm_sales_feed", [(*sale("SO2"), FIRST)])
    with pytest.raises(ValueError, match="had 1 rows and now has 2"):
        run("sales_order_upsert", folder)


def test_weekly_update_preserves_surrogate_keys_and_unchanged_partitions(
    spark, tmp_path, warehouse, run
):
    folder = write_source(
        tmp_path / "in",
        crm_cust_info=[customer(7)],
        crm_prd_info=[product(5, "CA-TE-P")],
        crm_sales_details=[
            sale("SO1"),
            sale("SO2", month=2),
            sale("SO3", buyer=1, item="n "),
        ],
        crm_cust_feed=[(*customer(1), SECOND)],
        crm_prd_feed=[(*product(1, "CA-TE-N"), THIRD), (*product(5, "ZZ-ZZ-P"), THIRD)],
        crm_sales_feed=[(*sale("SO2", amount=9, month=3), FIRST)],
    )
    run("warehouse_load", folder)

    def get_january_files():
        files = (
            file
            for spec in (SILVER[SALES], FACT_SALES)
            for file in warehouse.read(spec).inputFiles()
        )
        return {file for file in files if "=202401/" in file}

    files_before = get_january_files()
    for extract_date in (FIRST, SECOND, THIRD):
        run("warehouse_update", folder, through=extract_date)
    assert set() < files_before <= get_january_files()
    assert collect_sorted_rows(
        warehouse.read(DIM_CUSTOMERS).select("customer_key", "customer_id")
    ) == [(1, 7), (2, 1)]
    fact_df = warehouse.read(FACT_SALES).select(
        "order_number", "product_key", "customer_key", "sales"
    )
    assert collect_sorted_rows(fact_df) == [
        ("SO1", 1, 1, 5),
        ("SO2", 1, 1, 9),
        ("SO3", 2, 2, 5),
    ]
    row_count_checks_df = warehouse.read(GOLD_CHECKS).filter(
        "check_name = 'fact_row_count'"
    )
    assert [row.passed for row in row_count_checks_df.collect()] == [True] * 3


def test_rolled_back_extract_is_not_reapplied(tmp_path, warehouse, run):
    feed_rows = [
        (*sale(order, amount=2), SECOND) for order in ("SO1", "SO2", "SO3", "NEW", None)
    ]
    feed_rows += [
        (*sale("SO2", amount=1, month=2), FIRST),
        (*sale("SO3", amount=3), THIRD),
    ]
    initial_rows = map(sale, ("SO1", "SO1", "SO2", None))
    folder = write_source(
        tmp_path / "in", crm_sales_details=initial_rows, crm_sales_feed=feed_rows
    )
    expected = [
        ("SO1", 5, True),
        ("SO1", 5, True),
        ("SO2", 1, True),
        ("SO3", 3, False),
        (None, 5, False),
    ]

    def roll_back(extract_date):
        return collect_sorted_rows(
            run("sales_extract_rollback", folder, day=extract_date).select(
                "order_number", "sales", "restored"
            )
        )

    assert roll_back(SECOND) == expected
    versions = [warehouse.table(spec).current() for spec in warehouse.tables()]
    assert roll_back(SECOND) == roll_back(date(2025, 1, 1)) == expected
    assert [warehouse.table(spec).current() for spec in warehouse.tables()] == versions
    run("sales_reprocess", folder)
    assert roll_back(SECOND) == expected
    run("silver_load", folder)
    assert collect_sorted_rows(
        run("fact_sales_upsert", folder).select("order_number", "sales")
    ) == [row[:2] for row in expected]


def test_surrogate_key_lookup_is_limited_to_upserted_and_restored_rows(tmp_path, run):
    initial_rows = [*(sale(f"SO{i}") for i in range(20)), sale("SO1", buyer=8, month=2)]
    feed_rows = [(*sale("SO1", amount=2), FIRST), (*sale(None, amount=2), FIRST)]
    dimensions = {
        "crm_cust_info": [customer(7)],
        "crm_prd_info": [product(5, "CA-TE-P")],
    }
    folder = write_source(
        tmp_path / "in",
        crm_sales_details=initial_rows,
        crm_sales_feed=feed_rows,
        **dimensions,
    )
    original_traced_fact = gold.traced_fact
    lookup_row_counts = []

    def traced_fact_spy(sales, keys):
        lookup_row_counts.append(sales.count())
        return original_traced_fact(sales, keys)

    with mock.patch.object(gold, "traced_fact", traced_fact_spy):
        run("sales_extract_rollback", folder, day=FIRST)
    assert lookup_row_counts == [21, 2, 2]

    append_parquet_file(folder, "crm_sales_feed", [(*sale("SO0", amount=9), SECOND)])
    fact_df = run("fact_sales_upsert", folder).select(
        "order_number", "customer_key", "sales"
    )
    assert collect_sorted_rows(fact_df.filter("order_number IN ('SO0', 'SO1')")) == [
        ("SO0", 1, 9),
        ("SO1", 1, 5),
        ("SO1", None, 5),
    ]
    assert fact_df.count() == 21


@pytest.mark.parametrize("name", ["stream_sales_dedupe", "stream_daily_revenue"])
def test_micro_batch_reads_only_affected_partitions(spark, tmp_path, run, name):
    feed_rows = [
        (*sale(f"SO{month}00000", month=month), FIRST) for month in range(1, 10)
    ]
    folder = write_source(tmp_path / "in", crm_sales_feed=feed_rows)
    original_read_parts = Table.read_parts
    files_read = []

    def read_parts_spy(table, partitions):
        files_read.extend(original_read_parts(table, partitions).inputFiles())
        return original_read_parts(table, partitions)

    rows_before = collect_sorted_rows(run(name, folder))
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    scratch_paths_before = set(scratch_dir.glob("starmill-*/*"))
    append_parquet_file(folder, "crm_sales_feed", [(*feed_rows[4][:-1], SECOND)])
    with mock.patch.object(Table, "read_parts", read_parts_spy):
        assert collect_sorted_rows(run(name, folder)) == rows_before
    assert (
        len(files_read) == 1
        and set(scratch_dir.glob("starmill-*/*")) == scratch_paths_before
    )
