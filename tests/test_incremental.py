"""Test that incremental merges produce the same table however extracts are batched, replayed or interrupted."""

from __future__ import annotations

from datetime import date, datetime
from unittest import mock

import pytest

from starmill import crosscheck
from starmill.incremental import merge
from starmill.incremental.customers import MERGED_CUSTOMERS, compare_customer_builds
from starmill.incremental.keys import (
    CUSTOMER_KEYS,
    CUSTOMER_SALES,
    backfill_late_customers,
)
from starmill.incremental.products import MERGED_PRODUCTS, merge_product_history
from starmill.incremental.sales import reprocess_sales, upsert_orders
from starmill.incremental.star import PERSISTENT_DIM_PRODUCTS
from starmill.incremental.update import update_warehouse
from starmill.jobs import JOBS
from starmill.loads.refresh import refresh_warehouse
from starmill.loads.silver import load_products, load_sales
from starmill.quality.suites import run_gold_checks
from starmill.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
    SILVER,
    FACT_WITH_LINEAGE,
    SALES_WITH_LINEAGE,
)
from tests.awkward import EXTRACTS
from tests.support import (
    append_parquet_file,
    assert_same_rows,
    connect,
    expected_rows,
    failing_publish,
    collect_sorted_rows,
    override_source_table,
    write_source,
    write_text,
)

MERGES = {
    "customer_upsert": MERGED_CUSTOMERS,
    "product_history_merge": MERGED_PRODUCTS,
    "sales_order_upsert": SALES_WITH_LINEAGE,
    "dim_products_upsert": PERSISTENT_DIM_PRODUCTS,
    "fact_sales_upsert": FACT_WITH_LINEAGE,
    "stable_customer_keys": CUSTOMER_KEYS,
    "late_customer_backfill": CUSTOMER_SALES,
}


def expected_merged_rows(folder, job_name):
    if job_name != "product_history_merge":
        return expected_rows(folder, job_name)
    connection = connect(folder)
    override_source_table(
        connection, PRODUCTS, crosscheck.build_statement("surviving_product_versions")
    )
    return [
        row[:-1]
        for row in connection.sql(
            crosscheck.build_statement("silver_products")
        ).fetchall()
    ]


def sale(order_number, customer=1, amount=5, price=5, day=20240101):
    return order_number, "P", customer, day, 20240102, 20240103, amount, 1, price


def test_merged_product_history(spark, source):
    assert_same_rows(
        merge_product_history(spark, source).collect(),
        expected_merged_rows(source, "product_history_merge"),
    )


@pytest.mark.parametrize("name", MERGES)
def test_incremental_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward, warehouse, name
):
    job = JOBS[name]
    table = warehouse.table(MERGES[name])
    first_merge_df = job(spark, awkward, warehouse, through=EXTRACTS[0])
    with failing_publish(MERGES[name]), pytest.raises(OSError, match="stopped"):
        job(spark, awkward, warehouse)
    assert collect_sorted_rows(
        table.read().select(first_merge_df.columns)
    ) == collect_sorted_rows(first_merge_df)
    assert collect_sorted_rows(
        warehouse.audit.read().filter("status = 'failed'").select("table_name")
    ) == [(MERGES[name].name,)]

    job(spark, awkward, warehouse, through=EXTRACTS[1])
    job(spark, awkward, warehouse)
    version = table.current()
    assert_same_rows(
        job(spark, awkward, warehouse).collect(), expected_merged_rows(awkward, name)
    )
    assert table.current() == version


def test_upsert_rewrites_only_affected_month_partitions(spark, tmp_path, warehouse):
    updates = [(*sale("SO2", amount=9), EXTRACTS[0])]
    existing = [sale(f"SO{month}", day=20240001 + 100 * month) for month in (1, 2, 3)]
    source_dir = write_source(
        tmp_path / "in", crm_sales_details=existing, crm_sales_feed=updates
    )
    files_before = set(load_sales(spark, source_dir, warehouse).inputFiles())
    merged_df = upsert_orders(spark, source_dir, warehouse)
    assert collect_sorted_rows(merged_df.select("sls_ord_num", "sls_sales")) == [
        ("SO1", 5),
        ("SO2", 9),
        ("SO3", 5),
    ]
    assert (len(files_before), len(files_before - set(merged_df.inputFiles()))) == (
        3,
        1,
    )


def test_out_of_order_extract_is_rejected(spark, tmp_path, warehouse):
    source_dir = write_source(
        tmp_path / "in", crm_sales_feed=[(*sale("SO1"), EXTRACTS[1])]
    )
    upsert_orders(spark, source_dir, warehouse)
    append_parquet_file(source_dir, "crm_sales_feed", [(*sale("SO1"), EXTRACTS[0])])
    with pytest.raises(ValueError, match=f"extract {EXTRACTS[0]} came after"):
        upsert_orders(spark, source_dir, warehouse)


def test_changing_product_key_reopens_previous_version(spark, tmp_path, warehouse):
    def make_version(product_id, key, month):
        return (
            product_id,
            f"AA-BB-{key}",
            "Tent",
            1,
            "M",
            datetime(2024, month, 1),
            None,
        )

    existing = [
        make_version(1, "X", 1),
        make_version(2, "X", 3),
        make_version(3, "Y", 2),
    ]
    updated = make_version(2, "Y", 3)
    source_dir = write_source(
        tmp_path / "in", crm_prd_info=existing, crm_prd_feed=[(*updated, EXTRACTS[0])]
    )
    load_products(spark, source_dir, warehouse)
    merge_product_history(spark, source_dir, warehouse)
    history_df = warehouse.read(SILVER[PRODUCTS]).select(
        "prd_id", "prd_key", "prd_end_dt"
    )
    assert collect_sorted_rows(history_df) == [
        (1, "X", None),
        (2, "Y", None),
        (3, "Y", date(2024, 2, 29)),
    ]


def test_backfill_does_not_rewrite_files_of_matched_rows(spark, awkward, warehouse):
    fact_df = backfill_late_customers(
        spark, awkward, warehouse, through=date(2000, 1, 1)
    )
    matched_files = {
        row[0]
        for row in fact_df.filter("customer_key IS NOT NULL")
        .select("_metadata.file_path")
        .collect()
    }
    backfilled_df = backfill_late_customers(spark, awkward, warehouse)
    assert matched_files <= {
        row[0] for row in backfilled_df.select("_metadata.file_path").collect()
    }
    assert not backfilled_df.filter("backfilled").isEmpty()


def test_reprocessing_overwrites_stored_prices(spark, tmp_path, warehouse):
    source_dir = write_source(
        tmp_path / "in",
        crm_sales_details=[sale("SO1", amount=None, price=-10), sale("SO2")],
    )
    assert collect_sorted_rows(
        reprocess_sales(spark, source_dir, warehouse).select("old_price", "new_price")
    ) == [(None, 10)]
    assert collect_sorted_rows(
        warehouse.read(SILVER[SALES]).select("sls_ord_num", "sls_price")
    ) == [("SO1", 10), ("SO2", 5)]
    assert warehouse.table(SILVER[SALES]).current().number == 2


def test_compare_customer_builds_reports_differences(spark, source):
    connection = connect(source)
    statement = crosscheck.build_statement("dim_customers")
    old_rows = {row[1]: row for row in connection.sql(statement).fetchall()}
    override_source_table(
        connection,
        CUSTOMERS,
        "FROM crm_cust_info UNION ALL SELECT * EXCLUDE (extract_dt) FROM crm_cust_feed",
    )
    expected = []
    for new_row in connection.sql(statement).fetchall():
        key, customer_id = new_row[:2]
        if customer_id not in old_rows:
            expected.append((customer_id, "added", None, key, ""))
        elif new_row != old_rows[customer_id]:
            changed = [
                name
                for name, a, b in list(
                    zip(DIM_CUSTOMERS.schema.names, old_rows[customer_id], new_row)
                )[2:]
                if a != b
            ]
            expected.append(
                (
                    customer_id,
                    "changed" if changed else "renumbered",
                    old_rows[customer_id][0],
                    key,
                    ",".join(changed),
                )
            )
    assert_same_rows(compare_customer_builds(spark, source).collect(), expected)


def expected_updated_report(folder):
    """Return the revenue report for a full load of the raw CRM rows that remain after merging all extracts."""
    connection = connect(folder)
    dedup_order = "cst_create_date DESC, extract_dt DESC, cst_key, cst_firstname, cst_lastname, cst_marital_status"
    dedup_queries = {
        CUSTOMERS: f"""SELECT DISTINCT ON (cst_id) * EXCLUDE (extract_dt)
            FROM (FROM crm_cust_info UNION ALL BY NAME FROM crm_cust_feed) ORDER BY cst_id, {dedup_order}, cst_gndr""",
        PRODUCTS: crosscheck.build_statement("surviving_product_versions"),
        SALES: """SELECT * EXCLUDE (extract_dt) FROM (FROM crm_sales_details UNION ALL BY NAME FROM crm_sales_feed)
            QUALIFY sls_ord_num IS NULL OR rank() OVER (PARTITION BY sls_ord_num ORDER BY extract_dt DESC) = 1""",
    }
    for table, query in dedup_queries.items():
        override_source_table(connection, table, query)
    return connection.sql(crosscheck.build_statement("revenue_by_market")).fetchall()


def test_incremental_update_matches_full_load(spark, source):
    assert_same_rows(
        update_warehouse(spark, source).collect(), expected_updated_report(source)
    )


def test_update_resumes_after_failure_and_is_noop_without_new_extracts(
    spark, awkward, warehouse
):
    update_warehouse(spark, awkward, warehouse, through=EXTRACTS[1])
    with failing_publish(FACT_SALES), pytest.raises(OSError, match="stopped"):
        update_warehouse(spark, awkward, warehouse)
    update_warehouse(spark, awkward, warehouse)
    versions = [warehouse.table(spec).current() for spec in warehouse.tables()]
    assert_same_rows(
        update_warehouse(spark, awkward, warehouse).collect(),
        expected_updated_report(awkward),
    )
    assert [warehouse.table(spec).current() for spec in warehouse.tables()] == versions


def test_update_merges_into_warehouse_loaded_from_csv(spark, tmp_path, warehouse):
    # Synthetic CSV files. The extracts directory holds only feed rows; its base source tables are empty.
    files = {
        "cust_info": "7,AW7,Ada,Moss,M,F,2024-01-01",
        "prd_info": "1,CA-TE-P,Tent,40,M,2020-01-01,",
        "sales_details": "SO1,P,7,20240105,20240107,20240110,60,1,60",
    }
    for name, line in files.items():
        write_text(tmp_path / f"delivery/crm/{name}.csv", ["header", line])
    extracts_dir = write_source(
        tmp_path / "extracts", crm_sales_feed=[(*sale("SO2", customer=7), EXTRACTS[0])]
    )

    refresh_warehouse(spark, str(tmp_path / "delivery"), warehouse)
    assert collect_sorted_rows(update_warehouse(spark, extracts_dir, warehouse)) == [
        (2024, None, "Female", None, "Mountain", 2, 2, 65)
    ]
    assert all(check.passed for check in run_gold_checks(spark, warehouse).collect())


def test_upsert_anti_joins_only_orders_that_already_exist(spark, tmp_path, warehouse):
    # Synthetic sales data.
    sales = [(f"SO{number}", "P", 7, 20240101, 0, 0, 5, 1, 5) for number in range(10)]
    feed = [(*row, EXTRACTS[0]) for row in sales[2:]]
    source_dir = write_source(
        tmp_path / "in", crm_sales_details=sales[:3], crm_sales_feed=feed
    )
    original_join = merge.balanced_join
    anti_join_keys = []

    def spy_on_join(left_df, right_df, key, how):
        if how == "left_anti":
            anti_join_keys.extend(collect_sorted_rows(right_df))
        return original_join(left_df, right_df, key, how)

    with mock.patch.object(merge, "balanced_join", spy_on_join):
        merged_df = upsert_orders(spark, source_dir, warehouse)
    assert anti_join_keys == [("SO2",)]
    assert collect_sorted_rows(merged_df.select("sls_ord_num")) == [
        row[:1] for row in sales
    ]
