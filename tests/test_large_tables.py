"""Test that job results stay the same under the query plans used for tables too large to broadcast."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from starmill.jobs import JOBS
from starmill.operators import joins
from starmill.plans.layers import Layers
from starmill.schemas import CUSTOMERS, LOCATIONS
from tests.support import assert_same_rows, largest_task_share, write_source

# Together, these jobs cover every join that can be salted.
JOBS_WITH_JOINS = (
    "warehouse_refresh",
    "warehouse_update",
    "customer_golden_records",
    "customer_identity_groups",
    "gold_fresh_views",
    "late_customer_backfill",
    "check_gender_precedence",
    "check_price_outliers",
    "check_star_orphans",
    "gold_build",
    "margin_at_order_date",
    "product_report",
    "revenue_cube",
    "sales_row_validation",
    "stream_fact_sales",
    "stream_file_ingest",
)


def run_all(spark, folder):
    with ThreadPoolExecutor(6) as pool:
        return list(
            pool.map(lambda name: JOBS[name](spark, folder).collect(), JOBS_WITH_JOINS)
        )


@pytest.fixture(scope="module")
def broadcast_results(spark, awkward):
    return run_all(spark, awkward)


def test_salted_joins_match_broadcast_joins(
    spark, awkward, broadcast_results, salted_joins
):
    for salted_rows, broadcast_rows in zip(
        run_all(spark, awkward), broadcast_results, strict=True
    ):
        assert_same_rows(salted_rows, broadcast_rows)


@pytest.mark.parametrize("shared_number", ["NULL", "'AW1'"])
def test_customer_enrichment_distributes_skewed_join_key_across_tasks(
    spark, as_if_large, shared_number
):
    ids_df = spark.range(60_000)
    silver = {
        CUSTOMERS: ids_df.selectExpr(
            "id AS cst_id",
            f"if(id % 2 = 0, {shared_number}, concat('AW', id)) AS cst_key",
        ),
        LOCATIONS: ids_df.selectExpr("concat('AW', id) AS cid", "'Peru' AS cntry"),
    }
    assert (
        largest_task_share(Layers({}, silver).dim_customers("customer_id", "country"))
        < 0.25
    )


def test_customer_backfill_writes_balanced_fact_files(spark, tmp_path, salted_joins):
    # Synthetic customer and sales data.
    customers = [
        (number, f"AW{number}", "Ada", "Moss", "M", "F", None) for number in range(2000)
    ]
    sales = [
        (f"SO{number}", "P", number % 2000, 20240101, 0, 0, 5, 1, 5)
        for number in range(4000)
    ]
    source_dir = write_source(
        tmp_path, crm_cust_info=customers, crm_sales_details=sales
    )
    with mock.patch.object(joins, "ROWS_PER_TASK", 100):
        fact_df = JOBS["late_customer_backfill"](spark, source_dir)
    rows_per_file = [
        row_count
        for _, row_count in fact_df.groupBy("_metadata.file_path").count().collect()
    ]
    assert sum(rows_per_file) == 4000 and max(rows_per_file) <= 200
