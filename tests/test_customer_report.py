"""Test that the customer report shuffles sales lines once and handles hot customer keys. All rows are synthetic."""

from __future__ import annotations

import re
from datetime import date
from unittest import mock

import pytest

from starmill.reports import customers
from starmill.reports.customers import customer_report
from tests.support import (
    assert_matches_crosscheck,
    get_physical_plan,
    collect_sorted_rows,
    write_source,
)

CUSTOMERS = [
    (number, f"AW{number}", "Ada", "Moss", "M", "F", None)
    for number in (1, 1, 2, 3, 4, None)
]
OTHER_SALES = [
    (f"SO{number}", "P", number, 20240101, 0, 0, 5, 1, 5)
    for number in range(100, 20_100)
]


def sale(order_number, item, buyer, day, amount):
    return order_number, item, buyer, day, 0, 0, amount, 1, amount


def get_sales_line_shuffles(report_df):
    """Return the partition keys and partition count of each shuffle of sales lines by customer."""
    plan = re.sub(r"#\d+L?", "", get_physical_plan(report_df, "simple"))
    return re.findall(r"Exchange hashpartitioning\((customer(?:, \w+)*), (\d+)\)", plan)


def test_sales_are_shuffled_once_with_partitions_scaled_to_row_count(
    spark, tmp_path, salted_joins
):
    source_dir = write_source(
        tmp_path, crm_cust_info=CUSTOMERS, crm_sales_details=OTHER_SALES
    )
    with mock.patch.object(customers, "LINES_PER_TASK", 40):
        assert get_sales_line_shuffles(customer_report(spark, source_dir)) == [
            ("customer", "500")
        ]


@pytest.mark.parametrize("copies, is_hot", [(1, False), (3000, True)])
def test_edge_cases_aggregate_consistently_with_and_without_skew(
    spark, tmp_path, salted_joins, copies, is_hot
):
    sales = [
        sale("SO1", "p ", 1, 20240101, 1),
        sale("SO1", "P", 1, 20240111, 2),
        sale("so1", " P", 1, 20240113, None),
        sale(None, None, 1, 0, 4),
        *[sale(None, None, 2, None, None)] * 4,
        *[sale("SO1", "P", 3, 20250603, 7)] * 4,
        sale("SO2", "Q", None, 20240101, 9),
    ]
    source_dir = write_source(
        tmp_path,
        crm_cust_info=CUSTOMERS,
        crm_sales_details=sales * copies + OTHER_SALES,
    )
    report_df = customer_report(spark, source_dir)
    assert (
        any("order_number" in keys for keys, _ in get_sales_line_shuffles(report_df))
        == is_hot
    )
    assert collect_sorted_rows(report_df.drop("country", "gender")) == [
        (1, 2, 2, 7 * copies, date(2024, 1, 1), date(2024, 1, 13), 505, 10),
        (2, 0, 0, 0, None, None, None, None),
        (3, 1, 1, 28 * copies, date(2025, 6, 3), date(2025, 6, 3), -2, None),
        (4, 0, 0, 0, None, None, None, None),
    ]


def test_large_table_plan_matches_reference_query(spark, source, salted_joins):
    assert_matches_crosscheck(customer_report(spark, source), source, "customer_report")
