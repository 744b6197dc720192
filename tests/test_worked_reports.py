"""Test reports and data quality checks on small synthetic datasets against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmill.jobs import JOBS
from starmill.plans.layers import Layers
from starmill.reports.restatements import restatements
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEEDS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import make_source_df, collect_sorted_rows
from tests.test_worked_example import RAW_TABLES

BASE_TABLES = {
    CUSTOMERS: [
        (customer_id, f"AW{customer_id}", "Ada", "Moss", "M", "F", None)
        for customer_id in (1, 1, 2, 3)
    ],
    PRODUCTS: [
        (i, f"CA-TE-{code}", "Tent", 1, "M", datetime(2020, 1, 1), None)
        for i, code in enumerate("PQRST")
    ],
    CATEGORIES: [("CA_TE", "Camp", "Tents", "No")],
    DEMOGRAPHICS: [],
    LOCATIONS: [("AW-1", "DE")],
}


def sale(day, amount, order="SO1", customer=1, product="P"):
    return order, product, customer, day, 0, 0, amount, amount, 1


@pytest.fixture
def report(spark):
    def run_report(job_name, sales_rows, base_tables=BASE_TABLES):
        tables = {
            table: make_source_df(spark, table, rows)
            for table, rows in {**base_tables, SALES: sales_rows}.items()
        }
        return collect_sorted_rows(JOBS[job_name](spark, Layers(tables)))

    return run_report


def test_kpis_handle_null_order_numbers_and_unknown_customers(report):
    sales_rows = [
        *[sale(20240105, 10)] * 2,
        sale(0, -4, "so1", 99, "NONE"),
        sale(20240301, 100, None, 2, "q "),
    ]
    assert report("sales_kpis", sales_rows) == [
        (4, 2, 2, 2, 3, 5, 116, 116, 8.0, date(2024, 1, 5), date(2024, 3, 1))
    ]
    assert report("sales_kpis", []) == [(0, 0, 0, 0, 3, 5, 0, 0, None, None, None)]


def test_cube_distinguishes_null_values_from_subtotals(report):
    cube = report(
        "revenue_cube", [sale(20240105, 10), sale(0, 5), sale(20240105, 1, customer=2)]
    )
    assert [row for row in cube if row[0] in (3, 5, 7)] == [
        (3, 2024, None, None, 2, 11, 2),
        (3, None, None, None, 1, 5, 1),
        (5, None, "Germany", None, 2, 15, 1),
        (5, None, None, None, 1, 1, 1),
        (7, None, None, None, 3, 16, 2),
    ]
    assert len(cube) == 16


def test_monthly_trend_has_null_change_after_gap_and_resets_ytd(report):
    sales_rows = [
        sale(20231130, 10),
        sale(20231201, 0),
        sale(20240115, 4),
        sale(20241101, 25),
        sale(20241231, -3),
    ]
    assert report("monthly_revenue_trend", [*sales_rows, sale(0, 9)]) == [
        (date(2023, 11, 1), 10, 10, 10, None, None),
        (date(2023, 12, 1), 0, 10, 10, -10, None),
        (date(2024, 1, 1), 4, 4, 14, 4, None),
        (date(2024, 11, 1), 25, 29, 39, None, 2.5),
        (date(2024, 12, 1), -3, 26, 36, -28, None),
    ]


def test_cohorts_use_calendar_months_and_omit_inactive_months(report):
    sales_rows = [
        sale(20231231, 1),
        sale(20231201, 2, customer=2),
        sale(20240101, 4),
        sale(20240102, 8),
        sale(20240301, 16),
    ]
    assert report(
        "customer_cohorts",
        [*sales_rows, sale(20230101, 32, customer=99), sale(0, 64, customer=3)],
    ) == [
        (date(2023, 12, 1), 0, 2, 2, 1.0, 3),
        (date(2023, 12, 1), 1, 1, 2, 0.5, 12),
        (date(2023, 12, 1), 3, 1, 2, 0.5, 16),
    ]


def test_product_starting_at_eighty_percent_cumulative_share_is_class_b(report):
    sales_rows = [
        sale(0, amount, product=code)
        for code, amount in zip("QPRSTX", (40, 40, 15, 5, -7, 99), strict=True)
    ]
    assert report("product_abc_classes", sales_rows) == [
        (1, "P", 40, 1, 0.4, "A"),
        (2, "Q", 40, 2, 0.8, "A"),
        (3, "R", 15, 3, 0.95, "B"),
        (4, "S", 5, 4, 1.0, "C"),
    ]


def test_quantiles_preserve_precision_for_large_order_values(report):
    int32_max = 2**31 - 1
    sales_row = ("SO1", "P", 1, 20240101, 0, 0, None, int32_max, int32_max)
    assert report("approx_order_value_quantiles", [sales_row]) == [
        (2024, 1, *[int32_max**2] * 3)
    ]


def test_cleaning_impact_counts_affected_rows_per_rule(report):
    assert report("cleaning_impact", RAW_TABLES[SALES], RAW_TABLES) == [
        ("amount_changed", 8, 3),
        ("birth_date_nulled", 5, 1),
        ("cost_defaulted", 4, 1),
        ("country_changed", 5, 5),
        ("customer_superseded", 8, 3),
        ("customer_without_id", 8, 1),
        ("date_nulled", 8, 3),
        ("hyphens_removed", 5, 4),
        ("line_unknown", 4, 1),
        ("prefix_removed", 5, 3),
        ("price_changed", 8, 4),
    ]


def test_erp_conflict_check_ignores_unknown_values(report):
    assert report("check_erp_conflicts", [], RAW_TABLES) == [
        ("AW1", "bdate", "1979-01-01", "1980-01-01")
    ]


def test_unmatched_keys_are_listed_from_both_sides(report):
    assert report("check_unmatched_demographics", [], RAW_TABLES) == [
        ("AW6", "crm", 1),
        ("AW9", "erp", 1),
    ]


def test_order_date_change_restates_both_months(spark):
    first_extract = date(2025, 4, 6)
    second_extract = date(2025, 4, 13)
    initial_rows = [sale(20240105, 10), sale(20240106, 1, "SO2"), sale(0, 2, None)]
    feed_rows = [
        (*sale(20240205, 30), first_extract),
        (*sale(20240205, 30), second_extract),
        (*sale(0, 4, None), second_extract),
    ]
    assert collect_sorted_rows(
        restatements(
            make_source_df(spark, SALES, initial_rows),
            make_source_df(spark, FEEDS[SALES], feed_rows),
        )
    ) == [
        (first_extract, date(2024, 1, 1), 0, 1, 11, 1),
        (first_extract, date(2024, 2, 1), 1, 0, 0, 30),
        (second_extract, date(2024, 2, 1), 1, 1, 30, 30),
        (second_extract, None, 1, 0, 2, 6),
    ]
