"""Test that approximate aggregates stay within tolerance of the exact values."""

from __future__ import annotations

from collections import defaultdict

from starmill.reports.estimates import active_customers, order_value_quantiles
from tests.support import expected_rows, collect_sorted_rows


def test_active_customers(spark, source):
    customers_by_month = defaultdict(list)
    for _, _, customer, order_date, *_ in expected_rows(source, "silver_sales"):
        if order_date and customer is not None:
            customers_by_month[order_date.year * 12 + order_date.month].append(customer)
    estimates = collect_sorted_rows(active_customers(spark, source))
    assert len(estimates) == len(customers_by_month)
    for month_start, line_count, monthly_active, trailing_year_active in estimates:
        month = month_start.year * 12 + month_start.month
        assert (month_start.day, line_count) == (1, len(customers_by_month[month]))
        for estimate, num_months in ((monthly_active, 1), (trailing_year_active, 12)):
            exact = len(
                {
                    customer
                    for lag in range(num_months)
                    for customer in customers_by_month.get(month - lag, ())
                }
            )
            assert abs(estimate - exact) <= 0.05 * exact


def test_order_value_quantiles(spark, source):
    order_dates = defaultdict(list)
    order_totals = defaultdict(int)
    totals_by_year = defaultdict(list)
    for order_number, _, _, order_date, _, _, amount, *_ in expected_rows(
        source, "silver_sales"
    ):
        order_totals[order_number] += amount or 0
        if order_number is not None and order_date:
            order_dates[order_number].append(order_date)
    for order_number in order_dates:
        totals_by_year[min(order_dates[order_number]).year].append(
            order_totals[order_number]
        )

    estimates = collect_sorted_rows(order_value_quantiles(spark, source))
    assert [row[:2] for row in estimates] == sorted(
        (year, len(totals)) for year, totals in totals_by_year.items()
    )
    for year, order_count, *quantiles in estimates:
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(
            totals_by_year[year]
        )
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert (
                sum(total < estimate for total in totals_by_year[year])
                <= (probability + 0.005) * order_count
            )
            assert (
                sum(total <= estimate for total in totals_by_year[year])
                >= (probability - 0.005) * order_count
            )
