"""Test models against a reference fit, simple baselines and held-out outcomes."""

from __future__ import annotations

from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from starmill.models.forecast import forecast_revenue
from starmill.models.repeat_purchase import score_repeat_purchases
from starmill.models.segments import segment_customers
from starmill.plans.layers import Layers
from starmill.schemas import SALES
from starmill.sources.tables import read_source_tables
from tests.support import expected_rows, sort_rows, collect_sorted_rows, write_source

LEARN_AT = date(2024, 4, 1)
SCORE_AT = date(2024, 10, 1)


def sale(customer, day, amount):
    return "SO1", "P", customer, day, day, day, amount, 1, amount


def test_forecast_matches_least_squares_fit(spark, source):
    revenue = defaultdict(dict)
    for month, category, *_, amount in expected_rows(
        source, "revenue_by_month_category"
    ):
        if month and month < date(2025, 6, 1):
            revenue[category][month.year * 12 + month.month - 1] = amount
    months = sorted(month for series in revenue.values() for month in series)
    expected = []
    for category, series in revenue.items():
        month_range = range(months[0], months[-1] + 7)
        t = np.arange(len(month_range))
        design = np.column_stack(
            [np.ones(len(t)), t, np.sin(2 * np.pi * t / 12), np.cos(2 * np.pi * t / 12)]
        )
        coefficients = np.linalg.lstsq(
            design[:-6], [float(series.get(month, 0)) for month in month_range[:-6]]
        )[0]
        for month, prediction in zip(
            month_range[-6:], design[-6:] @ coefficients, strict=True
        ):
            expected.append(
                (
                    category,
                    date(month // 12, month % 12 + 1, 1),
                    prediction,
                    coefficients[1],
                )
            )

    for row, expected_row in zip(
        collect_sorted_rows(forecast_revenue(spark, source)),
        sort_rows(expected),
        strict=True,
    ):
        assert row[:2] == expected_row[:2] and row[2:] == pytest.approx(
            expected_row[2:], rel=1e-7
        )


@pytest.mark.parametrize(("last_order", "forecasts"), [(20241130, 0), (20241201, 6)])
def test_forecast_requires_twelve_months_of_history(
    spark, tmp_path, last_order, forecasts
):
    folder = write_source(
        tmp_path,
        crm_sales_details=[sale(1, day, 5) for day in (20240131, last_order, 20250601)],
    )
    assert forecast_revenue(spark, folder).count() == forecasts


def squared_distances(points, labels):
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    centroids = {label: points[labels == label].mean(axis=0) for label in set(labels)}
    assigned_dist = (
        (points - np.array([centroids[label] for label in labels])) ** 2
    ).sum(axis=1)
    return assigned_dist, np.min(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )


@pytest.mark.parametrize("folder", ["sample", "awkward"])
def test_segments_converge_with_lower_inertia_than_revenue_quintiles(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    rows = sorted(
        segment_customers(spark, folder).collect(),
        key=lambda row: (row.monetary, row.customer_id),
    )
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        row[:4] for row in expected_rows(folder, "customer_rfm_scores")
    )
    log_features = np.log1p(
        np.maximum(np.array([row[1:4] for row in rows], dtype=float), 0)
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row.segment for row in rows])

    assigned_dist, nearest_dist = squared_distances(points, segments)
    assert set(segments) == {0, 1, 2, 3, 4}
    assert np.mean(assigned_dist <= nearest_dist + 1e-12) >= 0.95
    assert (
        assigned_dist.sum()
        <= squared_distances(points, np.arange(len(rows)) * 5 // len(rows))[0].sum()
    )


@pytest.mark.parametrize(
    "amounts",
    [[], [7], [7] * 9, [7, 8, 8], [1] * 40 + [2, 3, 4, 5], [1, 2, 3, 4, *[900] * 40]],
)
def test_segments_map_one_to_one_to_distinct_amounts(spark, tmp_path, amounts):
    folder = write_source(
        tmp_path,
        crm_cust_info=[(customer, *[None] * 6) for customer in range(len(amounts))],
        crm_sales_details=[
            sale(customer, 20240101, amount) for customer, amount in enumerate(amounts)
        ],
    )
    assignments = {
        (row.monetary, row.segment)
        for row in segment_customers(spark, folder).collect()
    }
    assert (
        len(assignments)
        == len({segment for _, segment in assignments})
        == len(set(amounts))
    )


def get_repurchase_outcomes(folder, cutoff):
    """Map each customer with orders before ``cutoff`` to (last prior order date, repurchase label).

    The label is true if the customer ordered in the 180 days starting at ``cutoff``.
    """
    order_dates = defaultdict(list)
    for _, _, customer, order_date, *_ in expected_rows(folder, "known_customer_sales"):
        order_dates[customer].append(order_date)
    return {
        customer: (
            max(d for d in dates if d < cutoff),
            any(cutoff <= d < cutoff + timedelta(180) for d in dates),
        )
        for customer, dates in order_dates.items()
        if min(dates) < cutoff
    }


def area_under_curve(scores, labels):
    return (np.sign(scores[labels][:, None] - scores[~labels][None, :]).mean() + 1) / 2


def test_scores_all_customers_with_prior_orders(spark, source):
    scored_rows = collect_sorted_rows(score_repeat_purchases(spark, source))
    outcomes = get_repurchase_outcomes(source, SCORE_AT)
    assert [row[:2] for row in scored_rows] == sorted(
        (customer, label) for customer, (_, label) in outcomes.items()
    )
    assert all(0 <= probability <= 1 for *_, probability in scored_rows)


def test_repeat_purchase_model_outperforms_recency_and_base_rate(spark, sample):
    customers, labels, probabilities = map(
        np.array, zip(*score_repeat_purchases(spark, sample).collect(), strict=True)
    )
    outcomes = get_repurchase_outcomes(sample, SCORE_AT)
    recency = np.array([outcomes[customer][0].toordinal() for customer in customers])
    base_rate = np.mean(
        [label for _, label in get_repurchase_outcomes(sample, LEARN_AT).values()]
    )
    assert area_under_curve(probabilities, labels) > area_under_curve(recency, labels)
    assert np.mean((probabilities - labels) ** 2) < np.mean((base_rate - labels) ** 2)


@pytest.mark.parametrize("buyers", [1, 9])
def test_repeat_purchase_model_handles_class_imbalance(spark, tmp_path, buyers):
    lines = [
        sale(customer, 20230101 + customer % 12 * 100, 1 + customer % 50)
        for customer in range(1200)
    ]
    lines += [
        sale(customer, day, 5)
        for customer in range(buyers)
        for day in (20240320, 20240920, 20241101)
    ]
    customers = [(customer, *[None] * 6) for customer in range(1200)]
    scored_df = score_repeat_purchases(
        spark, write_source(tmp_path, crm_cust_info=customers, crm_sales_details=lines)
    )
    _, labels, probabilities = map(np.array, zip(*scored_df.collect(), strict=True))
    assert area_under_curve(probabilities, labels) == 1
    assert np.mean((probabilities - labels) ** 2) < np.mean(
        (buyers / 1200 - labels) ** 2
    )


def test_future_sales_do_not_leak_into_probabilities(spark, sample):
    bronze = read_source_tables(spark, sample)
    past_only = Layers(
        {**bronze, SALES: bronze[SALES].filter("sls_order_dt < 20241001")}
    )
    full_scores, past_scores = (
        [row[2] for row in collect_sorted_rows(score_repeat_purchases(spark, source))]
        for source in (sample, past_only)
    )
    assert past_scores == pytest.approx(full_scores, abs=1e-9)


def test_rejects_training_label_window_past_scoring_date(spark, empty):
    with pytest.raises(ValueError, match="must be known"):
        score_repeat_purchases(spark, empty, learn_at=date(2024, 9, 1))
