"""Test bronze-to-gold transformations on a small synthetic dataset against hand-calculated results."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from starmill.plans.layers import Layers
from starmill.quality.sales import dates_out_of_order, inconsistent_amounts
from starmill.quality.star import gender_disagreements, star_orphans
from starmill.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)
from tests.support import make_source_df, collect_sorted_rows

RAW_TABLES = {
    CUSTOMERS: [
        (1, "AW1", "  Ann", "Lee ", "S", "F", date(2025, 1, 1)),
        (1, "AW1", " Ann", "Lee", "m", "f", date(2025, 2, 1)),
        (1, "AW1", "Old", "Lee", "S", "F", None),
        (2, "aw2 ", "Bo", None, "x", None, date(2025, 1, 5)),
        (None, "PO25", "No", "Id", "S", "M", date(2025, 1, 5)),
        (3, "AW3", "Cy\t", "Fox", " M ", " m ", date(2025, 1, 6)),
        (6, None, "Tie", "Roe", "S", "F", date(2025, 1, 7)),
        (6, "AW6", "Di", "Roe", "", "Female", date(2025, 1, 7)),
    ],
    DEMOGRAPHICS: [
        ("NASAW1", date(1980, 1, 1), "Male"),
        ("AW1", date(1979, 1, 1), None),
        ("AW2", date(2030, 1, 1), "M "),
        ("nasAW3", date(1990, 5, 5), "  "),
        ("NASAW9", None, "MALE"),
    ],
    LOCATIONS: [
        ("AW-1", "DE"),
        ("AW-1", ""),
        ("AW-2", "usa "),
        ("AW-3", "  "),
        ("AW5", " Australia "),
    ],
    PRODUCTS: [
        (
            12,
            "AC-HE-HELMET",
            "Helmet",
            12,
            "S ",
            datetime(2011, 7, 1),
            datetime(2007, 12, 28),
        ),
        (13, "ac-he-helmet ", "Helmet", 14, "s", datetime(2012, 7, 1, 8), None),
        (
            14,
            "AC-HE-HELMET",
            "Helmet",
            13,
            "S ",
            datetime(2012, 7, 1, 9),
            datetime(2008, 1, 1),
        ),
        (10, "CO-PE-PEDAL", "Pedal", None, " R", datetime(2003, 7, 1), None),
    ],
    CATEGORIES: [
        ("AC_HE", "Gear", "Helmets", "Yes"),
        ("ac_he ", "Gear", None, "No"),
        ("CO_PD", "Parts", "Pedals", "No"),
    ],
    SALES: [
        ("SO1", "PEDAL", 1, 20101229, 20110105, 20110110, None, 2, -10),
        ("SO2", "helmet ", 2, 20101229, 20110105, 20110110, -5, 1, 7),
        ("SO3", "HELMET", 3, 20101229, 20110105, 20110110, 10, 3, None),
        ("SO4", "HELMET", 6, 20101229, 20110105, 20110110, 10, 0, 0),
        ("SO5", "HELMET", 99, 0, 20110105, 5489, 9, 1, 9),
        ("SO6", " HELMET", 1, 20110105, 20101229, 20110110, 25, 2, 10),
        ("SO7", "PEDAL", 1, 20230230, 20230301, 20230301, 5, 1, 5),
        ("SO8", "PEDAL", 1, -2010122, 20230301, 20230301, -5, 1, None),
    ],
}


@pytest.fixture(scope="module")
def layers(spark):
    return Layers(
        {
            table: make_source_df(spark, table, rows)
            for table, rows in RAW_TABLES.items()
        }
    )


def test_product_history(layers):
    assert collect_sorted_rows(layers.silver[PRODUCTS]) == [
        (10, "CO_PE", "PEDAL", "Pedal", 0, "n/a", date(2003, 7, 1), None),
        (
            12,
            "AC_HE",
            "HELMET",
            "Helmet",
            12,
            "Other Sales",
            date(2011, 7, 1),
            date(2012, 6, 30),
        ),
        (
            13,
            "ac_he",
            "helmet ",
            "Helmet",
            14,
            "Other Sales",
            date(2012, 7, 1),
            date(2012, 6, 30),
        ),
        (14, "AC_HE", "HELMET", "Helmet", 13, "Other Sales", date(2012, 7, 1), None),
    ]


def test_customer_dimension(layers):
    assert collect_sorted_rows(layers.dim_customers()) == [
        (
            1,
            1,
            "AW1",
            "Ann",
            "Lee",
            "Germany",
            "Female",
            "Married",
            date(1979, 1, 1),
            date(2025, 2, 1),
        ),
        (
            2,
            2,
            "aw2 ",
            "Bo",
            None,
            "United States",
            "Male",
            "n/a",
            None,
            date(2025, 1, 5),
        ),
        (
            3,
            3,
            "AW3",
            "Cy\t",
            "Fox",
            "n/a",
            "Male",
            "Married",
            date(1990, 5, 5),
            date(2025, 1, 6),
        ),
        (4, 6, "AW6", "Di", "Roe", None, "n/a", "n/a", None, date(2025, 1, 7)),
    ]


def test_product_dimension(layers):
    assert collect_sorted_rows(layers.dim_products()) == [
        (
            1,
            10,
            "CO_PE",
            "PEDAL",
            "Pedal",
            None,
            None,
            None,
            0,
            "n/a",
            date(2003, 7, 1),
        ),
        (
            2,
            14,
            "AC_HE",
            "HELMET",
            "Helmet",
            "Gear",
            "Helmets",
            "Yes",
            13,
            "Other Sales",
            date(2012, 7, 1),
        ),
    ]


def test_sales_fact(layers):
    assert collect_sorted_rows(layers.fact_sales().drop("shipping_date")) == [
        ("SO1", 1, 1, date(2010, 12, 29), date(2011, 1, 10), 20, 2, None),
        ("SO2", 2, 2, date(2010, 12, 29), date(2011, 1, 10), 7, 1, 7),
        ("SO3", 2, 3, date(2010, 12, 29), date(2011, 1, 10), 10, 3, 3),
        ("SO4", 2, 4, date(2010, 12, 29), date(2011, 1, 10), 10, 0, None),
        ("SO5", 2, None, None, None, 9, 1, 9),
        ("SO6", None, 1, date(2011, 1, 5), date(2011, 1, 10), 25, 2, 10),
        ("SO7", 1, 1, None, date(2023, 3, 1), 5, 1, 5),
        ("SO8", 1, 1, None, date(2023, 3, 1), None, 1, -5),
    ]


def test_data_quality_checks(spark, layers):
    assert collect_sorted_rows(
        dates_out_of_order(spark, layers).select("sls_ord_num")
    ) == [("SO6",)]
    assert [
        row[0] for row in collect_sorted_rows(inconsistent_amounts(spark, layers))
    ] == [f"SO{n}" for n in (1, 2, 3, 4, 6, 8)]
    orphans_df = star_orphans(spark, layers).select("order_number", "missing")
    assert collect_sorted_rows(orphans_df) == [("SO5", "customer"), ("SO6", "product")]
    assert collect_sorted_rows(gender_disagreements(spark, layers)) == [
        (1, "Female", "Male", "Female", "conflict"),
        (2, "n/a", "Male", "Male", "filled"),
    ]
