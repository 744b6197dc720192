"""Test column expressions against expected values computed in plain Python."""

from __future__ import annotations

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, expr, lit

from starmill.functions.dates import (
    age_on,
    decode_int_date,
    int_date_error_reason,
    is_invalid_int_date,
    as_timestamp_ntz,
)
from starmill.functions.numbers import is_consistent, repaired_amount, repaired_price
from starmill.functions.text import (
    normalize_key,
    normalize_key_sql,
    has_surrounding_spaces,
    concat_flag_names,
    strip_prefix,
    strip_separator,
)
from tests.support import settings


def apply(spark, expression, values, dtype="string"):
    return [
        row[0]
        for row in spark.createDataFrame([(v,) for v in values], f"v {dtype}")
        .select(expression)
        .collect()
    ]


def parse_yyyymmdd(number):
    try:
        return (
            date(number // 10_000, number // 100 % 100, number % 100)
            if 10**7 <= number < 10**8
            else None
        )
    except ValueError:
        return None


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_date_decoding_matches_python_dates(spark, ansi):
    years = [
        -2024,
        0,
        999,
        1000,
        1582,
        1900,
        2000,
        2023,
        2024,
        2100,
        9999,
        10_000,
        214_747,
    ]
    int_dates_df = (
        spark.range(1400)
        .select(explode(lit(years)), "id")
        .selectExpr("int(col * 10000 + id) AS n")
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = int_dates_df.select(
            "n", decode_int_date(col("n")), is_invalid_int_date(col("n"))
        ).collect()
    assert [tuple(row) for row in rows] == [
        (row.n, parse_yyyymmdd(row.n), parse_yyyymmdd(row.n) is None) for row in rows
    ]


def test_int_date_error_reason_returns_first_failed_check(spark):
    cases = {
        None: None,
        0: "not_positive",
        -2010122: "not_positive",
        5489: "wrong_length",
        20230230: "no_such_day",
    }
    assert apply(spark, int_date_error_reason(col("v")), [*cases, 99991231], "int") == [
        *cases.values(),
        None,
    ]


def test_repairs_truncate_toward_zero_and_never_overflow(spark):
    values = [None, -(2**31), -7, -1, 0, 2, 14, 2**31 - 1]
    sales_df = spark.createDataFrame(
        list(product(values, repeat=3)), "amount int, quantity int, price int"
    )
    rules = [
        rule(*map(col, sales_df.columns))
        for rule in (repaired_amount, repaired_price, is_consistent)
    ]
    for amount, quantity, price, new_amount, new_price, consistent in sales_df.select(
        "*", *rules
    ).collect():
        derived_amount = None if None in (quantity, price) else quantity * abs(price)
        derived_price = (
            int(amount / quantity) if amount is not None and quantity else None
        )
        assert new_amount == (amount if (amount or 0) > 0 else derived_amount)
        assert new_price == (price if (price or 0) > 0 else derived_price)
        all_non_null = None not in (amount, quantity, price)
        assert consistent == (
            all_non_null
            and min(amount, quantity, price) >= 0
            and amount == quantity * price
        )


def test_normalize_key_uppercases_and_trims_only_trailing_spaces(spark):
    keys = {
        "aw1  ": "AW1",
        " aw1": " AW1",
        "aw1\t": "AW1\t",
        "é\u00a0": "É\u00a0",
        "  ": "",
        None: None,
    }
    assert apply(spark, normalize_key("v"), keys) == list(keys.values())
    assert apply(spark, expr(normalize_key_sql("v")), keys) == list(keys.values())


def test_has_surrounding_spaces_ignores_other_whitespace(spark):
    cases = {
        " a": True,
        "a ": True,
        " ": True,
        "a b": False,
        "a\t": False,
        "": False,
        None: None,
    }
    assert apply(spark, has_surrounding_spaces(col("v")), cases) == list(cases.values())


def test_prefix_is_stripped_once_ignoring_case(spark):
    keys = {
        "NASAW1": "AW1",
        "nasaw1 ": "aw1 ",
        "NASNASAW1": "NASAW1",
        " NASAW1": " NASAW1",
        "NAS": "",
        None: None,
    }
    assert apply(spark, strip_prefix(col("v"), "NAS"), keys) == list(keys.values())


def test_separators_are_stripped_only_when_prefix_matches(spark):
    keys = {
        "AW-1-2": "AW12",
        "aw-1 ": "aw1 ",
        "AW1-2": "AW1-2",
        "AW -1": "AW -1",
        None: None,
    }
    assert apply(spark, strip_separator(col("v"), "-", only_after="AW-"), keys) == list(
        keys.values()
    )


def test_concat_flag_names_lists_true_flags_in_order(spark):
    flag_names = concat_flag_names(
        {"positive": col("v") > 0, "even": col("v") % 2 == 0}
    )
    assert apply(spark, flag_names, [2, 1, -1, None], "int") == [
        "positive,even",
        "positive",
        "",
        "",
    ]


def test_age_increments_on_birthday(spark):
    ages = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    assert apply(spark, age_on(col("v"), date(2025, 2, 28)), ages, "date") == list(
        ages.values()
    )


def test_as_timestamp_ntz_ignores_session_time_zone(spark):
    dst_gap_time = datetime(2025, 3, 9, 2, 30)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert apply(spark, as_timestamp_ntz(dst_gap_time), [""]) == [dst_gap_time]
