"""Validation rules for raw sales lines, shared by the quality checks, the review table and the stream monitor."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from starmill.functions.dates import is_invalid_int_date
from starmill.functions.numbers import is_consistent
from starmill.functions.text import has_surrounding_spaces
from starmill.schemas import SALES_DATES


def has_bad_order_number() -> Column:
    """Return whether the order number is null or has leading or trailing spaces."""
    order_number = col("sls_ord_num")
    return order_number.isNull() | has_surrounding_spaces(order_number)


@cache
def has_bad_date() -> Column:
    """Return whether any of the three integer-encoded dates is invalid."""
    return reduce(or_, (is_invalid_int_date(col(col_name)) for col_name in SALES_DATES))


def has_dates_out_of_order() -> Column:
    """Return whether the order date is after the shipping or due date, comparing raw integers even if malformed."""
    return expr("sls_order_dt > least(sls_ship_dt, sls_due_dt)")


def has_bad_amounts() -> Column:
    """Return whether the amount, quantity or price is null, negative or inconsistent with the other two."""
    return ~is_consistent(col("sls_sales"), col("sls_quantity"), col("sls_price"))
