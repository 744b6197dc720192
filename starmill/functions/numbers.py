"""Column expressions for integer arithmetic and repairing sales amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def total(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def repaired_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``amount`` if positive, otherwise ``quantity * abs(price)`` using 64-bit arithmetic."""
    return when(amount > 0, amount).otherwise(quantity * F.abs(price.cast("long")))


def repaired_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return ``price`` if positive, otherwise ``amount div quantity`` (null if the quantity is 0)."""
    return when(price > 0, price).when(quantity != 0, int_divide(amount, quantity))


def is_consistent(amount: Column, quantity: Column, price: Column) -> Column:
    """Check that all inputs are non-null and non-negative, and ``amount == quantity * price``. Never returns null."""
    is_valid = (
        (quantity >= 0) & (price >= 0) & (amount == quantity * price.cast("long"))
    )
    return is_valid.eqNullSafe(True)
