"""Column expressions for decoding, validating and sorting dates."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    get,
    lit,
    make_date,
    trunc,
    unix_date,
    when,
)

from starmill.functions.numbers import int_divide

# Days per month, January to December, in a non-leap year.
_DAYS_IN_MONTH = [31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]


def _has_eight_digits(int_date: Column) -> Column:
    return int_date.between(10_000_000, 99_999_999)


def _split_int_date(int_date: Column) -> tuple[Column, Column, Column]:
    return int_divide(int_date, 10_000), int_divide(int_date, 100) % 100, int_date % 100


def _is_valid_int_date(int_date: Column) -> Column:
    year, month, day = _split_int_date(int_date)
    days_in_month = get(lit([0, *_DAYS_IN_MONTH]), month.cast("int"))
    is_leap_year = year % when(year % 100 == 0, 400).otherwise(4) == 0
    return _has_eight_digits(int_date) & (
        day.between(1, days_in_month) | ((int_date % 10_000 == 229) & is_leap_year)
    )


def decode_int_date(int_date: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid.

    Arithmetic is several times faster than string parsing and never throws on invalid input.
    """
    return when(_is_valid_int_date(int_date), make_date(*_split_int_date(int_date)))


def is_invalid_int_date(int_date: Column) -> Column:
    """Check whether ``int_date`` is non-null but not a valid yyyymmdd date."""
    return int_date.isNotNull() & ~_is_valid_int_date(int_date).eqNullSafe(True)


def int_date_error_reason(int_date: Column) -> Column:
    """Return the reason code for an invalid yyyymmdd date, or null if the input is valid or null."""
    return (
        when(int_date <= 0, "not_positive")
        .when(~_has_eight_digits(int_date), "wrong_length")
        .when(is_invalid_int_date(int_date), "no_such_day")
    )


def null_if_after(date_col: Column, max_date: date) -> Column:
    """Replace dates later than ``max_date`` with null."""
    return when(date_col <= lit(max_date), date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increments by one per calendar month."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def age_on(birth_date: Column, as_of: date) -> Column:
    """Return the age in completed years on ``as_of``, counting a birthday that falls on that date."""
    is_before_birthday = (
        F.month(birth_date) * 100 + dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")


def date_desc_sort_key(date_col: Column | str) -> Column:
    """Return a key that puts the latest dates first when sorted in ascending order."""
    return -unix_date(date_col)


def as_timestamp_ntz(timestamp: datetime) -> Column:
    """Convert ``timestamp`` to a ``timestamp_ntz`` literal, independent of the session and system time zones."""
    return lit(timestamp.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")
