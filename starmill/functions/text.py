"""Column expressions for comparing and normalizing keys and codes.

"Space" means U+0020 throughout: tabs and non-breaking spaces are treated as ordinary characters.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    replace,
    rtrim,
    substr,
    substring,
    trim,
    upper,
    when,
)

UNKNOWN = "n/a"


def normalize_key(key: Column | str) -> Column:
    """Uppercase and right-trim a key for comparison, since the source systems ignore case and trailing spaces."""
    return upper(rtrim(key))


def normalize_key_sql(key: str) -> str:
    """Return the SQL expression equivalent to ``normalize_key``."""
    return f"upper(rtrim({key}))"


def normalize_code(code: Column | str) -> Column:
    """Uppercase and trim a code for comparison."""
    return upper(trim(code))


def map_codes_to_labels(
    code: Column,
    codes_by_label: Mapping[str, Sequence[str]],
    default: Column | str = UNKNOWN,
) -> Column:
    """Map an already normalized ``code`` to its label, falling back to ``default``."""
    (label, codes), *remaining = codes_by_label.items()
    case_expr = when(code.isin(*codes), label)
    for label, codes in remaining:
        case_expr = case_expr.when(code.isin(*codes), label)
    return case_expr.otherwise(default)


def null_if_unknown(label: Column) -> Column:
    """Replace the ``UNKNOWN`` placeholder with null."""
    return when(label != UNKNOWN, label)


def has_surrounding_spaces(text: Column) -> Column:
    """Check whether ``text`` has leading or trailing spaces."""
    return text.startswith(" ") | text.endswith(" ")


def has_prefix(text: Column, prefix: str) -> Column:
    """Check whether ``text`` starts with ``prefix``, ignoring case."""
    return upper(substring(text, 1, len(prefix))) == prefix.upper()


def strip_prefix(key: Column, prefix: str) -> Column:
    """Remove one leading ``prefix`` from ``key``, ignoring case."""
    return when(has_prefix(key, prefix), substr(key, lit(len(prefix) + 1))).otherwise(
        key
    )


def strip_separator(key: Column, separator: str, only_after: str) -> Column:
    """Remove every ``separator`` from keys that start with ``only_after``, leaving other keys unchanged."""
    return when(has_prefix(key, only_after), replace(key, lit(separator))).otherwise(
        key
    )


def concat_flag_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
