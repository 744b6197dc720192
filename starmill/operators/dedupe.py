"""Deduplication of rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from starmill.operators.joins import lookup


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    aggregates: Sequence[Column] = (),
) -> DataFrame:
    """Return the first row for each key, sorted by ``order`` ascending with nulls last.

    The remaining columns break ties, so the result never depends on row order or partitioning.
    ``aggregates`` are computed over all rows of the key and appended as extra columns.

    Uses an aggregation instead of a window, so each task shuffles at most one row per key.
    """
    sort_fields = []
    for index, term in enumerate(order):
        name, value = (
            (term, col(term)) if isinstance(term, str) else (f"_by{index}", term)
        )
        sort_fields += [value.isNull().alias(f"_null{index}"), value.alias(name)]
    key_and_sort_cols = {*keys, *(term for term in order if isinstance(term, str))}
    row_struct = struct(
        *sort_fields, *(name for name in df.columns if name not in key_and_sort_cols)
    )
    grouped = df.groupBy(*keys).agg(F.min(row_struct).alias("_first"), *aggregates)
    output_cols = [name if name in keys else f"_first.{name}" for name in df.columns]
    return grouped.select(*output_cols, *grouped.columns[len(keys) + 1 :])


def filter_latest_delivery(df: DataFrame, key: str, delivery_col: str) -> DataFrame:
    """Keep all rows with the highest ``delivery_col`` value for each key. Rows with a null key are always kept."""
    delivery_bounds = df.groupBy(key).agg(
        F.min(delivery_col).alias("_first"), F.max(delivery_col).alias("_last")
    )
    redelivered = delivery_bounds.filter("_first < _last").select(key, "_last")
    joined = lookup(df, {key: redelivered})
    return joined.filter(isnull("_last") | (col(delivery_col) == col("_last"))).select(
        df.columns
    )
