"""Shared merge helpers for finding pending extracts and upserting rows by key."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from starmill.frames import add_missing_columns
from starmill.operators.joins import balanced_join, count_matches
from starmill.schemas import EXTRACT_DATE
from starmill.storage.marks import (
    APPLIED_EXTRACTS,
    EXTRACT_ROWS,
    NET_LINES,
    WITHDRAWN_EXTRACTS,
)
from starmill.storage.scratch import materialize_with_count, scratch_scope
from starmill.storage.table import PARTITION_COLUMN, Marks, Table

Merge = Callable[[Table, DataFrame, Marks], object]


def is_from_extracts(extract_dates: list[str]) -> Column:
    """Check whether a feed row's extract date is in ``extract_dates`` (ISO strings, as stored in table marks)."""
    return col(EXTRACT_DATE).isin([date.fromisoformat(dt) for dt in extract_dates])


def merge_pending_extracts(
    table: Table, feed: DataFrame, merge_fn: Merge, through: date | None = None
) -> None:
    """Merge the extracts in ``feed`` not yet applied to ``table``, up to and including ``through``.

    ``merge_fn`` receives all pending extracts at once, so a backlog costs one rewrite rather than one per extract.
    It must behave as if they were applied in order, and commit the given marks together with the data.
    Raises ``ValueError`` if an applied extract's row count has changed or an extract arrives out of order.
    """
    marks = table.current().marks
    applied_dates = marks.get(APPLIED_EXTRACTS, [])
    recorded_counts = marks.get(EXTRACT_ROWS, {})
    feed = feed.filter(~is_from_extracts(marks.get(WITHDRAWN_EXTRACTS, [])))
    if through:
        feed = feed.filter(col(EXTRACT_DATE) <= lit(through))
    row_counts = {
        dt.isoformat(): count
        for dt, count in feed.groupBy(EXTRACT_DATE).count().collect()
    }
    for dt, count in sorted(row_counts.items()):
        if recorded_counts.get(dt, count) != count:
            raise ValueError(
                f"extract {dt} had {recorded_counts[dt]} rows and now has {count}; reload {table.location}"
            )
    pending_dates = sorted(row_counts.keys() - applied_dates)
    if not pending_dates:
        return
    if applied_dates and pending_dates[0] < applied_dates[-1]:
        raise ValueError(
            f"extract {pending_dates[0]} came after {applied_dates[-1]} was applied; reload {table.location}"
        )
    with scratch_scope(table.spark):
        marks = {
            APPLIED_EXTRACTS: applied_dates + pending_dates,
            EXTRACT_ROWS: recorded_counts | row_counts,
        }
        merge_fn(table, feed.filter(is_from_extracts(pending_dates)), marks)


def upsert_by_key(
    table: Table,
    key: str,
    rows: DataFrame,
    marks: Marks,
    also_remove: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``rows``, deleting all existing rows whose ``key`` appears in ``rows`` or ``also_remove``.

    Only partitions with deletes are rewritten, and only their ids and delete counts are collected to the driver.
    Null keys never match. Returns the keys of the deleted rows, once per partition that contained them.
    """
    rows, insert_count = materialize_with_count(
        add_missing_columns(rows, table.schema).select(table.schema.names)
    )
    delete_keys = (
        rows.select(key) if also_remove is None else rows.select(key).union(also_remove)
    )
    matches = count_matches(table.read().select(key, table.part()), delete_keys, key)
    delete_counts = dict(matches.groupBy(PARTITION_COLUMN).sum("count").collect())
    if delete_counts:
        # Anti-join on matched keys only: they are often few enough to broadcast, which avoids shuffling existing rows.
        rows = rows.unionByName(
            balanced_join(
                table.read_parts(delete_counts), matches.select(key), key, "left_anti"
            )
        )
    net_row_change = (
        table.current().marks.get(NET_LINES, 0)
        + insert_count
        - sum(delete_counts.values())
    )
    table.rewrite(delete_counts, rows, {**marks, NET_LINES: net_row_change})
    return matches.select(key)
