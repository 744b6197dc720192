"""Conversion of dated records into versions with validity intervals (SCD Type 2)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    to_date,
    when,
)

# The versions for one key and day are split into at most this many buckets.
BUCKETS_PER_DAY = 256


def end_date_versions(
    df: DataFrame, key: Column, start_col: str, tiebreakers: Sequence[str], end_col: str
) -> DataFrame:
    """Set ``end_col`` to the day before the next version of the same ``key`` starts.

    Versions are ordered by the date or timestamp ``start_col`` and then by ``tiebreakers``, ascending with
    nulls first. The end date is null for the last version and when the next start is null. No rows are dropped.

    A single window per key would send a hot key to one task. However, a version superseded on the
    same day can be end-dated from that day alone. Each day's versions are therefore compared in small
    buckets first, and only the last version in each bucket enters the window over the whole key.
    """
    order = [start_col, *tiebreakers]
    salt = spark_partition_id() % BUCKETS_PER_DAY
    bucketed = df.withColumns(
        {
            "_key": key,
            "_lot": struct(to_date(start_col).alias("day"), salt.alias("part")),
        }
    )

    bucket_window = Window.partitionBy("_key", "_lot").orderBy(*order)
    has_next = lead(lit(True), default=False).over(bucket_window)
    flagged = bucketed.withColumn("_stays_in", when(has_next, col("_lot")))

    cross_bucket_window = Window.partitionBy("_key", "_stays_in").orderBy(*order)
    next_start_date = coalesce(
        "_stays_in.day", lead("_lot.day").over(cross_bucket_window)
    )
    return flagged.withColumn(end_col, date_sub(next_start_date, 1)).drop(
        "_key", "_lot", "_stays_in"
    )


def collapse_to_versions(
    df: DataFrame, key: str, date_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked`` values into one version.

    ``df`` must have at most one row per key and day, which bounds the size of each window. Returns the
    key, ``version_no``, the tracked columns, ``valid_from`` and ``valid_to`` (null for the current version).
    """
    window = Window.partitionBy(key).orderBy(date_col)
    state = struct(*tracked)
    changes = df.withColumn(
        "_opens", ~state.eqNullSafe(lag(state).over(window))
    ).filter("_opens")
    return changes.select(
        key,
        row_number().over(window).alias("version_no"),
        *tracked,
        col(date_col).alias("valid_from"),
        date_sub(lead(date_col).over(window), 1).alias("valid_to"),
    )
