"""Running sums, ranks and exact quantiles over integers, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, shiftright, struct

from starmill.functions.numbers import int_divide
from starmill.operators.joins import lookup

# A band is a range bucket of 65,536 consecutive integers.
_BAND_BITS = 16


def running_sums(
    df: DataFrame, order_col: str, measure_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative sum of ``measure_col`` as ``running`` and its group total as ``overall``.

    ``order_col`` must be a non-null integer that is unique within its group. The row-level window is
    partitioned by band, so the group-level window only processes one subtotal per band.
    """
    banded = df.withColumn(
        "_band", struct(*within, shiftright(order_col, _BAND_BITS).alias("_number"))
    )
    group_window = Window.partitionBy(*(f"_band.{name}" for name in within))
    band_offsets = (
        banded.groupBy("_band")
        .agg(F.sum(measure_col).alias("_subtotal"))
        .select(
            "_band",
            (
                F.sum("_subtotal").over(group_window.orderBy("_band._number"))
                - col("_subtotal")
            ).alias("_before"),
            F.sum("_subtotal").over(group_window).alias("overall"),
        )
    )
    band_running_sum = F.sum(measure_col).over(
        Window.partitionBy("_band").orderBy(order_col)
    )
    return (
        banded.withColumn("_in_band", band_running_sum)
        .join(band_offsets, "_band")
        .select(
            *df.columns, (col("_before") + col("_in_band")).alias("running"), "overall"
        )
    )


def _cumulative_counts(
    df: DataFrame, value_col: str, within: Sequence[str]
) -> DataFrame:
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*within, value_col)
        .agg(count("*").alias("_rows"))
    )
    return running_sums(counts, value_col, "_rows", within)


def quantile_position(row_count: Column, percent: Column | int) -> Column:
    """Return the 1-based nearest-rank position of a percentile: ``ceil(row_count * percent / 100)``."""
    return int_divide(row_count * percent + 99, 100)


def exact_percentiles(
    df: DataFrame, value_col: str, percents: Sequence[int], within: Sequence[str] = ()
) -> DataFrame:
    """Compute exact nearest-rank percentiles of ``value_col``, with one row per group and ``percent``."""
    position = quantile_position(col("overall"), col("percent"))
    return (
        _cumulative_counts(df, value_col, within)
        .withColumn("percent", explode(lit(list(percents))))
        .filter(position.between(col("running") - col("_rows") + 1, col("running")))
        .select(*within, "percent", value_col)
    )


def rank_descending(
    df: DataFrame, value_col: str, rank_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank_col``, each row's rank in its group by descending ``value_col``. Ties share a rank and leave gaps.

    ``df`` is evaluated more than once, so materialize it first if it is expensive to compute.
    """
    join_key = struct(*within, value_col).alias("_tie")
    ranks = _cumulative_counts(df, value_col, within).select(
        join_key, (col("overall") - col("running") + 1).alias(rank_col)
    )
    return lookup(df.select("*", join_key), {"_tie": ranks}).select(
        *df.columns, rank_col
    )
