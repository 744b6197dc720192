"""Gapless global row numbers without a single-partition sort.

``row_number()`` over an unpartitioned window sends every row to a single task. Here the rows are range
partitioned instead, and each range is numbered independently and offset by the sizes of the preceding ranges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from starmill.session import shuffle_partitions
from starmill.storage.scratch import materialize

# A view's range boundaries and offsets are sent to every task, so the number of ranges is capped.
MAX_VIEW_RANGES = 8192
VIEW_RANGES_PER_PARTITION = 8
DUPLICATES_PER_CHUNK = 1024


def _compute_partition_offsets(sorted_df: DataFrame) -> list[int]:
    """Return the offset that converts each partition's consecutive ``_place`` ids into global row numbers.

    Only one row per shuffle partition is collected to the driver.
    """
    partition_stats = (
        sorted_df.groupBy("_range").agg(count("*"), F.max("_place")).collect()
    )
    offsets, last_row_number = {0: 0}, 0
    for index, size, max_id in sorted(partition_stats):
        last_row_number += size
        offsets[index] = last_row_number - max_id
    return [offsets.get(index, 0) for index in range(max(offsets) + 1)]


def number_rows(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Prepend column ``name`` with a 64-bit row number, starting at 1 and ordered by ``order``.

    Spark samples the range boundaries, which could change on re-evaluation, so the sorted rows are
    materialized immediately. Select only the columns you need before calling this.
    """
    # The partition id breaks ties, so even a large group of duplicate rows is spread over many ranges.
    partitioned = df.withColumn("_task", spark_partition_id()).repartitionByRange(
        *order, "_task"
    )
    position_cols = [
        spark_partition_id().alias("_range"),
        monotonically_increasing_id().alias("_place"),
    ]
    sorted_df = materialize(
        partitioned.sortWithinPartitions(*order).select(*df.columns, *position_cols)
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in _compute_partition_offsets(sorted_df)
    )
    return sorted_df.select(
        expr(f"_place + array({offsets_sql})[_range]").alias(name), *df.columns
    )


def _with_range_sql(query: str, num_ranges: int) -> str:
    """Build a SELECT that adds ``_range``, the number of boundaries in ``_cuts`` below ``_key``.

    The binary search is unrolled so that it runs in generated code.
    """
    query = f"SELECT *, 0 AS _range FROM ({query})"
    for power in reversed(range((num_ranges - 1).bit_length())):
        step = f"if(get(_cuts, _range + {2**power - 1}) < _key, {2**power}, 0)"
        query = f"SELECT * EXCEPT (_range), _range + {step} AS _range FROM ({query})"
    return query


def _range_bounds_sql(keyed: str, num_ranges: int, weight: str) -> str:
    """Build a scalar subquery for each range's upper bound (``cuts``) and total preceding weight (``offsets``).

    Keys are hashed into buckets, and the key with the smallest hash in each bucket becomes a range boundary.
    """
    bucket = f"pmod(xxhash64(_key), {num_ranges - 1})"
    sample = f"SELECT min(struct(xxhash64(_key), _key))._key AS cut FROM {keyed} GROUP BY {bucket}"
    with_bounds = f"SELECT *, (SELECT sort_array(collect_list(cut)) FROM ({sample})) AS _cuts FROM {keyed}"
    sizes = f"SELECT max(_key) AS cut, sum({weight}) AS size FROM ({_with_range_sql(with_bounds, num_ranges)}) GROUP BY _range"
    offsets = "aggregate(parts.size, array(0L), (sums, size) -> array_append(sums, element_at(sums, -1) + size))"
    range_stats = (
        f"SELECT sort_array(collect_list(struct(cut, size))) AS parts FROM ({sizes})"
    )
    return (
        f"SELECT struct(parts.cut AS cuts, {offsets} AS offsets) FROM ({range_stats})"
    )


def running_total_sql(
    spark: SparkSession,
    relation: str,
    order: Sequence[str],
    name: str,
    weight: str = "1",
) -> str:
    """Build a SELECT that prepends the running total of ``weight``, for views, which cannot materialize data.

    ``order`` sorts ascending with nulls first and must be unique per row. The ranges depend only on the data, so
    the result is deterministic. This costs two extra scans of the ``order`` columns of ``relation``.
    """
    sort_key = ", ".join(order)
    num_ranges = min(
        MAX_VIEW_RANGES, VIEW_RANGES_PER_PARTITION * shuffle_partitions(spark)
    )
    # Use subqueries instead of a CTE, which Spark prunes incorrectly when a plan uses the result twice.
    keyed = f"(SELECT *, struct({sort_key}) AS _key FROM {relation})"
    # Spark never inlines a generator's output into its references, so the bounds appear only once in the plan.
    with_bounds = f"SELECT *, inline(array(({_range_bounds_sql(keyed, num_ranges, weight)}))) AS (_cuts, _offsets) FROM {keyed}"
    with_range = _with_range_sql(with_bounds, num_ranges)
    with_offset = f"SELECT * EXCEPT (_cuts, _offsets), _offsets[_range] AS _offset FROM ({with_range})"
    running_sum = f"sum({weight}) OVER (PARTITION BY _range ORDER BY {sort_key} ROWS UNBOUNDED PRECEDING)"
    return f"SELECT _offset + {running_sum} AS {name}, * EXCEPT (_key, _range, _offset) FROM ({with_offset})"


def last_row_numbers_sql(
    spark: SparkSession, relation: str, order: Sequence[str], name: str
) -> str:
    """Build a SELECT of the distinct ``order`` values, each with its row count (``copies``) and last row number."""
    value_counts = (
        f"(SELECT {', '.join(order)}, count(*) AS copies FROM {relation} GROUP BY ALL)"
    )
    return running_total_sql(spark, value_counts, order, name, "copies")


def row_number_sql(
    spark: SparkSession, relation: str, order: Sequence[str], name: str
) -> str:
    """Build the SQL equivalent of ``number_rows`` over the ``order`` columns.

    Duplicate rows are counted, numbered as a group, and then expanded again in chunks distributed across tasks.
    """
    column_list = ", ".join(order)
    chunks = f"""
        SELECT /*+ REPARTITION(_last, _lot) */ *, explode(sequence(0L, copies - 1, {DUPLICATES_PER_CHUNK})) AS _lot
        FROM ({last_row_numbers_sql(spark, relation, order, "_last")})"""
    row_numbers = f"sequence(_last - least(_lot + {DUPLICATES_PER_CHUNK}, copies) + 1, _last - _lot)"
    return f"SELECT explode({row_numbers}) AS {name}, {column_list} FROM ({chunks})"
