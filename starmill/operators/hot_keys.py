"""Hot key detection and salting for skewed joins.

When both sides of a join are too large to broadcast, the left side is sampled to detect hot keys, such as
a catch-all customer or null. Left rows with a hot key get one of several salt values, and the matching
right rows are replicated once per value. Sampling only affects task balance, never the join result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    xxhash64,
)

from starmill.frames import from_rows
from starmill.schemas import INT, LONG, TEXT, columns
from starmill.session import shuffle_partitions

SALT = "_salt"
SAMPLE_FRACTION = 0.01
# A key is salted when it would fill more than this fraction of one shuffle partition.
PARTITION_SHARE = 0.25
# Approximate ratio of in-memory size to compressed file size. Spark applies its broadcast threshold to the latter.
MEMORY_PER_FILE_BYTE = 12


class HotKey(NamedTuple):
    """A hot key's hash and the number of salt values its rows are distributed over."""

    hash: int
    salts: int


class HotKeys(dict[str, list[HotKey]]):
    """Hot keys by column name, with the table's estimated row count in ``rows``."""

    rows: int = 0


# PySpark has no public API for the size estimates that ``explain("cost")`` prints, so these three helpers call the JVM.
def _broadcast_limit(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark estimates ``df`` to be small enough to broadcast, so joining it needs no shuffle."""
    return (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= _broadcast_limit(df)
    )


def has_small_inputs(df: DataFrame) -> bool:
    """Return whether the combined inputs of ``df`` fit within the broadcast threshold, making skew negligible."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(index).stats().sizeInBytes() for index in range(leaves.size())
    ) <= _broadcast_limit(df)


def measure(df: DataFrame) -> tuple[int, int]:
    """Return the row count and estimated hash table size in bytes of a DataFrame with a flat schema."""
    text_sizes = (
        coalesce(octet_length(field.name), lit(0))
        for field in df.schema
        if field.dataType == TEXT
    )
    num_rows, size_bytes = df.agg(
        count("*"), F.sum(sum(text_sizes, lit(8 * (len(df.columns) + 2))))
    ).first()
    return num_rows, size_bytes or 0


def get_broadcast_memory_limit(df: DataFrame) -> int:
    """Return the session's broadcast threshold as in-memory bytes, or a negative value if broadcasts are disabled."""
    return MEMORY_PER_FILE_BYTE * _broadcast_limit(df)


def find_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    tasks: int | None = None,
    rows_per_task: float = math.inf,
) -> HotKeys:
    """Detect the hot values of each key column in one pass. Each column has fewer than four per shuffle partition.

    ``tasks`` overrides the session's shuffle partition count. Pass ``rows_per_task`` if the partition count
    will be increased as needed to keep partitions within that many rows.
    """
    hot_keys = HotKeys({key: [] for key in keys})
    if not keys:
        return hot_keys
    num_buckets = math.ceil(
        (tasks or shuffle_partitions(rows.sparkSession)) / PARTITION_SHARE
    )
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=1)
    hashes = sample.select(
        posexplode(array(*(xxhash64(key) for key in keys))).alias("column", "hash")
    )
    # Each column's subtotal row has a null hash and holds the sample size.
    counts = hashes.groupingSets(
        [["column", "hash"], ["column"]], "column", "hash"
    ).count()
    max_bucket_size = lit(rows_per_task * PARTITION_SHARE * SAMPLE_FRACTION)
    bucket_size = counts.agg(
        least(F.max("count") / num_buckets, max_bucket_size)
    ).scalar()
    salt_counts = counts.withColumn("salts", ceil(col("count") / bucket_size))
    for row in salt_counts.filter("salts > 1").collect():
        if row.hash is None:
            hot_keys.rows = round(row["count"] / SAMPLE_FRACTION)
        else:
            hot_keys[keys[row.column]].append(HotKey(row.hash, row.salts))
    return hot_keys


def add_salt(
    rows: DataFrame, other: DataFrame, key: str, hot_keys: Sequence[HotKey]
) -> tuple[DataFrame, DataFrame]:
    """Add a ``SALT`` column to both sides. Joining on ``key`` and the salt is equivalent to joining on ``key``."""
    hot_keys_df = broadcast(
        from_rows(rows.sparkSession, hot_keys, columns(_hash=LONG, _salts=INT))
    )
    # Both sides must hash the same type, or a hot key would be salted on one side only.
    key_hash = xxhash64(col(key).try_cast(rows.schema[key].dataType.simpleString()))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, key_hash == col("_hash"), "left").select(
            *df.columns, salt.alias(SALT)
        )

    # Unlike a random salt, this is deterministic across task retries. The partition id spreads out duplicate rows.
    row_salt = pmod(xxhash64(spark_partition_id(), *rows.columns), col("_salts")).cast(
        "int"
    )
    all_salts = explode(sequence(lit(0), coalesce("_salts", lit(1)) - 1))
    return with_salt(rows, coalesce(row_salt, lit(0))), with_salt(other, all_salts)
