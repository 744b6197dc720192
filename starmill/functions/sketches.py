"""Sketch settings shared by the approximate aggregation jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import spark_partition_id

# Distinct counts are estimated with 2 ** 14 HyperLogLog buckets, for a standard error of 0.8%.
SKETCH_BITS = 14
NUM_MERGE_GROUPS = 512


def merge_group() -> Column:
    """Return a grouping key for the intermediate step of a two-stage sketch merge.

    Without that step, a single task would have to merge the sketches from every scan task.
    """
    return (spark_partition_id() % NUM_MERGE_GROUPS).alias("merge_group")
