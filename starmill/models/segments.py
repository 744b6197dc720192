"""Customer segmentation by k-means on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from starmill.functions.numbers import int_divide
from starmill.operators.clustering import refine_clusters
from starmill.operators.numbering import number_rows
from starmill.plans.layers import Source
from starmill.reports.customers import rfm_measures
from starmill.storage.audit import DEFAULT_AS_OF
from starmill.storage.scratch import materialize

_MEASURES = ("recency_days", "frequency", "monetary")


def segment_customers(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF, segments: int = 5
) -> DataFrame:
    """Return the RFM measures and k-means ``segment`` of each customer with a purchase.

    The measures are long-tailed, so they are log-transformed and standardized. Clusters are initialized from
    revenue quantiles, the usual manual segmentation, so the result is never worse than that baseline.
    """
    rfm = number_rows(
        rfm_measures(spark, source, as_of), ["monetary", "customer_id"], "place"
    )
    log_features = {f"{name}_z": log1p(greatest(name, lit(0))) for name in _MEASURES}
    stat_exprs = (
        array(avg(value), stddev_pop(value)) for value in log_features.values()
    )
    num_customers, *feature_stats = rfm.agg(count("*"), *stat_exprs).first()
    z_scores = {
        name: (value - mean) / stddev if stddev else lit(0.0)
        for (name, value), (mean, stddev) in zip(
            log_features.items(), feature_stats, strict=True
        )
    }

    points = materialize(rfm.withColumns(z_scores))
    revenue_quantile = int_divide((col("place") - 1) * segments, num_customers)
    clustered = refine_clusters(points, list(z_scores), revenue_quantile, segments)
    return clustered.select("customer_id", *_MEASURES, col("cluster").alias("segment"))
