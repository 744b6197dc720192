"""K-means clustering that refines a given initial assignment."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    count_if,
    expr,
    lit,
    struct,
)

from starmill.frames import with_column_no_inline

# Squared distances below this are treated as floating-point error.
_DISTANCE_EPSILON = 1e-24

Centroids = Mapping[int, Sequence[float]]


def _assign_nearest_centroid(
    points: DataFrame, features: Sequence[str], centroids: Centroids, name: str
) -> DataFrame:
    """Add the nearest centroid's label as column ``name`` and the squared distance to it as ``_distance``."""

    def squared_distance_sql(index: int) -> str:
        deltas = (
            f"({feature} - _centres[{index}][{axis}])"
            for axis, feature in enumerate(features)
        )
        return " + ".join(f"{delta} * {delta}" for delta in deltas)

    labels = sorted(centroids)
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroids[label])})"
        for label in labels
    )
    nearest_sql = f"element_at(array({', '.join(map(str, labels))}), int(array_position(_distances, _distance)))"
    return (
        # Pass centroids as a column instead of inlined literals so the generated code is the same in every iteration.
        with_column_no_inline(points, "_centres", expr(f"array({centroids_sql})"))
        .withColumn(
            "_distances",
            expr(f"array({', '.join(map(squared_distance_sql, range(len(labels))))})"),
        )
        .withColumn("_distance", array_min("_distances"))
        .withColumn(name, expr(nearest_sql))
        .drop("_centres", "_distances")
    )


def refine_clusters(
    points: DataFrame,
    features: Sequence[str],
    initial_cluster: Column,
    k: int,
    tolerance: float = 0.01,
    max_passes: int = 1000,
) -> DataFrame:
    """Assign each point a ``cluster`` from 0 to ``k - 1`` using Lloyd's algorithm.

    MLlib's k-means does not accept initial centroids. Starting from the means of the ``initial_cluster``
    groups makes the result reproducible and never worse than that assignment. All labels are used if
    there are at least ``k`` distinct points. Converges once the fraction of points that would be
    reassigned is at most ``tolerance``, and raises ``RuntimeError`` if that takes more than ``max_passes``
    iterations. Each iteration scans ``points`` once and collects ``k`` rows.
    """
    mean = array(*(avg(name) for name in features)).alias("mean")
    stat_exprs = [
        mean,
        count("*").alias("size"),
        count_if(expr("NOT cluster <=> nearest")).alias("moved"),
        F.max("_distance").alias("radius"),
    ]
    centroids = dict(points.groupBy(initial_cluster.cast("int")).agg(mean).collect())
    clustered = unclustered = points.withColumn("cluster", lit(None).cast("int"))
    if not centroids:
        return unclustered

    for _ in range(max_passes):
        with_nearest = _assign_nearest_centroid(
            clustered, features, centroids, "nearest"
        )
        cluster_stats = with_nearest.groupBy("nearest").agg(*stat_exprs).collect()
        if sum(row.moved for row in cluster_stats) <= tolerance * sum(
            row.size for row in cluster_stats
        ):
            return clustered
        clustered = _assign_nearest_centroid(
            points, features, centroids, "cluster"
        ).drop("_distance")
        centroids = {row.nearest: row.mean for row in cluster_stats}

        empty_clusters = [label for label in range(k) if label not in centroids]
        if (
            empty_clusters
            and max(row.radius for row in cluster_stats) > _DISTANCE_EPSILON
        ):
            farthest_point = F.max(
                struct("_distance", array(*features).alias("point"))
            )["point"]
            centroids[empty_clusters[0]], clustered = (
                with_nearest.agg(farthest_point).first()[0],
                unclustered,
            )
    raise RuntimeError(f"k-means has not settled after {max_passes} passes")
