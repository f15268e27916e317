"""K-means over histograms, where a cluster's centroid is the normalized sum of its members' counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.operators.frames import aggregate_by
from ridelake.storage.scratch import materialize

Vector = list[float]


def cluster_histograms(
    histograms: DataFrame, key: str, bins: int, clusters: int
) -> DataFrame:
    """Normalize each row's integer array ``counts`` and run k-means until the centroids converge.

    Returns ``key``, ``total``, ``cluster`` (its smallest key) and the ``distance`` to the centroid.

    MLlib's k-means initializes randomly and may return fewer clusters than requested. Here a missing
    centroid is always seeded from the row with the highest loss, so there are fewer clusters only if there
    are fewer distinct normalized histograms, and the result does not depend on partitioning. Only
    per-cluster summaries are collected to the driver.
    """
    points = histograms.selectExpr(
        key, "counts", "aggregate(counts, 0L, (sum, count) -> sum + count) AS total"
    )
    points = materialize(
        points.selectExpr("*", "transform(counts, count -> count / total) AS shape")
    )
    centroid_expr = F.expr(
        f"array({', '.join(f'sum(counts[{i}]) / sum(total)' for i in range(bins))})"
    )
    max_loss_expr = F.expr(
        f"max(struct(total * distance * distance AS loss, {key}, shape))"
    )

    centroids: list[Vector] = [[0.0] * bins]
    while True:
        assigned = _with_nearest_centroid(points, centroids)
        stats = aggregate_by(
            assigned,
            "centre",
            shape=centroid_expr,
            smallest=F.min(key),
            worst=max_loss_expr,
        ).collect()
        stats.sort(key=lambda cluster: cluster.centre)
        new_centroids = [cluster.shape for cluster in stats]
        max_loss_point = max((cluster.worst for cluster in stats), default=None)
        if max_loss_point and max_loss_point.loss > 0 and len(new_centroids) < clusters:
            new_centroids.append(max_loss_point.shape)
        if new_centroids == centroids or not stats:
            break
        centroids = new_centroids
    labels = F.lit([cluster.smallest for cluster in stats]).cast(
        f"array<{dict(points.dtypes)[key]}>"
    )
    return assigned.select(
        key, "total", labels[F.col("centre")].alias("cluster"), "distance"
    )


def _with_nearest_centroid(points: DataFrame, centroids: list[Vector]) -> DataFrame:
    """Add the index of each row's nearest centroid as ``centre``, and the Euclidean ``distance`` to it."""
    literals = ", ".join(
        f"array({', '.join(f'{value!r}d' for value in centroid)})"
        for centroid in centroids
    )
    squared_diffs = "zip_with(shape, point, (own, other) -> pow(own - other, 2))"
    distance = f"sqrt(aggregate({squared_diffs}, 0d, (sum, square) -> sum + square))"
    nearest = f"array_min(transform(array({literals}), (point, at) -> struct({distance} AS distance, at AS centre)))"
    return points.selectExpr("*", f"inline(array({nearest}))")
