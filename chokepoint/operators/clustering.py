"""k-means refinement of an initial clustering. Points stay on the executors; only the k centroids are collected."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    col,
    lit,
    posexplode,
    sqrt,
    struct,
    transform,
    zip_with,
)

from chokepoint.functions.numbers import array_literal

# Distances to a centroid below this threshold are treated as floating-point error.
_DISTANCE_EPSILON = 1e-12


def refine_clusters(points: DataFrame, k: int, tolerance: float = 1e-4) -> DataFrame:
    """Reassign points among at most `k` clusters until no centroid moves by more than `tolerance`.

    `points` has a `vector` of doubles and an initial `cluster`. It is scanned on every iteration, so it should be
    checkpointed. The result has the final `cluster` and the `distance` to its centroid. The sum of squared
    distances never increases, so the result is no worse than the initial assignment. A missing or empty cluster
    is reinitialized at the point farthest from its nearest centroid.
    """
    means = _compute_centroids(points)
    while means:
        centroids = _fill_missing_centroids(points, list(means.values()), k)
        distances = _centroid_distances(centroids)
        assigned = points.withColumn(
            "cluster", array_position(distances, array_min(distances)) - 1
        )
        means = _compute_centroids(assigned)
        if (
            len(means) == len(centroids)
            and max(map(math.dist, centroids, means.values())) <= tolerance
        ):
            return assigned.withColumn(
                "distance", _centroid_distances(list(means.values()))[col("cluster")]
            )
    return points.withColumns(
        {"cluster": lit(None).cast("bigint"), "distance": lit(None).cast("double")}
    )


def _compute_centroids(points: DataFrame) -> dict[int, list[float]]:
    coordinates = points.select("cluster", posexplode("vector").alias("axis", "value"))
    centroids = {}
    for cluster, _, value in sorted(
        coordinates.groupBy("cluster", "axis").avg("value").collect()
    ):
        if not math.isfinite(value):
            raise ValueError(
                f"cluster {cluster} has a point that is not finite, so its mean could never settle"
            )
        centroids.setdefault(cluster, []).append(value)
    return centroids


def _fill_missing_centroids(
    points: DataFrame, centroids: list[list[float]], k: int
) -> list[list[float]]:
    while len(centroids) < k:
        distance, vector = points.agg(
            F.max(struct(array_min(_centroid_distances(centroids)), "vector"))
        ).first()[0]
        if distance <= _DISTANCE_EPSILON:
            break
        centroids = [*centroids, vector]
    return centroids


def _centroid_distances(centroids: list[list[float]]) -> Column:
    def euclidean_distance(centroid: Column) -> Column:
        squared_diffs = zip_with("vector", centroid, lambda x, y: (x - y) * (x - y))
        return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))

    return transform(array_literal(centroids, "array<double>"), euclidean_distance)
