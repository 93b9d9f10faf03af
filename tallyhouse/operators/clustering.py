"""Weighted k-means for a few standardized features.

MLlib's k-means may return fewer than k clusters when the data is heavily skewed towards one point.
This implementation picks the initial centroids from several trials on a small grid summary,
reinitializes empty clusters, and runs Lloyd's algorithm on Spark until the assignments converge.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    expr,
    greatest,
    least,
    lit,
    max_by,
    rint,
    when,
)

# The seeding grid has half-unit cells out to four standard deviations: 17 cells per feature.
_CELLS_PER_UNIT = 2
_GRID_RADIUS = 4
_MAX_FEATURES = 4
_SEED_TRIALS = 16
_SEED_ITERATIONS = 25


def k_means(
    points: DataFrame,
    features: Sequence[str],
    weight: str,
    k: int,
    tolerance: float = 1e-3,
) -> DataFrame:
    """Add a zero-based ``cluster`` column to checkpointed, standardized points (mean 0, stddev 1).

    At most a ``tolerance`` fraction of the total weight is closer to another cluster's centroid
    than to its own. All ``k`` clusters are non-empty if there are at least ``k`` distinct points.
    """
    if len(features) > _MAX_FEATURES:
        raise ValueError(
            f"The seeding grid is too large beyond {_MAX_FEATURES} features."
        )
    centroids = _init_centroids(points, features, weight, k)
    if not centroids:
        return points.withColumn("cluster", lit(0))
    previous_cluster = None
    while True:
        cluster, distance = _find_nearest_centroid(features, centroids)
        is_reassigned = (
            lit(True) if previous_cluster is None else cluster != previous_cluster
        )
        stats = sorted(
            points.groupBy(cluster.alias("cluster"))
            .agg(
                _weighted_mean(features, weight).alias("centre"),
                F.sum(weight).alias("weight"),
                F.sum(when(is_reassigned, col(weight)).otherwise(0)).alias("moved"),
                sum(F.max(name) - F.min(name) for name in features).alias("extent"),
            )
            .collect()
        )
        splittable = [row["cluster"] for row in stats if row["extent"] > 0]
        centroids = [row["centre"] for row in stats]
        reassigned_ratio = sum(row["moved"] for row in stats) / sum(
            row["weight"] for row in stats
        )
        if len(stats) < k and splittable:
            farthest_point = max_by(array(*features), distance)
            centroids.append(
                points.filter(cluster.isin(splittable)).agg(farthest_point).first()[0]
            )
            previous_cluster = None
        elif reassigned_ratio <= tolerance:
            return points.withColumn("cluster", previous_cluster)
        else:
            previous_cluster = cluster


def _find_nearest_centroid(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> tuple[Column, Column]:
    """Return the index of the nearest centroid and the squared distance to it."""
    offsets = [
        [f"(`{name}` - ({x!r}D))" for name, x in zip(features, c)] for c in centroids
    ]
    distances = [expr(" + ".join(f"{d} * {d}" for d in offset)) for offset in offsets]
    min_distance = array_min(array(*distances))
    return (array_position(array(*distances), min_distance) - 1).cast(
        "int"
    ), min_distance


def _weighted_mean(features: Sequence[str], weight: str) -> Column:
    return array(*(F.sum(col(name) * col(weight)) / F.sum(weight) for name in features))


def _init_centroids(
    points: DataFrame, features: Sequence[str], weight: str, k: int
) -> list[list[float]]:
    """Return the best centroids from several k-means++ runs on the grid cells' weighted means."""
    limit = lit(_GRID_RADIUS)
    cell = [
        rint(greatest(-limit, least(limit, name)) * _CELLS_PER_UNIT)
        for name in features
    ]
    agg_exprs = _weighted_mean(features, weight).alias("at"), F.sum(weight).alias(
        "mass"
    )
    cells = sorted(points.groupBy(*cell).agg(*agg_exprs).select("at", "mass").collect())
    if len(cells) <= k:
        return [row["at"] for row in cells]
    means = np.array([row["at"] for row in cells])
    weights = np.array([row["mass"] for row in cells], dtype=float)
    trials = (
        _run_seed_trial(means, weights, k, np.random.default_rng(n))
        for n in range(_SEED_TRIALS)
    )
    return min(trials)[1]


def _run_seed_trial(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, list[list[float]]]:
    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, draw_weights = points[:0], weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=draw_weights / draw_weights.sum())]
        )
        draw_weights = weights * squared_distances(centroids).min(axis=1)
    for _ in range(_SEED_ITERATIONS):
        labels = squared_distances(centroids).argmin(axis=1)
        for n in np.unique(labels):
            centroids[n] = np.average(
                points[labels == n], axis=0, weights=weights[labels == n]
            )
    return float(weights @ squared_distances(centroids).min(axis=1)), centroids.tolist()
