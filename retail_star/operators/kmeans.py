"""Weighted k-means from given initial centroids, deterministic regardless of how the points are partitioned.

Spark's built-in k-means samples its initial centroids per partition and sums in floating point, so reruns can
differ. Here the caller supplies the initial centroids and sums use exact decimals. Only the centroids are held
in memory.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, expr, from_json, lit

# Centroids are embedded in the query plan as a literal; this many take a few megabytes.
MAX_CENTRES = 250_000

_CENTROID_TYPE = "struct<number: int, at: array<double>>"
_GROUPS_TYPE = f"array<struct<pivot: array<double>, radius: double, members: array<{_CENTROID_TYPE}>>>"

# Widens the group pruning bounds so that rounding errors can never prune the nearest centroid.
_TOLERANCE_FACTOR = 1.000001


def assign_centroids(
    points: DataFrame, features: Sequence[str], centroids: np.ndarray
) -> DataFrame:
    """Assign each point to its nearest centroid.

    Adds ``centre``, a struct of the centroid's squared ``distance``, 0-based index ``number`` and coordinates ``at``.
    The k centroids are split into about sqrt(k) groups. The triangle inequality prunes most groups, so a point
    is compared with a small multiple of sqrt(k) centroids, and the result is still exact.
    """

    def squared_distance(coords: str) -> str:
        return " + ".join(
            f"pow({feature} - {coords}[{axis}], 2)"
            for axis, feature in enumerate(features)
        )

    distances = f"transform(_near, c -> struct({squared_distance('c.at')} AS distance, c.number, c.at))"
    return (
        points.withColumn(
            "_groups",
            from_json(lit(json.dumps(_group_centroids(centroids))), _GROUPS_TYPE),
        )
        .withColumn(
            "_gaps",
            expr(f"transform(_groups, g -> sqrt({squared_distance('g.pivot')}))"),
        )
        .withColumn("_bound", array_min("_gaps") * _TOLERANCE_FACTOR)
        .withColumn(
            "_near",
            expr(
                "flatten(filter(_groups, (g, i) -> _gaps[i] - g.radius <= _bound).members)"
            ),
        )
        .select(*points.columns, array_min(expr(distances)).alias("centre"))
    )


def fit_centroids(
    points: DataFrame,
    features: Sequence[str],
    weight: str,
    initializations: Sequence[np.ndarray],
    tolerance: float = 0.005,
) -> np.ndarray:
    """Fit centroids with Lloyd's algorithm, starting from the lowest-cost initialization.

    Stops when the relative cost reduction from another step would be at most ``tolerance``.
    """
    trials = [
        (*lloyd_step(points, features, weight, init), init) for init in initializations
    ]
    cost, cost_reduction, means, centroids = min(trials, key=lambda trial: trial[0])
    while cost_reduction > tolerance * cost:
        centroids = means
        cost, cost_reduction, means = lloyd_step(points, features, weight, centroids)
    return centroids


def lloyd_step(
    points: DataFrame, features: Sequence[str], weight: str, centroids: np.ndarray
) -> tuple[float, float, np.ndarray]:
    """Return the cost of ``centroids``, the cost reduction from moving each to its cluster mean, and those means."""

    def exact_weighted_sum(term: str) -> Column:
        return expr(f"double(sum(cast({weight} * ({term}) AS decimal(38,18))))")

    offsets = [
        exact_weighted_sum(f"{feature} - centre.at[{axis}]")
        for axis, feature in enumerate(features)
    ]
    clusters = assign_centroids(points, features, centroids).groupBy("centre.number")
    cluster_stats = clusters.agg(
        F.sum(weight), exact_weighted_sum("centre.distance"), *offsets
    ).collect()
    cost = 0.0
    cost_reduction = 0.0
    means = centroids.copy()
    for index, cluster_weight, cluster_cost, *offset_sums in sorted(cluster_stats):
        if cluster_cost:
            means[index] += np.array(offset_sums) / cluster_weight
        cost += cluster_cost
        cost_reduction += cluster_weight * float(
            np.sum((means[index] - centroids[index]) ** 2)
        )
    return cost, cost_reduction, means


def _group_centroids(centroids: np.ndarray) -> list[dict]:
    """Repeatedly bisect the centroids along their widest axis until each group has about sqrt(k) members."""
    if len(centroids) > MAX_CENTRES:
        raise ValueError(f"At most {MAX_CENTRES} centres are supported.")
    pending, groups = [np.arange(len(centroids))], []
    while pending and len(centroids):
        indices = pending.pop()
        coords = centroids[indices]
        if len(indices) > max(8, math.isqrt(len(centroids))):
            widest_axis = np.ptp(coords, axis=0).argmax()
            pending += np.array_split(indices[coords[:, widest_axis].argsort()], 2)
            continue
        pivot = coords[np.linalg.norm(coords - coords.mean(axis=0), axis=1).argmin()]
        radius = float(np.linalg.norm(coords - pivot, axis=1).max())
        members = [
            {"number": int(index), "at": centroids[index].tolist()} for index in indices
        ]
        groups.append(
            {
                "pivot": pivot.tolist(),
                "radius": radius * _TOLERANCE_FACTOR,
                "members": members,
            }
        )
    return groups
