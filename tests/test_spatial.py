"""Compare spatial jobs with brute-force all-pairs SQL, using enough stores to build a multi-level index."""

from __future__ import annotations

import numpy as np
import pytest

from retail_star.operators import spatial
from retail_star.operators.kmeans import assign_centroids
from retail_star.plans import geo
from tests.support import (
    assert_matches_sql_definition,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a spatially skewed dataset and return its directory.

    A third of the stores form one dense cluster. The rest include duplicate coordinates, a long chain of
    points crossing the antimeridian, and outliers around the globe.
    """
    rng = np.random.default_rng(3)
    coords = np.concatenate(
        [
            rng.normal([35.7, 51.4], 0.003, (200, 2)),
            np.tile([35.71, 51.41], (40, 1)),
            rng.normal([35.7, 51.4], 0.03, (200, 2)),
            [[-20, (179.9 + 0.0047 * step + 180) % 360 - 180] for step in range(60)],
            rng.uniform([89.99, -180], [90, 180], (30, 2)),
            rng.uniform([-90, -180], [90, 180], (70, 2)),
        ]
    )
    return write_tables(
        tmp_path_factory.mktemp("crowded"),
        stores=[(str(i), None, lat, lon, None) for i, (lat, lon) in enumerate(coords)],
        tickets=[(i, 1, str(i), None, "2024-03-01") for i in range(0, len(coords), 2)],
        ticket_lines=[
            (i, 1, "p", 1, i - 100, "2024-03-01") for i in range(len(coords))
        ],
    )


@pytest.mark.parametrize(
    "job", [geo.nearest_stores, geo.store_local_share, geo.store_clusters]
)
def test_searches_are_exact_without_broadcasts(
    spark, crowded_dir, as_on_a_cluster, monkeypatch, job
):
    monkeypatch.setattr(spatial, "BROADCAST_BOXES", 16)
    assert_matches_sql_definition(job(spark, crowded_dir), job.__name__, crowded_dir)


def test_radius_search_counts_dense_cluster_without_enumerating_pairs(spark):
    points = spark.range(4000).selectExpr(
        "35.7D + id % 64 / 1e5 AS lat", "51.4D + id DIV 64 / 1e5 AS lon"
    )
    assert (
        spatial.PointIndex(points).within(points, 1.0).count() <= 4000 * spatial.FAN_OUT
    )


def test_assigns_nearest_centroid_when_centroid_groups_are_pruned(spark):
    rng = np.random.default_rng(4)
    centroids = rng.normal(size=(300, 2)) ** 3
    points = rng.normal(size=(500, 2)) ** 3
    points_df = spark.createDataFrame(
        [(i, *point) for i, point in enumerate(points.tolist())],
        "id int, x double, y double",
    )
    nearest = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert collect_sorted_rows(
        assign_centroids(points_df, ["x", "y"], centroids).select("id", "centre.number")
    ) == list(enumerate(nearest))
