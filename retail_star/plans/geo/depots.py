"""Supply depot placement using weighted k-means on store locations."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, explode, expr, lit, sequence, struct, zeroifnull

from retail_star.functions.sphere import COORDINATE_COLUMNS
from retail_star.operators.kmeans import assign_centroids, fit_centroids
from retail_star.operators.receipts import distinct_non_null_tickets
from retail_star.plans.geo.neighbourhoods import filter_located_stores
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import materialize, materialize_with_count

# Grid sizes for spreading out the initial centroids: cells from 2**9 degrees down to 2**-10 (about 100 metres).
_GRID_EXPONENTS = (-10, 9)


def depot_locations(
    spark: SparkSession, data_dir: str, n_depots: int | None = None
) -> DataFrame:
    """Place depots near high-volume stores and assign each store with valid coordinates to its nearest depot."""
    return place_depots(*read_tables(spark, data_dir, "stores", "tickets"), n_depots)


def place_depots(
    stores: DataFrame, tickets: DataFrame, n_depots: int | None = None
) -> DataFrame:
    """Run weighted k-means on coordinates in degrees, weighting each store by its ticket count plus 1.

    ``n_depots`` defaults to the square root of the number of distinct positions, rounded up. The cost never exceeds
    that of placing depots at the highest-weighted positions, since that is one of the two initializations tried.
    """
    ticket_counts = (
        distinct_non_null_tickets(tickets, "store_id").groupBy("store_id").count()
    )
    weighted_stores = (
        filter_located_stores(stores)
        .join(ticket_counts, "store_id", "left")
        .withColumn("weight", zeroifnull("count") + 1)
    )
    weighted_stores = materialize(weighted_stores.drop("count"), "store-weights")
    positions, n_positions = materialize_with_count(
        weighted_stores.groupBy(*COORDINATE_COLUMNS).agg(
            F.sum("weight").alias("weight")
        ),
        "positions",
    )
    n_depots = n_depots or math.ceil(math.sqrt(n_positions))
    initializations = [
        _select_top_weighted_positions(candidates, n_depots)
        for candidates in (positions, _weight_by_grid_cell(positions))
    ]
    depots = fit_centroids(
        positions, COORDINATE_COLUMNS, "weight", initializations, tolerance=0.002
    )
    return assign_centroids(weighted_stores, COORDINATE_COLUMNS, depots).selectExpr(
        "store_id",
        "weight",
        "centre.number + 1 AS depot_no",
        "centre.at[0] AS depot_lat",
        "centre.at[1] AS depot_lon",
    )


def _select_top_weighted_positions(positions: DataFrame, count: int) -> np.ndarray:
    top_positions = (
        positions.orderBy(desc("weight"), *COORDINATE_COLUMNS)
        .select(*COORDINATE_COLUMNS)
        .take(count)
    )
    return np.array(top_positions, dtype=float).reshape(-1, len(COORDINATE_COLUMNS))


def _weight_by_grid_cell(positions: DataFrame) -> DataFrame:
    """Reweight each grid cell's highest-weighted position by the estimated cost of having no depot in that cell."""
    return (
        positions.withColumn("exponent", explode(sequence(*map(lit, _GRID_EXPONENTS))))
        .withColumn("side", F.pow(lit(2), "exponent"))
        .groupBy(
            "side", expr("floor((lat + 90) / side)"), expr("floor((lon + 180) / side)")
        )
        .agg(
            F.max(struct("weight", *COORDINATE_COLUMNS)).alias("busiest"),
            expr("sum(weight) * side * side").alias("cost"),
        )
        .groupBy("busiest.lat", "busiest.lon")
        .agg(F.max("cost").alias("weight"))
    )
