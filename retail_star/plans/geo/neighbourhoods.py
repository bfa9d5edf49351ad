"""Nearest-neighbour search, local revenue share and spatial clustering of stores.

Distances are great-circle, and stores without valid coordinates are excluded. Coordinates are deduplicated
before each search, so co-located stores share one lookup.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, floor, lit

from retail_star.functions.numbers import TOTAL_TYPE, money_or_zero, sum_money
from retail_star.functions.sphere import (
    COORDINATE_COLUMNS,
    chord_km,
    has_valid_coordinates,
    cartesian_coordinates,
)
from retail_star.operators.graphs import connected_components, label_groups
from retail_star.operators.joins import lookup_join
from retail_star.operators.ranking import top_n_per_group
from retail_star.operators.receipts import distinct_non_null_tickets, with_totals
from retail_star.operators.spatial import PointIndex
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import materialize


def filter_located_stores(stores: DataFrame) -> DataFrame:
    return stores.filter(has_valid_coordinates()).select(
        "store_id", *COORDINATE_COLUMNS
    )


def nearest_stores(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return each store's ``count`` nearest other stores, for use as delivery fallbacks."""
    return find_nearest_neighbours(read_table(spark, data_dir, "stores"), count)


def find_nearest_neighbours(stores: DataFrame, count: int) -> DataFrame:
    """Run an exact k-nearest-neighbour search with no distance limit, breaking ties by store id."""
    located_stores = filter_located_stores(stores)
    # Keep one extra candidate to allow for a self-match. Higher ids at the same position can never be in the top k.
    candidates = top_n_per_group(
        located_stores, COORDINATE_COLUMNS, ["store_id"], count + 1
    ).drop("rank_no")
    index = PointIndex(candidates, neighbor_id=F.min("store_id"))
    nearest_by_position = index.nearest(
        located_stores.select(*COORDINATE_COLUMNS).distinct(),
        count + 1,
        ties=["neighbor_id"],
    )
    neighbours = lookup_join(
        located_stores, nearest_by_position, COORDINATE_COLUMNS, "inner"
    ).filter("neighbor_id != store_id")
    return top_n_per_group(neighbours, ["store_id"], ["rank_no"], count).select(
        "store_id", "rank_no", "neighbor_id", "distance_km"
    )


def store_local_share(
    spark: SparkSession, data_dir: str, radius_km: float = 1.0
) -> DataFrame:
    """Return each store's competitor count and share of revenue within ``radius_km``."""
    return compute_neighbourhood_shares(
        *read_tables(spark, data_dir, "stores", "tickets", "ticket_lines"), radius_km
    )


def compute_neighbourhood_shares(
    stores: DataFrame, tickets: DataFrame, lines: DataFrame, radius_km: float
) -> DataFrame:
    """Compute local revenue shares from the spatial index's per-box aggregates, without enumerating store pairs.

    ``local_share`` is null unless the area's revenue is positive.
    """
    sales = (
        with_totals(distinct_non_null_tickets(tickets, "store_id"), lines)
        .groupBy("store_id")
        .agg(F.sum("total_paid").alias("revenue"))
    )
    store_revenue = (
        filter_located_stores(stores)
        .join(sales, "store_id", "left")
        .withColumn("revenue", money_or_zero("revenue"))
    )
    store_revenue = materialize(
        store_revenue.withColumn("n_stores", lit(1)), "store-revenue"
    )
    aggregates = {"n_stores": F.sum("n_stores"), "revenue": sum_money("revenue")}
    positions = store_revenue.groupBy(*COORDINATE_COLUMNS).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    in_range = PointIndex(positions, **aggregates).within(
        positions.select(*COORDINATE_COLUMNS), radius_km
    )
    area_totals = in_range.groupBy(*COORDINATE_COLUMNS).agg(
        *(expr.alias(f"area_{name}") for name, expr in aggregates.items())
    )
    return lookup_join(store_revenue, area_totals, COORDINATE_COLUMNS).selectExpr(
        "store_id",
        "area_n_stores - 1 AS n_rivals",
        "revenue",
        f"cast(area_revenue - revenue AS {TOTAL_TYPE}) AS rival_revenue",
        "IF(area_revenue > 0, double(revenue) / double(area_revenue), NULL) AS local_share",
    )


def store_clusters(
    spark: SparkSession, data_dir: str, hop_km: float = 0.5
) -> DataFrame:
    """Cluster stores into courier pickup districts connected by store-to-store hops of at most ``hop_km``."""
    return cluster_into_districts(read_table(spark, data_dir, "stores"), hop_km)


def cluster_into_districts(stores: DataFrame, hop_km: float) -> DataFrame:
    """Bucket stores into 3D grid cells and find the connected components of the cell graph.

    Cells are small enough that all stores in a cell are within ``hop_km`` of each other. Each cell has a bounded
    number of neighbours, so the graph stays sparse regardless of store density.
    """
    cell_size = chord_km(hop_km) / math.sqrt(3) * 0.999
    cell_id = concat_ws(
        "/", *(floor(axis / cell_size) for axis in cartesian_coordinates().values())
    )
    located_stores = filter_located_stores(stores).withColumn("cube", cell_id)
    positions = located_stores.select(*COORDINATE_COLUMNS, "cube").distinct()
    index = PointIndex(positions)
    box_key = ["level", "box"]
    boxes_in_range = (
        index.within(positions, hop_km).selectExpr("cube AS u", *box_key).distinct()
    )
    edges = lookup_join(
        boxes_in_range,
        index.members.selectExpr("cube AS v", *box_key).distinct(),
        box_key,
    )
    districts = connected_components(located_stores, "cube", edges)
    return label_groups(
        districts, "component", "store_id", "cluster_id", "cluster_size"
    )
