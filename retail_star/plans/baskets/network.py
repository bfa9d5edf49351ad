"""The product co-purchase graph, where an edge's weight is the number of tickets containing both products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_star.operators.baskets import Baskets, symmetrize_pairs, frequent_pairs
from retail_star.operators.graphs import (
    WeightedGraph,
    communities,
    label_groups,
    page_rank,
)
from retail_star.sources.tables import read_table

# A single co-purchase is treated as noise, so an edge requires at least two.
MIN_TICKETS_PER_EDGE = 2


def build_copurchase_graph(lines: DataFrame) -> tuple[Baskets, WeightedGraph]:
    """Return the baskets and the weighted co-purchase graph over their numeric item ids."""
    baskets = Baskets.from_lines(lines, MIN_TICKETS_PER_EDGE)
    edges = symmetrize_pairs(frequent_pairs(baskets.members, MIN_TICKETS_PER_EDGE))
    return baskets, WeightedGraph(
        edges.selectExpr("a AS u", "b AS v", "n_both AS weight")
    )


def product_copurchase_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted PageRank of each product in the co-purchase graph, with a guaranteed 1% error bound."""
    return rank_by_centrality(read_table(spark, data_dir, "ticket_lines"))


def rank_by_centrality(lines: DataFrame) -> DataFrame:
    baskets, graph = build_copurchase_graph(lines)
    ranked = baskets.describe(page_rank(graph), "node", product_id="product_id")
    return ranked.selectExpr("product_id", "n_links", "degree AS link_weight", "score")


def product_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of co-purchased products, as an alternative to the feed's categories."""
    return detect_copurchase_communities(read_table(spark, data_dir, "ticket_lines"))


def detect_copurchase_communities(lines: DataFrame) -> DataFrame:
    """Return one row per product in the graph. Each community is connected and labelled by its smallest product id."""
    baskets, graph = build_copurchase_graph(lines)
    assignments = baskets.describe(communities(graph), "node", product_id="product_id")
    return label_groups(
        assignments, "component", "product_id", "community_id", "community_size"
    )
