from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from retail_star.operators import graphs
from retail_star.operators.baskets import (
    PairCooccurrences,
    frequent_pairs,
    frequent_sets,
)
from retail_star.operators.graphs import (
    WeightedGraph,
    communities,
    connected_components,
    page_rank,
)
from tests.support import reference_connected_components, collect_sorted_rows


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    return spark.createDataFrame(rows, "basket bigint, item bigint")


def frequent(baskets, size, min_support):
    counts = Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )
    return sorted(
        (*itemset, count) for itemset, count in counts.items() if count >= min_support
    )


def collect_components(df):
    return {
        frozenset(members)
        for _, members in df.groupBy("component")
        .agg({"node": "collect_list"})
        .collect()
    }


@pytest.fixture(scope="module")
def mixed_baskets():
    rng = random.Random(5)
    return [
        rng.sample(range(24), rng.choice([1, 2, 4, 4, 5, 9, 9, 16])) for _ in range(70)
    ]


@pytest.mark.parametrize("support", [1, 2, 7])
def test_pair_counts_are_exact_with_tiled_and_unexpanded_baskets(
    spark, mixed_baskets, support
):
    pairs_df = frequent_pairs(
        make_basket_items_df(spark, mixed_baskets), support, tile_size=4
    )
    assert collect_sorted_rows(pairs_df) == frequent(mixed_baskets, 2, support)


def test_frequent_itemset_counts_are_exact(spark, mixed_baskets):
    itemset_dfs = frequent_sets(
        make_basket_items_df(spark, mixed_baskets), 4, largest=4, tile_size=4
    )
    assert [collect_sorted_rows(df) for df in itemset_dfs] == [
        frequent(mixed_baskets, size, 4) for size in (2, 3, 4)
    ]


def test_oversized_basket_is_counted_without_pair_expansion(spark):
    basket_items_df = make_basket_items_df(
        spark, [range(20_000), [1, 2, 3], [2, 3], [7, 20_001]]
    )
    assert PairCooccurrences(basket_items_df, 2).listed.count() == 5
    assert collect_sorted_rows(frequent_pairs(basket_items_df, 2)) == [
        (1, 2, 2),
        (1, 3, 2),
        (2, 3, 3),
    ]


def test_connected_components_of_long_chain_star_and_isolated_nodes(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(node, 400) for node in range(400, 600)]
        + [(700, 700)]
    )
    components_df = connected_components(
        spark.range(705).toDF("node"),
        "node",
        spark.createDataFrame(edges, "u bigint, v bigint"),
    )
    assert collect_components(components_df) == reference_connected_components(
        range(705), edges
    )


def test_planted_communities_are_recovered(spark):
    cliques = [range(start, start + 8) for start in range(0, 40, 8)]
    edges = [(u, v, 5) for clique in cliques for u, v in combinations(clique, 2)] + [
        (0, target, 1) for target in (9, 17, 25, 33)
    ]
    edges_df = spark.createDataFrame(
        edges + [(v, u, weight) for u, v, weight in edges],
        "u bigint, v bigint, weight bigint",
    )
    assert collect_components(communities(WeightedGraph(edges_df))) == set(
        map(frozenset, cliques)
    )


def test_page_rank_of_star_graph_with_sharded_hub(spark, monkeypatch):
    monkeypatch.setattr(graphs, "SHARD_WEIGHT", 7)
    star_graph = WeightedGraph(
        spark.range(1, 100).selectExpr(
            "stack(2, 0L, id, id, 0L) AS (u, v)", "1L AS weight"
        )
    )
    hub_score = (0.15 / 100 + 0.85) / 1.85
    scores = [
        score
        for _, score in collect_sorted_rows(
            page_rank(star_graph).select("node", "score")
        )
    ]
    assert scores == pytest.approx([hub_score] + [(1 - hub_score) / 99] * 99, rel=0.01)
