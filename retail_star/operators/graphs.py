"""Connected components, centrality and community detection for undirected graphs, using joins and aggregations.

A weighted graph is an edge list of ``u``, ``v`` and ``weight`` that contains every edge in both directions. No
step collects a node's neighbours, so the cost of a hub is linear in its edge count. Each iteration is materialized
to shared storage and replaces the previous one. This truncates lineage, so losing an executor recomputes at most
one iteration.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from retail_star.functions.draws import random_bits, uniform_int
from retail_star.operators.joins import lookup_join
from retail_star.operators.spreading import spread, estimate_partition_count
from retail_star.session import choose_task_count
from retail_star.sources.workspace import (
    cached,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
    release,
)

# A hub's edges are split into shards of about this weight, so they can be processed by different tasks.
SHARD_WEIGHT = 1_000_000

_MIN_EDGES_PER_TASK = 50_000

# If all nodes moved at once, neighbours would oscillate between each other's communities.
_MOVE_SAMPLE_PERCENT = 70


class WeightedGraph:
    """An edge list plus a table of each ``node`` with its edge count ``n_links`` and weighted ``degree``."""

    def __init__(self, edges: DataFrame):
        self.links, self.n_links = materialize_with_count(edges, "graph")
        nodes = self.links.groupBy(col("u").alias("node")).agg(
            F.count("*").alias("n_links"),
            F.sum("weight").alias("degree"),
            expr("sum(IF(u = v, weight, 0))").alias("loop"),
        )
        materialized, self._sums = materialize_with_metrics(
            nodes,
            "nodes",
            nodes=F.count("*"),
            degrees=F.sum("degree"),
            loops=F.sum("loop"),
            squares=expr("sum(cast(degree AS decimal(18,0)) * degree)"),
        )
        self.nodes = materialized.drop("loop")
        self.n_nodes, self.total_degree = self._sums["nodes"], self._sums["degrees"]

    def modularity(self) -> float:
        """Return the modularity with every node in its own community."""
        return (
            self._sums["loops"] / self.total_degree
            - int(self._sums["squares"]) / self.total_degree**2
        )

    @contextmanager
    def messenger(self) -> Iterator[Callable[[DataFrame], DataFrame]]:
        """Yield a function that sends rows of ``node``, ``degree`` and any values along all edges of that node.

        Each message has the values, the edge ``weight`` and the destination as ``node``. The edges are partitioned
        once and cached, so each iteration shuffles only the node side of the join.
        """
        n_shards = ceil(col("degree") / SHARD_WEIGHT)
        n_partitions = choose_task_count(
            self.links.sparkSession, enough=self.n_links // _MIN_EDGES_PER_TASK
        )
        n_partitions = max(
            n_partitions, estimate_partition_count(self.links, self.n_links)
        )
        sharded = lookup_join(
            self.links, self.nodes.selectExpr("node AS u", "degree"), "u"
        ).select(
            "u",
            pmod(xxhash64("v"), n_shards).alias("shard"),
            col("v").alias("node"),
            "weight",
        )
        with cached(
            sharded.repartition(n_partitions, "u", "shard").sortWithinPartitions(
                "u", "shard"
            )
        ) as edges:

            def send(values: DataFrame) -> DataFrame:
                replicas = values.withColumn(
                    "shard", explode(sequence(lit(0), n_shards - 1))
                )
                return edges.join(
                    replicas.withColumnRenamed("node", "u"), ["u", "shard"]
                ).drop("u", "shard", "degree")

            yield send


def connected_components(df: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add a ``component`` id that rows share if and only if their ``node`` values are connected by ``edges``.

    Each iteration relabels a node with its lowest-hash neighbour, or with that neighbour's own lowest-hash
    neighbour if its hash is lower still. This is randomised contraction (Bögeholz et al. 2020) with a second hop,
    which collapses a star in one iteration. The graph shrinks by a constant factor per iteration, so long chains
    take logarithmic time.
    """
    label_maps = []
    remaining, n_edges = materialize_with_count(_normalize_edges(edges), "links")
    while n_edges:
        node_hash = partial(random_bits, len(label_maps), "contraction")
        neighbours = remaining.selectExpr("stack(2, u, v, v, u) AS (node, neighbour)")
        hops = neighbours.groupBy("node").agg(
            min_by("neighbour", node_hash("neighbour")).alias("near")
        )
        label = (
            when(node_hash("far") < node_hash("near"), col("far"))
            .otherwise(col("near"))
            .alias("label")
        )
        label_maps.append(
            materialize(
                lookup_join(hops, hops.toDF("near", "far"), "near").select(
                    "node", label
                ),
                "merges",
            )
        )
        contracted, n_edges = materialize_with_count(
            _normalize_edges(_relabel(remaining, label_maps[-1])), "links"
        )
        release(remaining)
        remaining = contracted
    return _resolve_merged_labels(df, node, label_maps, "component")


def label_groups(
    df: DataFrame, group_col: str, member_col: str, name: str, size: str
) -> DataFrame:
    """Return each member with its group's smallest member as ``name`` and the group's row count as ``size``."""
    members = materialize(df.select(group_col, member_col), "groups")
    groups = members.groupBy(group_col).agg(
        F.min(member_col).alias(name), F.count("*").alias(size)
    )
    return lookup_join(members, groups, group_col).drop(group_col)


def page_rank(
    graph: WeightedGraph, damping: float = 0.85, tolerance: float = 0.009
) -> DataFrame:
    """Return the graph's nodes with their weighted PageRank as ``score``, each within the relative ``tolerance``.

    An undirected graph's iteration matrix has real eigenvalues, which allows Chebyshev acceleration: the error
    shrinks by a factor of 0.56 per iteration instead of 0.85. Iteration stops when the residual guarantees the
    tolerance for every node. A residual of at most ``p * teleport + q * degree`` everywhere implies an error of
    at most ``p * score + q * degree / (1 - damping)``; each term is allocated half the tolerance.
    """
    if not graph.n_nodes:
        return graph.nodes.withColumn("score", lit(0.0))
    teleport = (1 - damping) / graph.n_nodes
    initial_score = teleport + damping * col("degree") / graph.total_degree
    state = graph.nodes.withColumns({"score": initial_score, "earlier": initial_score})
    agg_exprs = [
        *(F.max(column).alias(column) for column in state.drop("node").columns),
        (teleport + damping * F.sum(col("rate") * col("weight"))).alias("plain_step"),
    ]
    convergence_exprs = {
        "excess": F.max((F.abs("residual") - teleport * tolerance / 2) / col("degree")),
        "margin": F.min(col("earlier") / col("degree")) * (1 - damping) * tolerance / 2,
    }
    relaxation_factor = 1.0
    with graph.messenger() as send:
        for iteration in count():
            contributions = send(
                state.selectExpr("node", "degree", "score / degree AS rate")
            )
            updated = (
                contributions.unionByName(state, allowMissingColumns=True)
                .groupBy("node")
                .agg(*agg_exprs)
                .selectExpr(
                    *graph.nodes.columns,
                    f"earlier + {relaxation_factor}D * (plain_step - earlier) AS score",
                    "score AS earlier",
                    "plain_step - score AS residual",
                )
            )
            next_state, metrics = materialize_with_metrics(
                updated, "page-rank", **convergence_exprs
            )
            release(state)
            state = next_state
            if metrics["excess"] <= metrics["margin"]:
                return state.selectExpr(
                    *graph.nodes.columns, "earlier + residual AS score"
                )
            relaxation_factor = 1 / (
                1 - damping**2 * (relaxation_factor if iteration else 2) / 4
            )


def communities(graph: WeightedGraph, tolerance: float = 0.002) -> DataFrame:
    """Assign each ``node`` to a connected community, ``component``, using the Louvain method.

    Nodes move to the neighbouring community with the highest modularity gain; communities then become the nodes
    of the next level. Sweeps and levels repeat until one improves modularity by less than ``tolerance``, and one
    that lowers it is discarded. Simultaneous moves can leave a community disconnected, so a final step splits each
    community into its connected components.
    """
    label_maps = []
    current_graph = graph
    gain = tolerance
    while current_graph.n_nodes and gain >= tolerance:
        state = _optimize_modularity(current_graph, tolerance)
        coarse_graph = WeightedGraph(
            _relabel(current_graph.links, state)
            .groupBy("u", "v")
            .agg(F.sum("weight").alias("weight"))
        )
        gain = coarse_graph.modularity() - current_graph.modularity()
        current_graph = coarse_graph
        if gain > 0:
            label_maps.append(state.select("node", "label"))
    nodes = graph.nodes.select("node")
    labels = materialize(
        _resolve_merged_labels(nodes, "node", label_maps, "label"), "communities"
    )
    labelled_edges = lookup_join(
        lookup_join(graph.links.filter("u < v"), labels.toDF("u", "of_u"), "u"),
        labels.toDF("v", "of_v"),
        "v",
    )
    return connected_components(nodes, "node", labelled_edges.filter("of_u = of_v"))


def _optimize_modularity(graph: WeightedGraph, tolerance: float) -> DataFrame:
    """Run local-move sweeps until modularity converges. Each sweep also computes the modularity of its input."""
    metric_exprs = {
        "inside": F.sum("inside"),
        "expected": expr("sum(cast(degree AS decimal(18,0)) * volume)"),
    }
    state = best_state = graph.nodes.selectExpr("node", "degree", "node AS label")
    best_modularity = -math.inf
    with graph.messenger() as send:
        for sweep in count():
            moves = _move_nodes(
                state.select("node", "degree", "label"), send, graph, sweep
            )
            next_state, metrics = materialize_with_metrics(
                moves, "communities", **metric_exprs
            )
            # Self-loops are intra-community edges under every assignment, so they are omitted here.
            modularity = (
                metrics["inside"] / graph.total_degree
                - int(metrics["expected"]) / graph.total_degree**2
            )
            if modularity < best_modularity + tolerance:
                release(next_state)
                return state if modularity > best_modularity else best_state
            release(best_state)
            best_state, best_modularity, state = state, modularity, next_state


def _move_nodes(
    state: DataFrame,
    send: Callable[[DataFrame], DataFrame],
    graph: WeightedGraph,
    sweep: int,
) -> DataFrame:
    """Run one Louvain local-move sweep.

    A singleton node may join a higher-volume community; a random sample of the other nodes may join any
    neighbouring community. ``volume`` is the total degree of the node's previous community, and ``inside`` is the
    weight of the node's edges to it. Messages are shuffled once, to the node shard that aggregates and scores them.
    """
    with_volume = lookup_join(
        state, state.groupBy("label").agg(F.sum("degree").alias("volume")), "label"
    )
    messages = send(with_volume.withColumn("sender", col("node"))).filter(
        "sender != node"
    )
    n_shards = ceil(col("degree") / SHARD_WEIGHT)
    hubs = broadcast(
        graph.nodes.select("node", n_shards.alias("n_shards")).filter("n_shards > 1")
    )
    replicas = with_volume.withColumn("shard", explode(sequence(lit(0), n_shards - 1)))
    candidates = (
        messages.unionByName(
            with_volume.withColumn("weight", lit(0)), allowMissingColumns=True
        )
        .join(hubs, "node", "left")
        .withColumn("shard", expr("pmod(xxhash64(label), coalesce(n_shards, 1))"))
        .transform(spread, "node", "shard", n_rows=graph.n_links)
        .groupBy(
            "node",
            "shard",
            col("label").alias("choice"),
            col("volume").alias("offered"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    is_sampled = uniform_int(1, 100, sweep, "move", "node") <= _MOVE_SAMPLE_PERCENT
    has_higher_volume = expr("offered > volume OR offered = volume AND choice > label")
    is_allowed = expr("choice = label") | when(
        expr("volume = degree"), has_higher_volume
    ).otherwise(is_sampled)
    gain = f"weight - double(degree) * (offered - IF(choice = label, degree, 0)) / {graph.total_degree}"
    best_label = expr(
        f"max(struct({gain} AS gain, choice = label AS stays, choice)).choice"
    )
    per_node = (
        candidates.join(replicas, ["node", "shard"])
        .filter(is_allowed)
        .groupBy("node", "degree", "volume")
    )
    return per_node.agg(
        best_label.alias("label"), expr("sum(IF(choice = label, weight, 0)) AS inside")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("u != v")
        .selectExpr("least(u, v) AS u", "greatest(u, v) AS v")
        .distinct()
    )


def _relabel(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in "uv":
        labelled_edges = lookup_join(
            edges, labels.selectExpr(f"node AS {endpoint}", "label"), endpoint
        )
        edges = labelled_edges.drop(endpoint).withColumnRenamed("label", endpoint)
    return edges


def _resolve_merged_labels(
    df: DataFrame, node: str, label_maps: list[DataFrame], name: str
) -> DataFrame:
    """Resolve each node's final label through successive ``node`` to ``label`` tables, joining the smallest first."""
    if not label_maps:
        return df.withColumn(name, col(node))
    final_labels = (
        _resolve_merged_labels(label_maps[0], "label", label_maps[1:], "final")
        .select("node", "final")
        .toDF(node, name)
    )
    return lookup_join(df, final_labels, node).withColumn(name, coalesce(name, node))
