"""Tests for the broadcast, shuffle and per-task data volumes that determine how well jobs scale."""

from __future__ import annotations

import re

from pyspark.sql.functions import spark_partition_id

from retail_star.operators import graphs, spreading
from retail_star.operators.baskets import Baskets, frequent_pairs
from retail_star.plans import models, sketches, star
from retail_star.plans.crawl.records import read_landed_product_records
from retail_star.plans.loads.lines import EditableLines
from retail_star.plans.quality.validation import validate_lines
from retail_star.plans.star.completion import missing_products
from retail_star.sources.tables import read_tables
from tests.support import collect_sorted_rows, sample_dir
from tests.test_plans import count_shuffled_rows


def get_final_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_recommendations_are_aggregated_and_ranked_in_one_shuffle(
    spark, as_on_a_cluster
):
    plan = get_final_plan(models.recommend_products(spark, sample_dir("sf0.001")))
    assert not re.search(
        r"Exchange hashpartitioning\((customer_id#\w+, item|coalesce\(customer_id)",
        plan,
    )
    assert re.search(
        r"Exchange hashpartitioning\(customer_id#\w+, \d+\), REPARTITION", plan
    )


def read_sample_tables(spark, *table_names):
    return read_tables(spark, sample_dir("sf0.001"), *table_names)


def count_line_shuffles(df, lines):
    """Count the shuffles in the plan of `df` whose row count exceeds 90% of the row count of `lines`."""
    n_lines = lines.count()
    return sum(n_rows > 0.9 * n_lines for n_rows in count_shuffled_rows(df))


def max_partition_rows(df):
    return max(
        n_rows for _, n_rows in df.groupBy(spark_partition_id()).count().collect()
    )


def test_frequent_pairs_limits_rows_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "ROWS_PER_TASK", 1000)
    pairs = frequent_pairs(
        spark.range(3000).selectExpr("id DIV 20 AS basket", "id AS item"), 1
    )
    assert pairs.count() == 150 * 190 and max_partition_rows(pairs) < 1200


def test_community_detection_pass_shuffles_edges_once_even_with_sharded_hubs(
    spark, as_on_a_cluster, monkeypatch
):
    edges = (
        spark.range(3600)
        .selectExpr("id DIV 60 AS u", "id % 60 AS v", "1L AS weight")
        .filter("u != v")
    )
    graph, results = graphs.WeightedGraph(edges), []
    for shard_weight in (graphs.SHARD_WEIGHT, 20):
        monkeypatch.setattr(graphs, "SHARD_WEIGHT", shard_weight)
        with graph.messenger() as send:
            labels = graphs._move_nodes(
                graph.nodes.selectExpr("node", "degree", "node AS label"),
                send,
                graph,
                0,
            )
            assert count_line_shuffles(labels, edges) == 1
            results.append(collect_sorted_rows(labels))
    assert results[0] == results[1]


def test_missing_products_shuffles_only_unmatched_lines_with_large_catalog(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    lines, products = read_sample_tables(spark, "ticket_lines", "products")
    large_catalog = products.unionByName(
        spark.range(2500).selectExpr("concat('unsold ', id) AS product_id"), True
    )
    missing = missing_products(
        lines,
        large_catalog,
        read_landed_product_records(spark, sample_dir("sf0.001")).limit(0),
    )
    assert count_line_shuffles(missing, lines) == 0 and missing.collect()


def test_basket_aggregation_limits_input_size_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", 2048)
    (lines,) = read_sample_tables(spark, "ticket_lines")
    baskets = Baskets.from_lines(lines, 5)
    assert len(baskets.contents.inputFiles()) > 16
    assert (
        baskets.count()
        == lines.filter("product_id IS NOT NULL").select("ticket_id").distinct().count()
    )


def test_validation_shuffles_lines_only_twice_without_broadcast_joins(
    spark, as_on_a_cluster
):
    lines, *reference_tables = read_sample_tables(
        spark, "ticket_lines", "tickets", "products", "stores"
    )
    assert count_line_shuffles(validate_lines(lines, *reference_tables), lines) == 2


def test_editable_lines_are_stored_in_key_order(spark, tmp_path):
    editable_lines = EditableLines(spark, str(tmp_path))
    editable_lines.absorb(*read_sample_tables(spark, "ticket_lines"))
    files = editable_lines.table.read().inputFiles()
    keys_per_file = [
        spark.read.parquet(file).select("ticket_id", "line_no").collect()
        for file in files
    ]
    assert keys_per_file and all(keys == sorted(keys) for keys in keys_per_file)


def test_heavy_hitters_scan_stage_has_no_aggregation(spark):
    plan = get_final_plan(sketches.approx_heavy_products(spark, sample_dir("sf0.001")))
    assert "Aggregate" not in plan.rpartition("Exchange")[2]


def test_draw_quantities_limits_input_size_per_task(spark, monkeypatch):
    monkeypatch.setattr(spreading, "FILE_BYTES_PER_TASK", 2048)
    quantities = star.draw_quantities(spark, sample_dir("sf0.001"))
    assert max_partition_rows(quantities) < quantities.count() / 12
