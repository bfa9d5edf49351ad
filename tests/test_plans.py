"""Tests for the physical plan properties that the library relies on at scale."""

from __future__ import annotations

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from retail_star.operators import feeds
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import as_of_join
from retail_star.operators.ranking import keep_first
from retail_star.operators.receipts import build_line_fact
from retail_star.plans import crawl, reports, star
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import read_table
from retail_star.sources.workspace import materialize, materialize_split, release
from tests.support import collect_sorted_rows, sample_dir


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_join_optimization_applies_between_aggregations_on_join_key(
    spark, configure, plan_of, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(0, 300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "xxhash64(id) AS value"
    )
    lookup_df = spark.range(2000).selectExpr("id % 500 AS key").groupBy("key").count()
    joined_df = lookup_join(skewed_df, lookup_df, "key", how).groupBy("key").max()
    joined_df.collect()
    assert "skew=true" in plan_of(joined_df)


def test_join_with_empty_stored_table_is_optimized_away(spark, plan_of, tmp_path):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    assert "Join" not in plan_of(table.unseen(spark.range(5), ["id"]))


def test_keep_first_applies_partial_group_limit_before_the_shuffle(spark, plan_of):
    plan = plan_of(
        keep_first(spark.range(100).selectExpr("id % 3 AS key", "id"), ["key"], ["id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_response_body_is_parsed_once(spark, plan_of):
    pages_df = read_table(spark, sample_dir("sf0.001"), "landed_pages").selectExpr(
        "*", "1 AS feed_pos"
    )
    for parsed_df in (
        feeds.parse_pages(pages_df),
        feeds.classify_pages(pages_df),
        feeds.flatten_products(feeds.parse_pages(pages_df)),
    ):
        assert plan_of(parsed_df).count("parseJson") == 1


def test_page_scope_prunes_body_column(spark, plan_of):
    assert "body:string" not in plan_of(crawl.page_scope(spark, sample_dir("sf0.001")))


def test_deduplication_reads_only_required_columns(spark, plan_of):
    plan = plan_of(star.ticket_totals(spark, sample_dir("sf0.001")))
    assert (
        "product_id" not in plan
        and "loaded_at" not in plan
        and "SortAggregate" not in plan
    )


@pytest.mark.parametrize("job", [reports.product_repurchase, star.line_numbers])
def test_execution_stays_distributed_and_in_the_jvm(spark, plan_of, job):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        plan_of(job(spark, sample_dir("sf0.001"))),
    )


def count_shuffled_rows(df):
    """Execute the plan and return the number of rows written by each shuffle."""
    df.collect()
    row_counts = []
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Exchange":
            row_counts.append(node.metrics().apply("shuffleRecordsWritten").value())
        children = node.children()
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return row_counts


def test_as_of_join_splits_events_with_same_key_and_time_across_partitions(
    spark, as_on_a_cluster
):
    events_df = spark.range(20_000).selectExpr("id", "'hot' AS key", "5 AS at")
    versions_df = spark.range(10).selectExpr(
        "'hot' AS key", "int(id) AS since", "id AS version"
    )
    joined_df = as_of_join(
        events_df, versions_df, ["key"], ["at", "id"], ["since", "version"]
    )
    partition_counts = (
        joined_df.groupBy("version", spark_partition_id()).count().collect()
    )
    assert {version for version, *_ in partition_counts} == {5} and max(
        n_rows for *_, n_rows in partition_counts
    ) < 10_000


def test_materialize_split_outputs_use_partition_pruning(spark, plan_of):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_value = spark.conf.get(conf_key)
    split_dfs = materialize_split(
        spark.range(4).selectExpr("nullif(id, 0) AS id"), "numbers", col("id") > 1
    )
    assert [collect_sorted_rows(df) for df in split_dfs] == [
        [(2,), (3,)],
        [(None,), (1,)],
    ]
    assert all(
        re.search(r"PartitionFilters: \[[^]]*meets", plan_of(df)) for df in split_dfs
    )
    assert spark.conf.get(conf_key) == original_value
    assert all(
        df.isEmpty()
        for df in materialize_split(spark.range(0), "nothing", col("id") > 1)
    )


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "own"))
    external_df = spark.read.parquet(str(tmp_path / "own"))
    scratch_df = materialize(spark.range(3), "numbers")
    release(external_df, scratch_df)
    assert [
        Path(df.inputFiles()[0].removeprefix("file://")).exists()
        for df in (external_df, scratch_df)
    ] == [True, False]
