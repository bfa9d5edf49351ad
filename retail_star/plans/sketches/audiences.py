"""Approximate distinct customer counts from compact sketches that can be merged without rescanning tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from retail_star.functions.clock import week_start_of
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import number_rows
from retail_star.operators.receipts import distinct_non_null_tickets
from retail_star.sources.tables import read_table, read_tables, write_table
from retail_star.sources.workspace import output_folder

# Base-2 logarithms of the sketch sizes. HyperLogLog: at most 16 KB, with a standard error of 0.8%.
# Theta: at most 1 MB, with a standard error of 0.4%, and exact for cardinalities below its nominal entry count.
REACH_PRECISION = 14
OVERLAP_PRECISION = 16


def approx_customer_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write customer sketches per store and week, and roll them up into distinct customer estimates."""
    sketches = build_reach_sketches(read_table(spark, data_dir, "tickets"))
    return roll_up_reach(
        write_table(sketches, output_folder(spark, output_dir), "reach_summaries")
    )


def build_reach_sketches(tickets: DataFrame) -> DataFrame:
    """Return the exact ticket count and a HyperLogLog sketch of customer ids per store and week."""
    return (
        distinct_non_null_tickets(tickets, "customer_id", "store_id", "sold_at")
        .groupBy("store_id", week_start_of("sold_at").alias("week_start"))
        .agg(
            count("*").alias("n_tickets"),
            hll_sketch_agg("customer_id", REACH_PRECISION).alias("customers"),
        )
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Estimate reach per store and week, per store, per week and overall. Null marks a rolled-up dimension."""
    return sketches.cube("store_id", "week_start").agg(
        F.sum("n_tickets").alias("n_tickets"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("n_customers"),
    )


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of store types."""
    return estimate_audience_overlap(*read_tables(spark, data_dir, "tickets", "stores"))


def estimate_audience_overlap(tickets: DataFrame, stores: DataFrame) -> DataFrame:
    """Build a theta sketch of customers per store, union them by store type, and intersect each pair of types."""
    store_sketches = (
        tickets.filter("customer_id IS NOT NULL AND store_id IS NOT NULL")
        .groupBy("store_id")
        .agg(theta_sketch_agg("customer_id", OVERLAP_PRECISION).alias("customers"))
    )
    audiences = (
        store_sketches.join(stores.filter("vendor_type IS NOT NULL"), "store_id")
        .groupBy("vendor_type")
        .agg(theta_union_agg("customers", OVERLAP_PRECISION).alias("customers"))
    )
    indexed, _ = number_rows(audiences, ["vendor_type"], "place")
    estimates = indexed.select(
        "place", "vendor_type", "customers", theta_sketch_estimate("customers")
    )
    preceding_indices = explode(sequence(lit(0), col("place") - 1))
    pairs = indexed.filter("place > 0").select(
        preceding_indices.alias("a"), col("place").alias("b")
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            estimates.toDF(side, f"type_{side}", f"customers_{side}", f"n_{side}"),
            side,
            "inner",
        )
    overlap = theta_sketch_estimate(theta_intersection("customers_a", "customers_b"))
    return pairs.select(
        "type_a", "type_b", "n_a", "n_b", least(overlap, "n_a", "n_b").alias("n_shared")
    )
