"""Percentiles, heavy hitters and audit samples, each computed in bounded memory per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, inline, least, lit

from retail_star.functions.clock import week_start_of
from retail_star.functions.draws import DEFAULT_SEED, random_bits
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import (
    with_running_aggregates,
    total_after,
    total_before,
)
from retail_star.operators.ranking import top_n_per_group
from retail_star.operators.receipts import distinct_lines, distinct_tickets
from retail_star.plans.reports.sales import dated_totals
from retail_star.sources.tables import read_table, read_tables

PERCENTILES = [50, 90, 99]

# A frequent-items sketch of this size has a count error under 0.03% of the lines. A reporting threshold of 0.15%
# therefore returns every product with at least 0.2%, none with less than 0.1%, and at most 1,000 per week.
TRACKED_PRODUCTS = 10_000
MIN_REPORTED_SHARE = 0.0015
MAX_REPORTED_PRODUCTS = 1_000


def approx_ticket_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and upper percentiles of ticket totals per store type and week."""
    return compute_ticket_total_percentiles(
        *read_tables(spark, data_dir, "tickets", "ticket_lines", "stores")
    )


def compute_ticket_total_percentiles(
    tickets: DataFrame, lines: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute nearest-rank percentiles of ticket totals per group, rounding the rank up.

    Spark's quantile sketch stores doubles, which lose cent precision on large totals. This ranks a histogram of
    the totals instead, split into ranges so that a large group is distributed across many tasks.
    """
    group_cols = ["vendor_type", "week_start"]
    totals = dated_totals(tickets, lines, stores).withColumn(
        "week_start", week_start_of("sold_at")
    )
    counts = totals.groupBy(*group_cols, "total_paid").count()
    ranked = with_running_aggregates(
        counts,
        group_cols,
        ["total_paid"],
        below=total_before("count"),
        above=total_after("count"),
    )
    with_group_size = ranked.withColumn("n_tickets", expr("below + count + above"))
    percentiles = [
        f"max(total_paid) FILTER (WHERE 100 * below < {p} * n_tickets) AS p{p}"
        for p in PERCENTILES
    ]
    return with_group_size.groupBy(*group_cols, "n_tickets").agg(
        *map(expr, percentiles)
    )


def approx_heavy_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's most frequent products, with counts accurate to within 0.1% of that week's lines."""
    return find_heavy_hitters(read_table(spark, data_dir, "ticket_lines"))


def find_heavy_hitters(lines: DataFrame) -> DataFrame:
    """Find frequent products using one sketch per task and week, so the long tail is never shuffled by product."""
    weekly_lines = lines.filter("product_id IS NOT NULL").withColumn(
        "week_start", week_start_of("loaded_at")
    )
    top_k = expr(
        f"approx_top_k(product_id, {MAX_REPORTED_PRODUCTS}, {TRACKED_PRODUCTS})"
    )
    return (
        distinct_lines(weekly_lines, "week_start", "product_id")
        .groupBy("week_start")
        .agg(count("*").alias("week_lines"), top_k.alias("leaders"))
        .select(
            "week_start",
            "week_lines",
            inline("leaders").alias("product_id", "est_lines"),
        )
        .filter(col("est_lines") >= MIN_REPORTED_SHARE * col("week_lines"))
        .select("week_start", "product_id", "week_lines", "est_lines")
    )


def sample_tickets_per_store(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic audit sample of up to ``size`` tickets per store, with weights for estimating totals."""
    return stratified_sample(read_table(spark, data_dir, "tickets"), size, seed)


def stratified_sample(tickets: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample uniformly without replacement by taking each store's ``size`` tickets with the lowest hashes."""
    deduped = distinct_tickets(tickets, "store_id", "customer_id", "sold_at")
    sample = top_n_per_group(
        deduped,
        ["store_id"],
        [random_bits(seed, "audit", "ticket_id"), "ticket_id"],
        size,
    ).drop("rank_no")
    stratum_sizes = deduped.groupBy("store_id").agg(count("*").alias("store_tickets"))
    weight = col("store_tickets") / least("store_tickets", lit(size))
    return lookup_join(sample, stratum_sizes, "store_id").withColumn("weight", weight)
