"""Throttling and coverage metrics for tuning the crawler's request rate and addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, zeroifnull

from retail_star.functions.sphere import COORDINATE_COLUMNS, has_valid_coordinates
from retail_star.operators.feeds import PAGE_KEY
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import with_running_aggregates, value_before
from retail_star.operators.spatial import PointIndex
from retail_star.plans.crawl.records import store_records
from retail_star.sources.tables import read_table, read_tables

TOO_MANY_REQUESTS = 429


def crawl_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the throttling rate by the pause before each request, to help tune the crawler's delay."""
    return summarize_throttling_by_pause(read_table(spark, data_dir, "landed_pages"))


def summarize_throttling_by_pause(pages: DataFrame) -> DataFrame:
    """Count total, failed and throttled requests by ``pause_seconds``.

    ``pause_seconds`` is the time since the crawl's previous response, rounded down to half a second, and is null
    for a crawl's first request. ``n_failed`` counts non-200 and missing responses.
    """
    requests = pages.select(*PAGE_KEY, "status", "fetched_at").distinct()
    lagged_requests = with_running_aggregates(
        requests,
        ["crawl_id"],
        ["fetched_at", "feed", "page"],
        previous=value_before("fetched_at"),
    )
    pause = expr("double(floor(2 * cast(fetched_at - previous AS decimal(20,6)))) / 2")
    counts = lagged_requests.groupBy(pause.alias("pause_seconds")).agg(
        count("*").alias("n_requests"),
        expr("count_if(NOT status <=> 200)").alias("n_failed"),
        count_if(col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
    )
    return counts.withColumn("throttled_share", col("n_throttled") / col("n_requests"))


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl coverage for stores with valid coordinates, to show where more crawl addresses are needed."""
    return compute_store_coverage(
        store_records(spark, data_dir),
        *read_tables(spark, data_dir, "stores", "crawls"),
    )


def compute_store_coverage(
    records: DataFrame, stores: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Find each located store's nearest crawled address and count the crawls that listed the store.

    A feed lists only stores that deliver to the requested address. A store that is never listed is out of range
    if it is far from every address, and has probably closed if it is near one.
    """
    located_stores = stores.filter(has_valid_coordinates()).select(
        "store_id", *COORDINATE_COLUMNS
    )
    addresses = (
        crawls.filter(has_valid_coordinates())
        .groupBy(*COORDINATE_COLUMNS)
        .agg(F.min("site_id").alias("site_id"))
    )
    index = PointIndex(addresses, site_id=F.min("site_id"))
    nearest_sites = index.nearest(
        located_stores.select(*COORDINATE_COLUMNS).distinct(), 1, ties=["site_id"]
    )
    crawl_counts = records.groupBy("store_id").agg(
        count_distinct("crawl_id").alias("n_crawls")
    )
    coverage = lookup_join(located_stores, nearest_sites, COORDINATE_COLUMNS).join(
        crawl_counts, "store_id", "left"
    )
    return coverage.select(
        "store_id", "site_id", "distance_km", zeroifnull("n_crawls").alias("n_crawls")
    )
