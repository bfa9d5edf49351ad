"""Landed page validation, pagination cutoffs and resume points for incomplete feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from retail_star.operators import feeds
from retail_star.operators.feeds import FEED_KEY, PAGE_KEY
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import with_running_aggregates, total_before
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import materialize

# Maximum number of pages read per feed in a diagnostic run.
DIAGNOSTIC_STORE_PAGES = 2
DIAGNOSTIC_PRODUCT_PAGES = 5


def page_scope(
    spark: SparkSession,
    data_dir: str,
    max_store_pages: int = DIAGNOSTIC_STORE_PAGES,
    max_product_pages: int = DIAGNOSTIC_PRODUCT_PAGES,
) -> DataFrame:
    """Return the first pages of each requested feed, up to the diagnostic page limits."""
    pages, categories = read_tables(spark, data_dir, "landed_pages", "categories")
    requested_pages = feeds.requested_pages(
        pages, categories, max_store_pages, max_product_pages
    )
    return requested_pages.select(*PAGE_KEY, "feed_pos", "status").distinct()


def page_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed page as usable or with the reason it is unusable."""
    pages = read_table(spark, data_dir, "landed_pages").drop("fetched_at")
    return feeds.classify_pages(pages).select(
        *PAGE_KEY, "label", "n_elements", "n_usable"
    )


def page_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's pages up to the first failed, empty or missing page, with a running record count."""
    requested_pages = feeds.requested_pages(
        *read_tables(spark, data_dir, "landed_pages", "categories")
    )
    labelled_pages = materialize(
        feeds.classify_pages(requested_pages.drop("fetched_at", "feed_pos")),
        "page-labels",
    )
    reachable_pages = feeds.filter_reachable_pages(labelled_pages).select(
        *PAGE_KEY, col("n_usable").alias("n_records")
    )
    return with_running_aggregates(
        reachable_pages, FEED_KEY, ["page"], records_before=total_before("n_records")
    )


def crawl_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete feeds and the page to resume each one from."""
    return find_incomplete_feeds(
        *read_tables(spark, data_dir, "landed_pages", "categories", "crawls")
    )


def find_incomplete_feeds(
    pages: DataFrame, categories: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return one row per expected feed that did not end on an empty page, including feeds with no landed pages.

    ``n_records`` counts the records read before ``resume_page``. ``stranded_pages`` counts the valid pages after
    it, which do not need to be refetched.
    """
    requested_pages = feeds.requested_pages(pages, categories).drop(
        "fetched_at", "feed_pos"
    )
    labelled_pages = materialize(feeds.classify_pages(requested_pages), "page-labels")
    progress = (
        lookup_join(labelled_pages, feeds.find_stop_pages(labelled_pages), FEED_KEY)
        .groupBy(*FEED_KEY, col("stop_page").cast("int").alias("resume_page"))
        .agg(
            expr("max(label) FILTER (WHERE page = stop_page)").alias("reason"),
            expr("sum(n_elements) FILTER (WHERE page < stop_page)").alias("n_records"),
            expr("count_if(page > stop_page AND label = 'ok')").alias("stranded_pages"),
        )
    )
    feed_names = [feeds.STORE_FEED, *feeds.category_feed_positions(categories)]
    expected_feeds = crawls.select("crawl_id", explode(lit(feed_names)).alias("feed"))
    missing_feed_defaults = {
        "resume_page": 0,
        "reason": "missing",
        "n_records": 0,
        "stranded_pages": 0,
    }
    return (
        expected_feeds.join(progress, FEED_KEY, "left")
        .fillna(missing_feed_defaults)
        .filter("reason != 'no_records'")
    )
