"""Dimension upserts, snapshot backfills and SCD Type 2 history built from crawl data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, desc, expr, lit

from retail_star.functions.clock import day_of, week_start_of
from retail_star.operators import feeds
from retail_star.operators.arrivals import prefilter_by_keys
from retail_star.operators.dimensions import (
    STORE_COLUMNS,
    merge_dimension,
    build_product_dimension,
    store_snapshots,
    build_scd2_versions,
)
from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.operators.periods import split_by_day
from retail_star.operators.ranking import keep_first, get_latest_revisions
from retail_star.plans.crawl.records import store_records
from retail_star.plans.loads.sightings import CrawlObservations, count_pages_per_crawl
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import SCHEMAS, read_table, read_tables, write_table
from retail_star.sources.workspace import materialize, output_folder

SNAPSHOT_SCHEMA = (
    "crawl_id bigint, product_id string, site_id bigint, crawl_date date, product_name string, "
    "price decimal(18,2), category string"
)
LISTING_SCHEMA = (
    "product_id string, started_at timestamp_ntz, crawl_id bigint, price decimal(18,2)"
)
_LISTING_WEEK = "trunc(date(started_at), 'week')"
HISTORY_SCHEMA = (
    "product_id string, version_no bigint, price decimal(18,2), valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "n_sightings bigint, first_crawl_id bigint"
)


def upsert_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each store's latest crawl observation into the stored dimension and report its change type."""
    pages, stores = read_tables(spark, data_dir, "landed_pages", "stores")
    folder = output_folder(spark, output_dir)
    observations = CrawlObservations(
        spark, f"{folder}/store_sightings", SCHEMAS["stores"]
    )
    observations.refresh(
        feeds.store_pages(pages),
        lambda page_batch: store_snapshots(feeds.read_store_records(page_batch)),
    )
    return upsert_dimension(f"{folder}/current_stores", stores, observations)


def upsert_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each product's latest crawled name, price and category into the stored dimension."""
    pages, categories, products = read_tables(
        spark, data_dir, "landed_pages", "categories", "products"
    )
    folder = output_folder(spark, output_dir)
    observations = _load_product_observations(
        f"{folder}/product_sightings", pages, categories, crawls=None
    )
    return upsert_dimension(
        f"{folder}/current_products", products, observations, remember=["price"]
    )


def upsert_dimension(
    path: str,
    baseline: DataFrame,
    observations: CrawlObservations,
    remember: Sequence[str] = (),
) -> DataFrame:
    """Upsert each key's latest crawl observation into the dimension at ``path``, seeded from ``baseline``.

    Only keys whose observations changed since the last run are merged and written, and each row records its
    source crawl. ``change_type`` and the previous values of the ``remember`` columns are always relative to
    ``baseline``, so the result does not depend on how the crawls were split across runs.
    """
    key = baseline.columns[0]
    load_no = observations.table.version()
    schema = (
        merge_dimension(baseline, baseline, key, remember).schema.toNullable().toDDL()
    )
    table = StoredTable(
        baseline.sparkSession, path, f"{schema}, crawl_id bigint, revision bigint"
    )
    revision = lit(table.version())

    def merge_latest(target: DataFrame, source: DataFrame) -> DataFrame:
        return merge_dimension(
            target, keep_first(source, [key], [desc("crawl_id")]), key, remember
        )

    if not table.exists():
        table.append(
            merge_latest(baseline, observations.listed()).withColumn(
                "revision", revision
            ),
            merged_load=load_no,
        )
    elif (merged_load := table.progress()["merged_load"]) < load_no:
        changes = observations.changes_after(merged_load)
        affected_keys = materialize(
            changes.groupBy(key).agg(bool_and("listed").alias("only_added")),
            "touched-ids",
        )
        # A key removed from a crawl by a late-arriving page falls back to earlier crawls or to its baseline row.
        added_keys = affected_keys.filter("only_added")
        retracted_keys = affected_keys.filter("NOT only_added")
        current_rows = get_latest_revisions(
            semi_join(table.read(), added_keys, key), key
        )
        unchanged_rows = anti_join(
            current_rows.filter("crawl_id IS NOT NULL"), changes, ["crawl_id", key]
        )
        candidates = (
            changes.filter("listed")
            .drop("listed")
            .unionByName(unchanged_rows.select(*observations.columns))
        )
        if not retracted_keys.isEmpty():
            candidates = candidates.unionByName(
                semi_join(observations.listed(), retracted_keys, key)
            )
        merged_rows = merge_latest(semi_join(baseline, affected_keys, key), candidates)
        revised_rows = affected_keys.select(key).join(merged_rows, key, "left")
        table.append(revised_rows.withColumn("revision", revision), merged_load=load_no)
    return (
        get_latest_revisions(table.read(), key)
        .filter("change_type IS NOT NULL")
        .drop("crawl_id")
    )


def _load_product_observations(
    path: str, pages: DataFrame, categories: DataFrame, crawls: DataFrame | None
) -> CrawlObservations:
    def extract_products(page_batch: DataFrame) -> DataFrame:
        return build_product_dimension(
            feeds.flatten_products(feeds.read_feeds(page_batch)), per=["crawl_id"]
        )

    observations = CrawlObservations(pages.sparkSession, path, SCHEMAS["products"])
    observations.refresh(
        feeds.product_pages(pages, categories), extract_products, crawls
    )
    return observations


def backfill_crawl_catalogs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    dates: list[date] | None = None,
) -> DataFrame:
    """Backfill a product dimension snapshot for each past crawl, partitioned by crawl date."""
    pages, categories, crawls = read_tables(
        spark, data_dir, "landed_pages", "categories", "crawls"
    )
    return backfill_snapshots(
        pages, categories, crawls, output_folder(spark, output_dir), dates
    )


def backfill_snapshots(
    pages: DataFrame,
    categories: DataFrame,
    crawls: DataFrame,
    folder: str,
    dates: Sequence[date] | None = None,
    dates_per_step: int = 31,
) -> DataFrame:
    """Rebuild the partitions for ``dates`` (default: all dates whose crawls or pages changed) and return the table.

    Each batch of dates is committed with a fingerprint of its crawls, so an interruption loses at most one batch.
    """
    table = StoredTable(
        pages.sparkSession,
        f"{folder}/crawl_catalogs",
        SNAPSHOT_SCHEMA,
        by_date="crawl_date",
    )
    requested_pages = feeds.product_pages(pages, categories)
    dated_crawls = crawls.select(
        "crawl_id", "site_id", day_of("started_at").alias("crawl_date")
    )
    crawls_by_date = dated_crawls.join(
        count_pages_per_crawl(requested_pages), "crawl_id"
    ).groupBy(col("crawl_date").cast("string"))
    fingerprints = dict(
        crawls_by_date.agg(
            expr("bit_xor(xxhash64(crawl_id, site_id, n_pages))")
        ).collect()
    )
    stored_fingerprints = table.progress().get("built_dates", {})
    stale_dates = {
        day
        for day in fingerprints | stored_fingerprints
        if fingerprints.get(day) != stored_fingerprints.get(day)
    }
    for batch_dates in batched(
        sorted(stale_dates if dates is None else {str(day) for day in dates}),
        dates_per_step,
    ):
        batch_crawls = dated_crawls.filter(
            col("crawl_date").cast("string").isin(*batch_dates)
        )
        records = feeds.flatten_products(
            feeds.read_feeds(
                prefilter_by_keys(requested_pages, batch_crawls, "crawl_id")
            )
        )
        snapshots = lookup_join(
            build_product_dimension(records, per=["crawl_id"]),
            batch_crawls,
            "crawl_id",
            "inner",
        )
        stored_fingerprints = stored_fingerprints | {
            day: fingerprints.get(day) for day in batch_dates
        }
        table.replace(snapshots, batch_dates, built_dates=stored_fingerprints)
    return table.read()


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Incrementally load and return the SCD Type 2 history of each product's crawled price."""
    pages, categories, crawls = read_tables(
        spark, data_dir, "landed_pages", "categories", "crawls"
    )
    folder = output_folder(spark, output_dir)
    history = PriceHistory(spark, folder)
    observations = _load_product_observations(
        f"{folder}/dated_sightings", pages, categories, crawls
    )
    merged_load = history.versions.progress().get("merged_load", 0)
    load_no = observations.table.version()
    if merged_load < load_no:
        dated_changes = lookup_join(
            observations.changes_after(merged_load),
            crawls.select("crawl_id", "started_at"),
            "crawl_id",
        )
        listings = dated_changes.selectExpr(
            "product_id",
            "started_at",
            "crawl_id",
            "IF(price > 0, price, NULL) AS price",
        )
        listings = materialize(listings, "listings")
        *earlier_periods, last_period = split_by_day(listings, "started_at", loads)
        for period in earlier_periods:
            history.merge(listings.filter(period.holds("started_at")))
        history.merge(
            listings.filter(last_period.holds("started_at")), merged_load=load_no
        )
    return history.read()


class PriceHistory:
    """SCD Type 2 price history. Source listings are retained so that a late-arriving crawl can split a version."""

    def __init__(self, spark: SparkSession, folder: str):
        self.listings = StoredTable(
            spark, f"{folder}/price_listings", LISTING_SCHEMA, by_date=_LISTING_WEEK
        )
        self.versions = StoredTable(
            spark,
            f"{folder}/price_history",
            HISTORY_SCHEMA,
            by_date="last_day(date(valid_to))",
        )

    def merge(self, listings: DataFrame, **progress: int) -> None:
        """Merge listings, allowing for out-of-order and replayed crawls. A null price retracts a listing.

        Versions that ended before a product's earliest new listing are unaffected. Only the remaining versions
        are rebuilt, and only the monthly ``valid_to`` partitions that can contain them are rewritten.
        """
        self.listings.upsert(listings, ["product_id", "crawl_id"])
        earliest_changes = listings.groupBy("product_id").agg(
            F.min("started_at").alias("since")
        )
        month_partitions = self.versions.partitions_from(listings, "started_at")
        stored_versions = lookup_join(
            self.versions.read(month_partitions), earliest_changes, "product_id"
        )
        is_unaffected = expr("since IS NULL OR coalesce(valid_to < since, false)")
        first_affected_versions = keep_first(
            stored_versions.filter(~is_unaffected).drop("since"),
            ["product_id"],
            ["version_no"],
        )
        restart_points = earliest_changes.join(
            first_affected_versions, "product_id", "left"
        ).selectExpr(
            "product_id",
            "coalesce(version_no - 1, 0) AS n_settled",
            "least(valid_from, since) AS valid_from",
            "first_crawl_id",
        )
        restart_points = materialize(restart_points, "restarts")
        week_partitions = self.listings.partitions_from(
            restart_points.select(week_start_of("valid_from").alias("week")), "week"
        )
        recent_listings = self.listings.read(week_partitions)
        affected_listings = lookup_join(
            recent_listings.filter("price IS NOT NULL"),
            restart_points,
            "product_id",
            "inner",
        ).filter(
            "n_settled = 0 OR started_at > valid_from OR started_at = valid_from AND crawl_id >= first_crawl_id"
        )
        rebuilt_versions = build_scd2_versions(
            affected_listings.drop("valid_from", "first_crawl_id"),
            "product_id",
            ["price"],
        ).withColumns(
            {
                "version_no": col("n_settled") + col("version_no"),
                "first_crawl_id": col("crawl_id"),
            }
        )
        merged_versions = stored_versions.filter(is_unaffected).unionByName(
            rebuilt_versions, allowMissingColumns=True
        )
        self.versions.replace(merged_versions, month_partitions, **progress)

    def read(self) -> DataFrame:
        return self.versions.read().drop("first_crawl_id")


def store_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 history of each store's crawled name, location and type."""
    snapshots = store_snapshots(store_records(spark, data_dir))
    crawl_start_times = read_table(spark, data_dir, "crawls").select(
        "crawl_id", "started_at"
    )
    key, *attributes = STORE_COLUMNS
    versions = build_scd2_versions(
        lookup_join(snapshots, crawl_start_times, "crawl_id", "inner"), key, attributes
    )
    history = versions.select(
        key, "version_no", *attributes, "valid_from", "valid_to", "n_sightings"
    )
    return write_table(history, output_folder(spark, output_dir), "store_history")
