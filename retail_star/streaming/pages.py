"""Streaming jobs over feed pages, which may arrive out of order or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, window

from retail_star.functions.numbers import parse_price
from retail_star.operators import feeds
from retail_star.operators.dimensions import (
    first_product_records,
    clean_product_records,
)
from retail_star.operators.feeds import FEED_KEY, PAGE_KEY, RECORDS_TYPE
from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.operators.ranking import get_latest_revisions
from retail_star.sources.stored import StoredTable, partition_by_id_range
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import cached, materialize, output_folder, release
from retail_star.streaming.runner import DEFAULT_BATCHES, StreamJob
from retail_star.streaming.totals import WindowTotals

_PAGE_SCHEMA = "crawl_id bigint, feed string, page int"

CRAWLS_PER_RANGE = 256

# Sentinel cursor for a finished feed, greater than any page number.
_END_OF_FEED = 1 << 32


def stream_dim_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update the product dimension from feed pages that arrive out of order."""
    job = ProductDimensionStream(
        spark,
        output_folder(spark, output_dir),
        read_table(spark, data_dir, "categories"),
    )
    return job.replay(data_dir, batches)


class ProductDimensionStream(StreamJob):
    """Maintain the product dimension so that after every micro-batch it matches a full batch rebuild.

    Each feed has a cursor at its first missing page. Later pages are buffered until the gap is filled, and are
    evicted once they are processed or the feed has ended. The first record per id is kept even if it has no price,
    since it takes precedence over later ones. A batch writes only the changed ids and the affected state partitions.
    """

    inputs = ("landed_pages",)

    def __init__(self, spark: SparkSession, folder: str, categories: DataFrame):
        super().__init__(spark, folder)
        self.categories = categories
        # Each row is a buffered page or, when page is null, a feed's cursor.
        self.state = StoredTable(
            spark,
            f"{folder}/feed_state",
            f"{_PAGE_SCHEMA}, feed_pos int, label string, records {RECORDS_TYPE}, cursor bigint",
            by=partition_by_id_range("crawl_id", CRAWLS_PER_RANGE),
        )
        self.firsts = StoredTable(
            spark,
            f"{folder}/live_products",
            "crawl_id bigint, category string, feed_pos int, page int, pos int, product_id string, "
            "product_name string, raw_price string, revision bigint",
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        parsed = feeds.parse_pages(feeds.product_pages(pages, self.categories))
        return parsed.select(*PAGE_KEY, "feed_pos", "label", "records")

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        incoming = materialize(batch.dropDuplicates(PAGE_KEY), "landed-pages")
        partitions = self.state.partitions_of(incoming)
        affected_feeds = incoming.select(*FEED_KEY).distinct()
        state = self.state.read(partitions)
        cursors = state.filter("page IS NULL").select(*FEED_KEY, "cursor")
        candidates = incoming.unionByName(
            semi_join(state.filter("page IS NOT NULL"), affected_feeds, FEED_KEY).drop(
                "cursor"
            )
        )
        pages = (
            lookup_join(candidates, cursors, FEED_KEY)
            .fillna(0, ["cursor"])
            .filter("page >= cursor")
            .dropDuplicates(PAGE_KEY)
        )
        with_stop_page = materialize(
            lookup_join(pages, feeds.find_stop_pages(pages, col("cursor")), FEED_KEY),
            "placed-pages",
        )

        new_records = feeds.flatten_products(
            with_stop_page.filter("page <= stop_page")
        ).withColumn("is_new", lit(True))
        existing = semi_join(
            self.firsts.read(),
            new_records.select("product_id").distinct(),
            "product_id",
        )
        changed = first_product_records(
            new_records.unionByName(get_latest_revisions(existing, "product_id"), True)
        ).filter("is_new")
        self.firsts.append(
            changed.drop("is_new").withColumn("revision", lit(self.firsts.version()))
        )

        # Commit the state last, so a batch retried before that commit reprocesses the same pages.
        new_cursors = with_stop_page.groupBy(*FEED_KEY).agg(
            F.expr(f"max(IF(page = stop_page, {_END_OF_FEED}, stop_page)) AS cursor")
        )
        buffered = (
            lookup_join(
                with_stop_page.drop("cursor", "stop_page"), new_cursors, FEED_KEY
            )
            .filter("page > cursor")
            .drop("cursor")
        )
        self.state.replace(
            anti_join(state, new_cursors, FEED_KEY)
            .unionByName(new_cursors, True)
            .unionByName(buffered, True),
            partitions,
        )
        release(incoming, with_stop_page)

    def waiting(self) -> DataFrame:
        return self.state.read().filter("page IS NOT NULL").select(*PAGE_KEY)

    def result(self) -> DataFrame:
        return clean_product_records(
            get_latest_revisions(self.firsts.read(), "product_id")
        )


def stream_feed_health(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Count usable, empty and failed pages per feed and hour as responses land."""
    return FeedHealthStream(spark, output_folder(spark, output_dir)).replay(
        data_dir, batches
    )


class FeedHealthStream(StreamJob):
    """Classify each page independently and aggregate the results without storing page bodies."""

    inputs = ("landed_pages",)

    # SQL expression for one page's contribution to each metric.
    MEASURES = {
        "n_pages": "1",
        "n_ok": "label = 'ok'",
        "n_empty": "label = 'no_records'",
        "n_failed": "label NOT IN ('ok', 'no_records')",
        "n_throttled": "status <=> 429",
        "n_records": "n_usable",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_schema = ", ".join(f"{name} bigint" for name in self.MEASURES)
        counted_pages = StoredTable(
            spark,
            f"{folder}/counted_pages",
            f"{_PAGE_SCHEMA}, fetched_at timestamp_ntz",
            by_date="fetched_at",
        )
        self.totals = WindowTotals(
            f"{folder}/feed_health",
            "feed string",
            metrics_schema,
            counted_pages,
            PAGE_KEY,
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        return feeds.parse_pages(pages).select(
            *PAGE_KEY, "fetched_at", "status", "label", "n_usable"
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        agg_exprs = [
            F.expr(f"sum(int({expr}))").alias(name)
            for name, expr in self.MEASURES.items()
        ]
        with cached(batch) as labelled:
            self.totals.add(
                labelled,
                lambda pages: pages.groupBy("feed", window("fetched_at", "1 hour")).agg(
                    *agg_exprs
                ),
            )

    def result(self) -> DataFrame:
        return self.totals.read().select("feed", "window_start", *self.MEASURES)


def stream_price_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    percent: int = 25,
) -> DataFrame:
    """Emit an alert as soon as a listed price deviates from the catalog price by more than ``percent`` (default 25%)."""
    categories, products = read_tables(spark, data_dir, "categories", "products")
    job = PriceAlertStream(
        spark, output_folder(spark, output_dir), categories, products, percent
    )
    return job.replay(data_dir, batches)


class PriceAlertStream(StreamJob):
    """Check each page's prices on arrival, without waiting for earlier pages. Only alerts are persisted."""

    inputs = ("landed_pages",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        categories: DataFrame,
        products: DataFrame,
        percent: int = 25,
    ):
        super().__init__(spark, folder)
        self.categories = categories
        self.catalog = products.filter("price > 0").selectExpr(
            "product_id", "price AS catalog_price"
        )
        self.percent = percent
        self.alerts = StoredTable(
            spark,
            f"{folder}/price_alerts",
            f"{_PAGE_SCHEMA}, pos int, product_id string, catalog_price decimal(18,2), listed_price decimal(18,2), "
            "fetched_at timestamp_ntz",
            by_date="fetched_at",
        )

    def prepare(self, pages: DataFrame) -> DataFrame:
        category_pages = feeds.filter_by_feeds(
            pages, feeds.category_feed_positions(self.categories)
        )
        records = feeds.flatten_products(
            feeds.parse_pages(category_pages), "feed", "fetched_at"
        )
        return records.select(
            *PAGE_KEY,
            "pos",
            "product_id",
            parse_price("raw_price").alias("listed_price"),
            "fetched_at",
        )

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        joined = lookup_join(
            batch.filter("listed_price > 0").distinct(),
            self.catalog,
            "product_id",
            "inner",
        )
        exceeds_threshold = (
            f"100 * abs(listed_price - catalog_price) > {self.percent} * catalog_price"
        )
        with cached(joined.filter(exceeds_threshold)) as batch_alerts:
            self.alerts.append_unseen(batch_alerts, [*PAGE_KEY, "pos"])

    def result(self) -> DataFrame:
        return self.alerts.read()
