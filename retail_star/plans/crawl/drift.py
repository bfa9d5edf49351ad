"""Catalog changes, conflicting records and schema drift in the crawled feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    posexplode,
    posexplode_outer,
    try_variant_get,
    when,
)

from retail_star.functions.numbers import coerce_price
from retail_star.operators import feeds
from retail_star.operators.dimensions import first_product_records
from retail_star.operators.feeds import (
    FEED_KEY,
    PAGE_KEY,
    PRODUCT_ELEMENTS_PATH,
    STORE_ELEMENTS_PATH,
)
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import with_running_aggregates, value_before
from retail_star.plans.crawl.records import read_landed_product_records, store_records
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import materialize


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products added, removed or repriced between consecutive crawls of the same site."""
    return diff_consecutive_crawls(
        *read_tables(spark, data_dir, "landed_pages", "categories", "crawls")
    )


def diff_consecutive_crawls(
    pages: DataFrame, categories: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Compare each complete category feed with the previous one for the same site.

    A truncated feed cannot show which products were removed, so only feeds that ended on an empty page are compared.
    """
    parsed_pages = feeds.materialize_parsed_pages(
        feeds.product_pages(pages, categories)
    )
    stop_pages = feeds.find_stop_pages(parsed_pages).select(
        *FEED_KEY, col("stop_page").cast("int").alias("page")
    )
    complete_feeds = (
        parsed_pages.filter("label = 'no_records'")
        .join(stop_pages, PAGE_KEY)
        .selectExpr("crawl_id", "feed AS category")
    )
    snapshots = complete_feeds.join(
        crawls.select("crawl_id", "site_id", "started_at"), "crawl_id"
    )
    comparisons = with_running_aggregates(
        snapshots,
        ["site_id", "category"],
        ["started_at", "crawl_id"],
        previous_crawl_id=value_before("crawl_id"),
    ).filter("previous_crawl_id IS NOT NULL")

    # A feed is the new snapshot in one comparison and the old snapshot in the next.
    comparison_sides = comparisons.withColumnRenamed(
        "crawl_id", "later_crawl_id"
    ).withColumn("crawl_id", explode(array("later_crawl_id", "previous_crawl_id")))
    records = feeds.flatten_products(feeds.filter_reachable_pages(parsed_pages)).filter(
        "product_id IS NOT NULL"
    )
    listings = first_product_records(records, per=["crawl_id", "category"]).withColumn(
        "price", coerce_price("raw_price")
    )
    changes = (
        lookup_join(listings, comparison_sides, ["crawl_id", "category"], "inner")
        .withColumn("is_new", col("crawl_id") == col("later_crawl_id"))
        .groupBy(
            "later_crawl_id", "category", "product_id", "site_id", "previous_crawl_id"
        )
        .agg(
            expr("""
                CASE WHEN bool_and(is_new) THEN 'added'
                     WHEN NOT bool_or(is_new) THEN 'removed'
                     WHEN min(price) > 0 AND min(price) < max(price) THEN 'repriced' END
            """).alias("change_type"),
            expr("max(price) FILTER (WHERE NOT is_new)").alias("old_price"),
            expr("max(price) FILTER (WHERE is_new)").alias("new_price"),
        )
    )
    return changes.filter("change_type IS NOT NULL").withColumnRenamed(
        "later_crawl_id", "crawl_id"
    )


def category_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure product overlap between categories. A shared product's category depends on request order."""
    return find_category_overlaps(read_landed_product_records(spark, data_dir))


def find_category_overlaps(records: DataFrame) -> DataFrame:
    """Return product counts and Jaccard similarity for each pair of categories that share a product.

    Products are pre-aggregated by their set of categories, so pairs are generated per category set rather than per
    product. The number of sets is bounded by the list of requested categories.
    """
    listings = (
        records.filter("product_id IS NOT NULL")
        .select("product_id", "feed_pos", "category")
        .distinct()
    )
    category_sets = (
        listings.groupBy("product_id")
        .agg(
            expr("array_sort(collect_list(struct(feed_pos, category))).category").alias(
                "under"
            )
        )
        .groupBy("under")
        .agg(count("*").alias("n_products"))
    )
    exploded = materialize(category_sets, "category-combinations").select(
        "*", posexplode("under").alias("place", "first_category")
    )
    sizes = exploded.groupBy("first_category").agg(F.sum("n_products").alias("n_first"))
    overlaps = (
        exploded.withColumn(
            "second_category", expr("explode(slice(under, place + 2, size(under)))")
        )
        .groupBy("first_category", "second_category")
        .agg(F.sum("n_products").alias("n_shared"))
    )
    joined = overlaps.join(sizes, "first_category").join(
        sizes.toDF("second_category", "n_second"), "second_category"
    )
    return joined.selectExpr(
        "first_category",
        "second_category",
        "n_first",
        "n_second",
        "n_shared",
        "n_shared / (n_first + n_second - n_shared) AS jaccard",
    )


def store_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stores with conflicting names, types or coordinates, which deduplicating to the first record hides."""
    return find_store_conflicts(store_records(spark, data_dir))


def find_store_conflicts(records: DataFrame) -> DataFrame:
    """Find stores with more than one name, type or location. Values are compared exactly and nulls are ignored."""
    variants = (
        records.filter("store_id IS NOT NULL")
        .groupBy("store_id", "store_name", "vendor_type", "lat", "lon")
        .agg(
            count("*").alias("seen"),
            F.min("crawl_id").alias("earliest"),
            F.max("crawl_id").alias("latest"),
        )
    )
    stores = variants.groupBy("store_id").agg(
        F.sum("seen").alias("n_records"),
        count_distinct("store_name").alias("n_names"),
        count_distinct("vendor_type").alias("n_types"),
        count_distinct("lat", "lon").alias("n_places"),
        F.min("earliest").alias("first_crawl_id"),
        F.max("latest").alias("last_crawl_id"),
    )
    return stores.filter("greatest(n_names, n_types, n_places) > 1")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feeds' field names and JSON types, with first and last seen times, to detect schema drift."""
    return profile_fields(read_table(spark, data_dir, "landed_pages"))


def profile_fields(pages: DataFrame) -> DataFrame:
    """Profile every record object in every successful response, including pages past the end of a feed."""
    objects = when(
        feeds.is_store_feed(),
        try_variant_get(
            "document", STORE_ELEMENTS_PATH, "array<struct<data: map<string, variant>>>"
        )["data"],
    ).otherwise(
        try_variant_get(
            "document", PRODUCT_ELEMENTS_PATH, "array<map<string, variant>>"
        )
    )
    json_type = expr("""
        CASE left(to_json(value), 1)
            WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean'
            WHEN '"' THEN 'string' WHEN '[' THEN 'array' WHEN '{' THEN 'object' ELSE 'number' END
    """)
    feed_kind = when(feeds.is_store_feed(), "stores").otherwise("products")
    fields = (
        feeds.with_document(pages.filter("status = 200").distinct())
        .select(
            feed_kind.alias("feed_kind"), "fetched_at", explode(objects).alias("record")
        )
        .filter("record IS NOT NULL")
        .select(
            "feed_kind",
            "fetched_at",
            posexplode_outer("record").alias("place", "field_name", "value"),
        )
    )
    # Count each object once: at its first key, or at the null row that posexplode_outer emits for an empty object.
    field_stats = fields.groupBy(
        "feed_kind", "field_name", json_type.alias("json_type")
    ).agg(
        count("*").alias("n_records"),
        expr("count_if(coalesce(place, 0) = 0)").alias("n_opened"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    profile = materialize(field_stats, "field-profile")
    totals = profile.groupBy("feed_kind").agg(F.sum("n_opened").alias("n_objects"))
    return lookup_join(
        profile.filter("field_name IS NOT NULL"), totals, "feed_kind"
    ).selectExpr(
        "feed_kind",
        "field_name",
        "json_type",
        "n_records",
        "n_records / n_objects AS record_share",
        "first_seen",
        "last_seen",
    )
