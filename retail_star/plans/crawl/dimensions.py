"""The store and product dimensions, built from landed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from retail_star.operators import feeds
from retail_star.operators.dimensions import (
    build_product_dimension,
    build_store_dimension,
)
from retail_star.plans.crawl.records import read_landed_product_records, store_records
from retail_star.sources.tables import read_tables, write_table
from retail_star.sources.workspace import output_folder


def dim_stores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the store dimension, using the earliest record for each store."""
    stores = build_store_dimension(store_records(spark, data_dir))
    return write_table(stores, output_folder(spark, output_dir), "dim_stores")


def dim_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the product dimension, using the earliest record for each product with its price cast to a number."""
    products = build_product_dimension(read_landed_product_records(spark, data_dir))
    return write_table(products, output_folder(spark, output_dir), "dim_products")


def empty_dimension_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each crawl can be published, or which empty dimension blocks it."""
    return validate_crawls(
        *read_tables(spark, data_dir, "landed_pages", "categories", "crawls")
    )


def validate_crawls(
    pages: DataFrame, categories: DataFrame, crawls: DataFrame
) -> DataFrame:
    """Return the row counts of the dimensions built from each crawl's own pages, and the validation ``outcome``."""
    reachable_pages = feeds.read_feeds(feeds.requested_pages(pages, categories))
    stores = build_store_dimension(
        feeds.flatten_stores(reachable_pages), per=["crawl_id"]
    )
    products = build_product_dimension(
        feeds.flatten_products(reachable_pages), per=["crawl_id"]
    )
    outcome = expr(
        "CASE WHEN n_stores = 0 THEN 'no_stores' WHEN n_products = 0 THEN 'no_products' ELSE 'passed' END"
    )
    return (
        crawls.select("crawl_id")
        .join(
            stores.groupBy("crawl_id").agg(count("*").alias("n_stores")),
            "crawl_id",
            "left",
        )
        .join(
            products.groupBy("crawl_id").agg(count("*").alias("n_products")),
            "crawl_id",
            "left",
        )
        .fillna(0, ["n_stores", "n_products"])
        .withColumn("outcome", outcome)
    )
