"""Flattened feed records and the intermediate results of each cleaning step."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, struct, when

from retail_star.functions.numbers import coerce_price, parse_price
from retail_star.operators.dimensions import (
    PRODUCT_ORDER,
    filter_complete_records,
    first_product_records,
    first_store_records,
)
from retail_star.operators.feeds import read_product_records, read_store_records
from retail_star.operators.joins import lookup_join
from retail_star.sources.tables import read_table, read_tables

RECORD_KEY = ["crawl_id", "category", "page", "pos"]


def read_landed_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the product records from all landed pages, including ``feed_pos`` for ordering."""
    return read_product_records(
        *read_tables(spark, data_dir, "landed_pages", "categories")
    )


def store_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per store feed entry, before deduplication."""
    return read_store_records(read_table(spark, data_dir, "landed_pages"))


def product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per product listed in a category feed, with its raw price, before cleaning."""
    return read_landed_product_records(spark, data_dir).drop("feed_pos")


def first_store_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source crawl, page and position of each store dimension row."""
    return first_store_records(store_records(spark, data_dir))


def first_product_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per product id, even if that record excludes the product from the dimension."""
    return first_product_records(read_landed_product_records(spark, data_dir)).drop(
        "feed_pos"
    )


def complete_product_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product records that have both an id and a price, without deduplication."""
    return filter_complete_records(product_records(spark, data_dir))


def price_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw price string with its converted value and record count."""
    raw_price_counts = (
        product_records(spark, data_dir)
        .groupBy("raw_price")
        .agg(count("*").alias("n_records"))
    )
    return raw_price_counts.select(
        "raw_price",
        coerce_price("raw_price").alias("price"),
        parse_price("raw_price").isNotNull().alias("is_number"),
        "n_records",
    )


def product_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome of deduplication, null filtering and price conversion for each product record."""
    return classify_cleaning_outcomes(read_landed_product_records(spark, data_dir))


def classify_cleaning_outcomes(records: DataFrame) -> DataFrame:
    """Return each record's converted price and cleaning outcome (``fate``).

    Only ``kept`` and ``zeroed`` records are included in the dimension.
    """
    position = struct(*PRODUCT_ORDER)
    first_positions = first_product_records(records).select(
        "product_id", position.alias("first_place")
    )
    outcome = (
        when(isnull("product_id"), "no_id")
        .when(position != col("first_place"), "duplicate")
        .when(isnull("raw_price"), "no_price")
        .when(parse_price("raw_price").isNull(), "zeroed")
        .otherwise("kept")
    )
    return lookup_join(records, first_positions, "product_id").select(
        *RECORD_KEY,
        "product_id",
        coerce_price("raw_price").alias("price"),
        outcome.alias("fate"),
    )
