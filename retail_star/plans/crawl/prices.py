"""Comparisons of crawled prices with catalog prices and the prices customers paid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, count, exp, expr, ln

from retail_star.functions.clock import week_start_of
from retail_star.functions.numbers import TOTAL_TYPE, coerce_price
from retail_star.operators.dimensions import price_listings
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import as_of_join, median_bounds
from retail_star.operators.receipts import LINE_KEY, distinct_lines, with_header
from retail_star.plans.crawl.records import read_landed_product_records
from retail_star.sources.tables import read_tables


def category_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly index of crawled prices per category, with the stored catalog as base 100."""
    crawls, products = read_tables(spark, data_dir, "crawls", "products")
    return compute_weekly_price_index(
        read_landed_product_records(spark, data_dir), crawls, products
    )


def compute_weekly_price_index(
    records: DataFrame, crawls: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute a Jevons index: the geometric mean across products of weekly median price divided by catalog price."""
    prices = records.select(
        "crawl_id", "product_id", coerce_price("raw_price").alias("listed")
    ).filter("listed > 0")
    weekly_prices = lookup_join(
        prices,
        crawls.select("crawl_id", week_start_of("started_at").alias("week_start")),
        "crawl_id",
        "inner",
    )
    medians = median_bounds(
        weekly_prices.filter("product_id IS NOT NULL"),
        ["product_id", "week_start"],
        "listed",
    )
    price_ratio = expr("double(lower_middle + upper_middle) / 2 / double(price)")
    return (
        medians.join(products.filter("price > 0"), "product_id")
        .groupBy("week_start", "category")
        .agg(
            count("*").alias("n_products"),
            (100 * exp(avg(ln(price_ratio)))).alias("price_index"),
        )
    )


def lines_at_listed_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket line's charged price and the latest price crawled before the sale."""
    lines, tickets, crawls = read_tables(
        spark, data_dir, "ticket_lines", "tickets", "crawls"
    )
    return compare_with_listings(
        lines,
        tickets,
        price_listings(read_landed_product_records(spark, data_dir), crawls),
    )


def compare_with_listings(
    lines: DataFrame, tickets: DataFrame, listings: DataFrame
) -> DataFrame:
    """As-of join ticket lines to listings and compute ``overcharge``, the amount paid above the listed price.

    Ties between listings with the same timestamp are broken by the highest crawl id.
    """
    sales = with_header(
        distinct_lines(lines, "product_id", "quantity", "price"), tickets, "sold_at"
    )
    listed_prices = listings.withColumnRenamed("price", "listed_price")
    sort_keys = ["sold_at", *LINE_KEY], ["started_at", "crawl_id"]
    matched = as_of_join(
        sales, listed_prices, ["product_id"], *sort_keys, n_events=lines.count()
    )
    overcharge = expr("(price - listed_price) * quantity").cast(TOTAL_TYPE)
    return matched.select(
        *LINE_KEY,
        "product_id",
        "price",
        "crawl_id",
        "listed_price",
        overcharge.alias("overcharge"),
    )
