"""Dimension members inferred from sales data because no source feed provides them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from retail_star.functions.numbers import line_amount, sum_money
from retail_star.operators.dimensions import latest_per_id, build_product_dimension
from retail_star.operators.joins import semi_join
from retail_star.operators.receipts import (
    distinct_lines,
    distinct_tickets,
    find_unmatched_products,
    with_totals,
)
from retail_star.plans.crawl.records import read_landed_product_records
from retail_star.sources.tables import read_tables, write_table
from retail_star.sources.workspace import output_folder


def dim_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the customer dimension referenced by the ``customer_id`` foreign key in the fact tables."""
    customers = build_customer_dimension(
        *read_tables(spark, data_dir, "tickets", "ticket_lines")
    )
    return write_table(customers, output_folder(spark, output_dir), "dim_customers")


def build_customer_dimension(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Build one row per non-null customer id. The home store has their most tickets, with ties broken by lowest id."""
    customer_tickets = distinct_tickets(
        tickets.filter("customer_id IS NOT NULL"), "customer_id", "store_id", "sold_at"
    )
    measures = [
        F.min("first_sold_at").alias("first_sold_at"),
        F.max("last_sold_at").alias("last_sold_at"),
        F.sum("n_tickets").alias("n_tickets"),
        sum_money("total_paid").alias("total_paid"),
    ]
    home_store = expr(
        "min_by(store_id, struct(-n_tickets, store_id)) FILTER (WHERE store_id IS NOT NULL)"
    )
    return (
        with_totals(customer_tickets, lines, "left")
        .withColumns(
            {
                "first_sold_at": col("sold_at"),
                "last_sold_at": col("sold_at"),
                "n_tickets": lit(1),
            }
        )
        .groupBy("customer_id", "store_id")
        .agg(*measures)
        .groupBy("customer_id")
        .agg(
            home_store.alias("home_store_id"),
            count("store_id").alias("n_stores"),
            *measures,
        )
    )


def infer_missing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer dimension rows for sold products missing from the catalog, so that their lines can be loaded."""
    lines, products = read_tables(spark, data_dir, "ticket_lines", "products")
    return missing_products(
        lines, products, read_landed_product_records(spark, data_dir)
    )


def missing_products(
    lines: DataFrame, products: DataFrame, crawl_records: DataFrame
) -> DataFrame:
    """Build a dimension row for each sold product that has no match in the catalog.

    ``source`` is ``crawl`` if the row comes from the latest crawl that listed the product. Otherwise it is
    ``sales``: name and category are null, and the price is the last one charged, or 0 if there is none.
    """
    product_lines = lines.filter("product_id IS NOT NULL")
    unmatched_lines = semi_join(
        product_lines, find_unmatched_products(product_lines, products), "product_id"
    )
    last_price = expr(
        "max_by(price, struct(loaded_at, ticket_id, line_no)) FILTER (WHERE price IS NOT NULL)"
    )
    sales = (
        distinct_lines(unmatched_lines, "product_id", "quantity", "price", "loaded_at")
        .groupBy("product_id")
        .agg(
            last_price.alias("last_price"),
            count("*").alias("n_lines"),
            sum_money(line_amount()).alias("revenue"),
        )
    )
    crawled_products = latest_per_id(
        build_product_dimension(crawl_records, per=["crawl_id"]), "product_id"
    )
    return sales.join(crawled_products, "product_id", "left").selectExpr(
        "product_id",
        "product_name",
        "coalesce(price, last_price, 0) AS price",
        "category",
        "IF(price IS NULL, 'sales', 'crawl') AS source",
        "n_lines",
        "revenue",
    )
