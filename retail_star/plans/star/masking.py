"""Mask recorded tickets by randomizing one attribute, for test copies of a warehouse.

Uses the random generators in :mod:`retail_star.plans.star.seeding`, keyed by the recorded ids. Each masked value
is independent of other rows, so a copy can be masked incrementally.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from retail_star.functions.draws import DEFAULT_SEED
from retail_star.operators.picking import index_by_id
from retail_star.operators.receipts import distinct_lines, distinct_tickets
from retail_star.plans.star import seeding
from retail_star.session import run_concurrently
from retail_star.sources.tables import read_table, read_tables


def index_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive indices to stores and to products, for compact surrogate keys and sampling by index."""

    def index_dimension(table_name: str, id_column: str) -> DataFrame:
        indexed, _ = index_by_id(
            read_table(spark, data_dir, table_name).select(id_column), id_column
        )
        return indexed.select(
            lit(table_name).alias("dimension_name"),
            col(id_column).alias("natural_id"),
            "idx",
        )

    stores, products = run_concurrently(
        spark,
        lambda: index_dimension("stores", "store_id"),
        lambda: index_dimension("products", "product_id"),
    )
    return stores.unionByName(products)


def assign_stores(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ticket a store sampled uniformly from the store dimension."""
    tickets, stores = read_tables(spark, data_dir, "tickets", "stores")
    return seeding.with_drawn_store(
        distinct_tickets(tickets, "customer_id", "sold_at"), stores, seed
    )


def assign_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each line a product sampled uniformly from the catalog, at its catalog price."""
    lines, products = read_tables(spark, data_dir, "ticket_lines", "products")
    return seeding.with_drawn_product(distinct_lines(lines, "quantity"), products, seed)


def assign_customers(
    spark: SparkSession,
    data_dir: str,
    n_customers: int | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each ticket a customer sampled uniformly from a pool, unlinking it from the real customer."""
    tickets = read_table(spark, data_dir, "tickets")
    pool_size = (
        seeding.Seeding.sized_like(tickets).n_customers
        if n_customers is None
        else n_customers
    )
    return distinct_tickets(tickets, "store_id", "sold_at").withColumn(
        "customer_id", seeding.drawn_customer(pool_size, seed)
    )


def backdate_tickets(
    spark: SparkSession,
    data_dir: str,
    anchor: datetime = seeding.DEFAULT_ANCHOR,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign each ticket a timestamp sampled uniformly from the 60 days up to ``anchor``."""
    tickets = distinct_tickets(
        read_table(spark, data_dir, "tickets"), "customer_id", "store_id"
    )
    return tickets.withColumn("sold_at", seeding.drawn_time(anchor, seed))


def draw_line_counts(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each ticket a basket size sampled uniformly from 1 to 10."""
    tickets = distinct_tickets(
        read_table(spark, data_dir, "tickets"), "customer_id", "sold_at"
    )
    return tickets.withColumn("num_products", seeding.drawn_line_count(seed))


def fan_out_lines(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Explode each ticket into its sampled number of placeholder lines, keeping its customer and timestamp."""
    return seeding.fan_out(draw_line_counts(spark, data_dir, seed)).select(
        "ticket_id", "line_no", "customer_id", "sold_at"
    )


def draw_quantities(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign each line a quantity sampled uniformly from 1 to 5."""
    lines = distinct_lines(
        read_table(spark, data_dir, "ticket_lines"), "product_id", "price"
    )
    return lines.withColumn("quantity", seeding.drawn_quantity(seed))
