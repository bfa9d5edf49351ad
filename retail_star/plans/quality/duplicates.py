"""Detection of duplicates with different ids: catalog entries and resubmitted tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    struct,
    xxhash64,
)

from retail_star.functions.clock import minute_interval, time_slot_index
from retail_star.functions.names import match_name
from retail_star.functions.numbers import line_amount, sum_money
from retail_star.operators.joins import lookup_join, semi_join
from retail_star.operators.ordering import with_running_aggregates, value_before
from retail_star.operators.receipts import distinct_lines, distinct_non_null_tickets
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import materialize

RESUBMISSION_MINUTES = 10


def duplicate_product_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products listed under several ids, and assign a master id to each group of duplicates."""
    return find_duplicate_names(read_table(spark, data_dir, "products"))


def find_duplicate_names(products: DataFrame) -> DataFrame:
    """Return products that share a name after normalizing case, whitespace and Arabic letter forms."""
    normalized = products.withColumn("match_name", match_name("product_name")).filter(
        "match_name != ''"
    )
    groups = normalized.groupBy("match_name").agg(
        F.min("product_id").alias("master_id"),
        count("*").alias("group_size"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )
    members = normalized.select("product_id", "product_name", "match_name")
    return lookup_join(
        members, groups.filter("group_size > 1"), "match_name", "inner"
    ).drop("match_name")


def double_submitted_tickets(
    spark: SparkSession, data_dir: str, within_minutes: int = RESUBMISSION_MINUTES
) -> DataFrame:
    """Find tickets that inflate revenue by repeating an earlier basket under a new id within ``within_minutes``."""
    return find_resubmissions(
        *read_tables(spark, data_dir, "tickets", "ticket_lines"), within_minutes
    )


def find_resubmissions(
    tickets: DataFrame, lines: DataFrame, within_minutes: int = RESUBMISSION_MINUTES
) -> DataFrame:
    """Return tickets at most ``within_minutes`` after one with the same customer, store, products and quantities."""
    candidates = materialize(
        _find_resubmission_candidates(tickets, within_minutes), "suspect-tickets"
    )
    unique_lines = distinct_lines(lines, "product_id", "quantity", "price")
    baskets = _fingerprint_baskets(semi_join(unique_lines, candidates, "ticket_id"))
    with_previous = with_running_aggregates(
        candidates.join(baskets, "ticket_id"),
        ["customer_id", "store_id", "basket"],
        ["sold_at", "ticket_id"],
        previous_ticket_id=value_before("ticket_id"),
        previous_time=value_before("sold_at"),
    )
    duplicates = with_previous.filter(
        col("sold_at") - col("previous_time") <= minute_interval(within_minutes)
    )
    return duplicates.select(
        "ticket_id",
        "previous_ticket_id",
        "customer_id",
        "store_id",
        "sold_at",
        "total_paid",
    )


def _find_resubmission_candidates(tickets: DataFrame, within_minutes: int) -> DataFrame:
    """Prefilter to tickets whose customer has another ticket at that store in the same or an adjacent time slot."""
    slot = time_slot_index("sold_at", max(within_minutes, 1))
    blocking_keys = ["customer_id", "store_id", "slot"]
    bucketed = distinct_non_null_tickets(
        tickets, "customer_id", "store_id", "sold_at"
    ).withColumn("slot", explode(array(slot, slot + 1)))
    return (
        semi_join(
            bucketed,
            bucketed.groupBy(*blocking_keys).count().filter("count > 1"),
            blocking_keys,
        )
        .drop("slot")
        .distinct()
    )


def _fingerprint_baskets(unique_lines: DataFrame) -> DataFrame:
    """Compute each ticket's total and a 128-bit fingerprint of its products and quantities.

    Summing line hashes is order-independent, accounts for repeated lines, and avoids collecting a basket into an array.
    """
    line_json = expr("to_json(struct(product_id, quantity))")
    hash_sums = [
        F.sum(xxhash64(lit(salt), line_json).cast("decimal(20,0)")).alias(salt)
        for salt in ("high", "low")
    ]
    return unique_lines.groupBy("ticket_id").agg(
        struct(*hash_sums).alias("basket"), sum_money(line_amount()).alias("total_paid")
    )
