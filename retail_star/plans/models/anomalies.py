"""Anomaly detection for tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    greatest,
    hour,
    lower,
    struct,
    trim,
    when,
)

from retail_star.functions.numbers import line_amount, money_or_zero
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import number_rows
from retail_star.operators.receipts import distinct_lines, distinct_tickets
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import materialize

ANOMALY_FEATURES = ["price", "quantity", "size", "total", "time"]

# A product's modal price replaces its catalog price as the reference once it appears on this many lines.
TYPICAL_PRICE_MIN_LINES = 3


def ticket_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all tickets for review by an anomaly score based on their prices, quantities, size, total and time."""
    return score_tickets(
        *read_tables(spark, data_dir, "tickets", "ticket_lines", "products", "stores")
    )


def score_tickets(
    tickets: DataFrame, lines: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compute explainable histogram-based outlier scores (HBOS; Goldstein and Dengel 2012) for tickets.

    Each feature is binned, and a bin's score is the log ratio of the highest bin count to its own. All features
    except time use cumulative tail counts, so a more extreme value never scores lower. Price and quantity are
    scored per line, and a ticket takes the maximum over its lines. Size, total and hour are scored within each
    store type. ``score`` is the sum of the five feature scores, and ``main_reason`` names the largest.
    """
    baskets = (
        _score_lines(lines, products)
        .groupBy("ticket_id")
        .agg(
            count("*").alias("num_products"),
            F.sum(line_amount()).alias("total_paid"),
            F.max("price_score").alias("price_score"),
            F.max("quantity_score").alias("quantity_score"),
        )
    )
    headers = distinct_tickets(tickets, "customer_id", "store_id", "sold_at").join(
        baskets, "ticket_id", "left"
    )
    store_types = stores.select("store_id", lower(trim("vendor_type")).alias("kind"))
    ticket_features = materialize(
        lookup_join(headers, store_types, "store_id")
        .fillna(0, ["num_products", "price_score", "quantity_score"])
        .withColumn("total_paid", money_or_zero("total_paid")),
        "ticket-profiles",
    )
    bin_exprs = {
        "size": _magnitude_bin("num_products"),
        "total": _magnitude_bin("total_paid"),
        "time": hour("sold_at"),
    }
    score_cols = [f"{feature}_score" for feature in ANOMALY_FEATURES]
    top_feature = greatest(
        *(
            expr(f"struct({feature}_score AS score, '{feature}' AS aspect)")
            for feature in ANOMALY_FEATURES
        )
    )
    scored = _add_rarity_scores(ticket_features, ["kind"], bin_exprs).select(
        "ticket_id",
        "customer_id",
        "store_id",
        "sold_at",
        "num_products",
        "total_paid",
        *score_cols,
        expr(" + ".join(score_cols)).alias("score"),
        when(top_feature["score"] > 0, top_feature["aspect"]).alias("main_reason"),
    )
    return number_rows(scored, [desc("score"), "ticket_id"], "rank_no", start=1)[0]


def _score_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    unique_lines = materialize(
        distinct_lines(lines, "product_id", "quantity", "price").drop("line_no"),
        "distinct-lines",
    )
    price_counts = materialize(
        unique_lines.groupBy("product_id", "price").count(), "charged-prices"
    )
    modal_prices = (
        price_counts.filter(
            f"price > 0 AND product_id IS NOT NULL AND count >= {TYPICAL_PRICE_MIN_LINES}"
        )
        .groupBy("product_id")
        .agg(expr("max(struct(count, price)).price").alias("commonest"))
    )
    reference_prices = modal_prices.join(
        products.filter("price > 0"), "product_id", "full"
    ).selectExpr("product_id", "coalesce(commonest, price) AS usual")
    # Bin in steps of about 40% around the reference price. Non-positive prices share one bin, and nulls another.
    price_bin = expr(
        "IF(price <= 0, -999, rint(2 * log2(double(price) / double(coalesce(usual, price)))))"
    )
    price_bins = materialize(
        lookup_join(price_counts, reference_prices, "product_id").withColumn(
            "bin", price_bin
        ),
        "price-bins",
    )
    bin_scores = _score_bins(
        price_bins.groupBy("bin").agg(F.sum("count").alias("count")), [], "price"
    )
    price_scores = lookup_join(price_bins, bin_scores, "bin").select(
        "product_id", "price", "price_score"
    )
    return lookup_join(
        _add_rarity_scores(unique_lines, [], {"quantity": _magnitude_bin("quantity")}),
        price_scores,
        ["product_id", "price"],
    )


def _magnitude_bin(column: str) -> Column:
    """Bin a column on a signed log2 scale, which yields at most a few hundred bins."""
    return expr(f"sign({column}) * ceil(log2(abs(double({column})) + 1))")


def _add_rarity_scores(
    df: DataFrame, group_cols: list[str], bin_exprs: dict[str, Column]
) -> DataFrame:
    """Add a score column per feature that measures how rare the row's bin is within its ``group_cols`` group."""
    scored = df
    for feature, bin_expr in bin_exprs.items():
        bin_scores = _score_bins(
            df.groupBy(*group_cols, bin_expr.alias("bin")).count(), group_cols, feature
        )
        scored = lookup_join(
            scored.withColumn("bin", bin_expr), bin_scores, [*group_cols, "bin"]
        )
    return scored.drop("bin")


def _score_bins(histogram: DataFrame, group_cols: list[str], feature: str) -> DataFrame:
    """Score each histogram bin. A group has at most a few hundred bins, so ``collect_list`` is safe."""
    groups = histogram.groupBy(*group_cols).agg(
        collect_list(struct("bin", "count")).alias("bins")
    )
    if feature != "time":
        lower_tail, upper_tail = (
            f"aggregate(bins, 0L, (n, b) -> n + IF(b.bin {op} own.bin, b.count, 0))"
            for op in "<>"
        )
        tail_counts = f"transform(bins, own -> struct(own.bin, own.count + least({lower_tail}, {upper_tail}) AS count))"
        groups = groups.withColumn("bins", expr(tail_counts))
    bins = groups.selectExpr(
        *group_cols, "array_max(bins.count) AS peak", "inline(bins)"
    )
    return bins.selectExpr(*group_cols, "bin", f"ln(peak / count) AS {feature}_score")
