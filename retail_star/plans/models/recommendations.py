"""Recommending products that a customer has not bought yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    greatest,
    isnull,
    lit,
    when,
    zeroifnull,
)

from retail_star.operators.baskets import Baskets, symmetrize_pairs, frequent_pairs
from retail_star.operators.joins import lookup_join
from retail_star.operators.periods import Period
from retail_star.operators.ranges import explode_range
from retail_star.operators.ranking import top_n_per_group
from retail_star.operators.receipts import distinct_non_null_tickets
from retail_star.operators.spreading import spread
from retail_star.session import run_concurrently
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

DEFAULT_CUTOFF = date(2024, 3, 18)

# Minimum support (in baskets) and confidence for an association rule a -> b. Confidence is smoothed by adding
# a pseudocount to its denominator, so that rare products do not produce overconfident rules.
MIN_RULE_BASKETS = 2
MIN_RULE_CONFIDENCE = 0.05
DAMPING_BASKETS = 5

# Weight of a product's overall popularity relative to the customer's rule-based score.
POPULARITY_WEIGHT = 0.1

# Score contributions are scaled to integers by this factor before summing, so scores do not depend on row order.
_SCALE = 10**15


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, count: int = 10
) -> DataFrame:
    """Recommend up to ``count`` products per customer, excluding those they bought before ``cutoff``."""
    return recommend(
        *read_tables(spark, data_dir, "tickets", "ticket_lines"), cutoff, count
    )


def recommend(
    tickets: DataFrame, lines: DataFrame, cutoff: date, count: int
) -> DataFrame:
    """Rank products by the mean confidence of the association rules from the customer's purchases, plus a
    small popularity term.

    Returns the exact top ``count`` without scoring every product. A product with no matching rule is scored by
    popularity alone, so it can only qualify if it is among the most popular that the customer has not bought.
    """
    visits = distinct_non_null_tickets(
        tickets.filter(Period(end=cutoff).holds("sold_at")), "customer_id", "sold_at"
    )
    baskets = Baskets.from_lines(lines, support=1, headers=visits.drop("sold_at"))
    (history, n_history), (rules, max_rule_candidates), n_baskets = run_concurrently(
        tickets.sparkSession,
        lambda: _build_purchase_history(baskets),
        lambda: _mine_association_rules(baskets),
        baskets.count,
    )
    customers = history.groupBy("customer_id").agg(F.count("*").alias("n_owned"))

    # Items are indexed by ascending frequency, so the most popular have the highest indices.
    first_popular_item = greatest(baskets.n_items - count - col("n_owned"), lit(0))
    popular_items = explode_range(
        customers, first_popular_item, lit(baskets.n_items - 1), "item"
    )
    (max_purchased,) = customers.agg(zeroifnull(F.max("n_owned"))).first()
    best_sellers = materialize(
        baskets.catalog.filter(col("item") >= baskets.n_items - count - max_purchased),
        "popular",
    )
    rule_candidates = lookup_join(
        history, rules.hint("shuffle_hash"), "item", "inner"
    ).selectExpr(
        "customer_id",
        "follower AS item",
        "follower_baskets AS n_baskets",
        "times",
        "confidence",
    )
    candidate_cols = ["customer_id", "item", "n_baskets"]
    fallbacks = lookup_join(popular_items, best_sellers, "item").select(*candidate_cols)
    scoring_input = rule_candidates.unionByName(
        fallbacks, allowMissingColumns=True
    ).unionByName(history, allowMissingColumns=True)
    # Shuffle once by customer; the weighting, aggregation and ranking all reuse that partitioning.
    scored = (
        spread(scoring_input, "customer_id", n_rows=max_rule_candidates + 2 * n_history)
        .withColumn("own_times", when(isnull("confidence"), col("times")))
        .withColumn(
            "n_purchases", F.sum("own_times").over(Window.partitionBy("customer_id"))
        )
        .withColumn(
            "votes", expr(f"bigint(times / n_purchases * confidence * {_SCALE})")
        )
        .groupBy(*candidate_cols)
        .agg(
            F.sum(zeroifnull("votes")).alias("votes"),
            F.count("own_times").alias("owned"),
        )
        .filter("owned = 0")
        .withColumn(
            "score",
            col("votes") / _SCALE + POPULARITY_WEIGHT * col("n_baskets") / n_baskets,
        )
    )
    top_items = top_n_per_group(
        scored, ["customer_id"], [desc("score"), desc("item")], count
    )
    return baskets.describe(top_items, "item", product_id="product_id").select(
        "customer_id", "rank_no", "product_id", "score"
    )


def _build_purchase_history(baskets: Baskets) -> tuple[DataFrame, int]:
    """Return purchase counts (``times``) per customer and item, along with the row count."""
    purchases = lookup_join(
        baskets.contents, baskets.catalog.hint("shuffle_hash"), "product_id"
    )
    grouped = spread(purchases, "customer_id").groupBy(
        "customer_id", "item", "n_baskets"
    )
    return materialize_with_count(grouped.agg(F.count("*").alias("times")), "history")


def _mine_association_rules(baskets: Baskets) -> tuple[DataFrame, int]:
    """Return the ``item`` -> ``follower`` rules and an upper bound on the number of candidates they generate.
    An item's confidences sum to less than its mean basket size, which bounds the rule count without an explicit cap.
    """
    pairs = symmetrize_pairs(frequent_pairs(baskets.members, MIN_RULE_BASKETS))
    confident_rules = (
        baskets.describe(pairs, "a", n_baskets="n_a")
        .selectExpr(
            "a AS item",
            "b AS follower",
            "n_a",
            f"n_both / (n_a + {DAMPING_BASKETS}) AS confidence",
        )
        .filter(col("confidence") >= MIN_RULE_CONFIDENCE)
    )
    enriched_rules = baskets.describe(
        confident_rules, "follower", n_baskets="follower_baskets"
    )
    rules, metrics = materialize_with_metrics(
        enriched_rules, "rules", uses=F.sum("n_a")
    )
    return rules, metrics["uses"] or 0
