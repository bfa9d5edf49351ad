"""Repeat-purchase prediction and customer segmentation."""

from __future__ import annotations

import math
from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, exp, expr, get, lit

from retail_star.functions.clock import day_of
from retail_star.operators.joins import lookup_join
from retail_star.operators.kmeans import assign_centroids, lloyd_step, fit_centroids
from retail_star.operators.periods import Period
from retail_star.operators.receipts import (
    distinct_lines,
    distinct_non_null_tickets,
    with_totals,
)
from retail_star.sources.tables import read_tables, get_category_order
from retail_star.sources.workspace import materialize, materialize_with_metrics

DEFAULT_CUTOFF = date(2024, 3, 18)
RETURN_DAYS = 14

# Features of the return model. The visit rate is smoothed by an extra week, so a single visit does not inflate it.
RETURN_FEATURES = {
    "visit_rate": "ln(n_days / (tenure + 7))",
    "visits_missed": "recency * n_days / (tenure + 7)",
    "recent_tickets": "log1p(n_recent)",
    "days_away": "ln(recency)",
    "basket_size": "log1p(n_lines / n_tickets)",
}


def predict_customer_return(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return each customer's probability of buying again in the two weeks from ``cutoff``, with the actual outcome."""
    return predict_return_probabilities(
        *read_tables(spark, data_dir, "tickets", "ticket_lines"), cutoff
    )


def predict_return_probabilities(
    tickets: DataFrame, lines: DataFrame, cutoff: date
) -> DataFrame:
    """Score customers with a logistic regression trained as of two weeks before ``cutoff``, where labels are known."""
    horizon = timedelta(days=RETURN_DAYS)
    unique_tickets = distinct_non_null_tickets(
        tickets.filter(Period(end=cutoff + horizon).holds("sold_at")),
        "customer_id",
        "sold_at",
    )
    daily_counts = (
        with_totals(unique_tickets, lines, "left")
        .groupBy("customer_id", day_of("sold_at").alias("day"))
        .agg(count("*").alias("n_tickets"), F.sum("num_products").alias("n_lines"))
    )
    visits = materialize(daily_counts, "customer-days")
    log_odds = _fit_log_odds(_build_customer_features(visits, cutoff - horizon))
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return _build_customer_features(visits, cutoff).select(
        "customer_id", "n_tickets", "returned", probability
    )


def _build_customer_features(visits: DataFrame, as_of_date: date) -> DataFrame:
    """Build the features and the ``returned`` label for customers with a visit before ``as_of_date``."""
    aggregations = {
        "n_tickets": "sum(n_tickets) FILTER (WHERE age > 0)",
        "n_lines": "sum(n_lines) FILTER (WHERE age > 0)",
        "n_recent": f"sum(IF(age BETWEEN 1 AND {RETURN_DAYS}, n_tickets, 0))",
        "n_days": "count_if(age > 0)",
        "recency": "min(age) FILTER (WHERE age > 0)",
        "tenure": "max(age)",
        "returned": f"bool_or(age <= 0 AND age > -{RETURN_DAYS})",
    }
    return (
        visits.withColumn("age", datediff(lit(as_of_date), "day"))
        .groupBy("customer_id")
        .agg(*(expr(sql).alias(name) for name, sql in aggregations.items()))
        .filter("n_days > 0")
        .withColumns({name: expr(sql) for name, sql in RETURN_FEATURES.items()})
    )


def _fit_log_odds(customers: DataFrame) -> Column:
    training_data, class_counts = materialize_with_metrics(
        customers.selectExpr(*RETURN_FEATURES, "double(returned) AS label"),
        "return-examples",
        returned=expr("count_if(label = 1)"),
        left=expr("count_if(label = 0)"),
    )
    if not (class_counts["returned"] and class_counts["left"]):
        return lit(
            math.log((class_counts["returned"] + 1) / (class_counts["left"] + 1))
        )
    vectors = VectorAssembler(
        inputCols=list(RETURN_FEATURES), outputCol="features"
    ).transform(training_data)
    model = LogisticRegression(
        regParam=1 / (class_counts["returned"] + class_counts["left"])
    ).fit(vectors)
    # Round the coefficients for reproducibility: their last digits depend on task completion order.
    terms = (
        round(float(weight), 4) * col(name)
        for name, weight in zip(RETURN_FEATURES, model.coefficients)
    )
    return sum(terms, lit(round(model.intercept, 4)))


def customer_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 8
) -> DataFrame:
    """Cluster customers into at most ``n_segments`` segments by the mix of categories they buy."""
    tables = read_tables(
        spark, data_dir, "tickets", "ticket_lines", "products", "categories"
    )
    return segment_by_category_mix(*tables, n_segments)


def segment_by_category_mix(
    tickets: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    categories: DataFrame,
    n_segments: int,
) -> DataFrame:
    """Run k-means on each customer's share of lines per category; ``distance`` is measured to the segment mean.

    Centroids are initialized as one-hot vectors of the most purchased categories, in descending order, so there
    are at most as many segments as categories.
    """
    category_names = list(get_category_order(categories))
    share_cols = [f"share_{i}" for i in range(len(category_names))]
    product_categories = products.filter(col("category").isin(category_names)).select(
        "product_id", "category"
    )
    purchases = lookup_join(
        distinct_lines(lines, "product_id"), product_categories, "product_id", "inner"
    )
    customer_shares = (
        lookup_join(
            purchases,
            distinct_non_null_tickets(tickets, "customer_id"),
            "ticket_id",
            "inner",
        )
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_lines"),
            *(
                (count_if(col("category") == name) / count("*")).alias(share_col)
                for name, share_col in zip(category_names, share_cols)
            ),
        )
    )
    category_counts = {
        share_col: expr(f"sum(bigint(rint({share_col} * n_lines)))")
        for share_col in share_cols
    }
    features, metrics = materialize_with_metrics(
        customer_shares.withColumn("one", lit(1)),
        "mixes",
        n=count("*"),
        **category_counts,
    )
    if not metrics["n"]:
        return features.selectExpr(
            "customer_id", "n_lines", "1 AS segment_no", "0D AS distance"
        )
    top_category_indices = sorted(
        range(len(share_cols)), key=lambda i: -metrics[share_cols[i]]
    )[:n_segments]
    centroids = fit_centroids(
        features, share_cols, "one", [np.eye(len(share_cols))[top_category_indices]]
    )
    *_, means = lloyd_step(features, share_cols, "one", centroids)
    segment_mean = get(lit(means.tolist()), col("centre.number"))
    squared_distance = " + ".join(
        f"pow({share_col} - mean[{axis}], 2)"
        for axis, share_col in enumerate(share_cols)
    )
    return (
        assign_centroids(features, share_cols, centroids)
        .withColumn("mean", segment_mean)
        .selectExpr(
            "customer_id",
            "n_lines",
            "centre.number + 1 AS segment_no",
            f"sqrt({squared_distance}) AS distance",
        )
    )
