"""Goodness-of-fit checks of how well seeded facts represent recorded data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnotnull, lit, try_divide, zeroifnull

from retail_star.operators.receipts import distinct_lines, distinct_tickets
from retail_star.plans.star.seeding import MAX_LINES, MAX_QUANTITY
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import materialize


def seed_realism_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far recorded tickets deviate from the uniform distributions used to seed facts."""
    return compare_with_seeding(
        *read_tables(spark, data_dir, "tickets", "ticket_lines", "stores", "products")
    )


def compare_with_seeding(
    tickets: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row of distances from uniform for each of store, product, line count and quantity.

    Large values mean that a load test on seeded data gives overly optimistic results.
    """
    spark = tickets.sparkSession
    unique_lines = materialize(
        distinct_lines(lines, "product_id", "quantity").drop("line_no"),
        "distinct-lines",
    )
    basket_sizes = distinct_tickets(tickets).join(
        unique_lines.groupBy("ticket_id").count(), "ticket_id", "left"
    )
    ticket_stores = distinct_tickets(tickets, "store_id")
    comparisons = [
        compute_distance_from_uniform(
            "store", ticket_stores.select("store_id"), stores.select("store_id")
        ),
        compute_distance_from_uniform(
            "product", unique_lines.select("product_id"), products.select("product_id")
        ),
        compute_distance_from_uniform(
            "lines",
            basket_sizes.select("count"),
            spark.range(1, MAX_LINES + 1, numPartitions=1),
        ),
        compute_distance_from_uniform(
            "quantity",
            unique_lines.select("quantity"),
            spark.range(1, MAX_QUANTITY + 1, numPartitions=1),
        ),
    ]
    return reduce(DataFrame.unionByName, comparisons)


def compute_distance_from_uniform(
    attribute: str, observations: DataFrame, domain: DataFrame
) -> DataFrame:
    """Compute chi-square and total variation distance between one column and a uniform distribution over ``domain``.

    Values are grouped by frequency. Among n observations there are fewer than sqrt(2n) + 1 distinct
    frequencies, so the final aggregation collects only about a million entries for a trillion rows.
    """
    counts = observations.toDF("value").groupBy("value").count()
    joined = (
        domain.toDF("value")
        .withColumn("inside", lit(True))
        .join(counts, "value", "full")
    )
    frequencies = joined.groupBy(
        isnotnull("inside").alias("inside"), zeroifnull("count").alias("seen")
    ).count()
    summary = frequencies.selectExpr(
        "coalesce(sum(count) FILTER (WHERE inside), 0) AS n_values",
        "coalesce(sum(count * seen) FILTER (WHERE inside), 0) AS n_inside",
        "coalesce(sum(count * seen) FILTER (WHERE NOT inside), 0) AS n_outside",
        "sort_array(collect_list(struct(seen, count)) FILTER (WHERE inside)) AS frequencies",
    ).withColumn("expected", expr("try_divide(nullif(n_inside, 0), n_values)"))

    def sum_over_domain(term: str) -> Column:
        return expr(
            f"aggregate(frequencies, 0D, (total, f) -> total + f.count * {term})"
        )

    return summary.select(
        lit(attribute).alias("attribute"),
        "n_values",
        "n_inside",
        "n_outside",
        (sum_over_domain("pow(f.seen - expected, 2)") / col("expected")).alias(
            "chi_square"
        ),
        try_divide(
            sum_over_domain("abs(f.seen - expected)"), 2 * col("n_inside")
        ).alias("total_variation"),
    )
