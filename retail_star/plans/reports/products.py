"""Product reports: best sellers, ABC classification and repurchase intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    desc,
    expr,
    lag,
    lit,
    percentile,
    row_number,
    when,
    zeroifnull,
)

from retail_star.functions.clock import day_of
from retail_star.functions.numbers import (
    line_amount,
    money_or_zero,
    sum_money,
    sum_integers,
)
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import (
    with_running_aggregates,
    total_after,
    total_before,
)
from retail_star.operators.ranking import top_n_per_group
from retail_star.operators.receipts import distinct_lines, distinct_non_null_tickets
from retail_star.sources.tables import read_tables

# Upper bound of each class, as a cumulative percentage of total revenue.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products_per_store(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return each store's top ``limit`` products by revenue."""
    return rank_best_sellers(
        *read_tables(spark, data_dir, "ticket_lines", "tickets", "products"), limit
    )


def rank_best_sellers(
    lines: DataFrame, tickets: DataFrame, products: DataFrame, limit: int
) -> DataFrame:
    """Rank products by revenue per store, breaking ties by product id. Names are joined after the top-N filter."""
    deduped_lines = distinct_lines(
        lines.filter("product_id IS NOT NULL"), "product_id", "quantity", "price"
    )
    sales = (
        lookup_join(
            deduped_lines,
            distinct_non_null_tickets(tickets, "store_id"),
            "ticket_id",
            "inner",
        )
        .groupBy("store_id", "product_id")
        .agg(
            sum_money(line_amount()).alias("revenue"),
            sum_integers("quantity").alias("units"),
        )
    )
    top_products = top_n_per_group(
        sales, ["store_id"], [desc("revenue"), "product_id"], limit
    )
    enriched = lookup_join(top_products, products, "product_id")
    return enriched.select(
        "store_id", "rank_no", "product_id", "product_name", "revenue", "units"
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every catalog product by cumulative revenue share, including products with no revenue."""
    return classify_by_revenue(
        *read_tables(spark, data_dir, "products", "ticket_lines")
    )


def classify_by_revenue(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign class A to the first 80% of positive revenue, B to the next 15% and C to the rest.

    Products without positive revenue are classified as ``none``.
    """
    sales = (
        distinct_lines(lines, "product_id", "quantity", "price")
        .groupBy("product_id")
        .agg(count("*").alias("n_lines"), F.sum(line_amount()).alias("revenue"))
    )
    catalog = products.select("product_id").join(sales, "product_id", "left")
    product_revenue = catalog.withColumns(
        {"n_lines": zeroifnull("n_lines"), "revenue": money_or_zero("revenue")}
    )
    # Use integer cents to keep the percentage comparison exact.
    ranked = with_running_aggregates(
        product_revenue.withColumn(
            "cents", expr("cast(greatest(revenue, 0) * 100 AS decimal(38,0))")
        ),
        [],
        [desc("revenue"), "product_id"],
        n_ahead=total_before(lit(1)),
        cents_ahead=total_before("cents"),
        cents_behind=total_after("cents"),
    ).withColumn("all_cents", expr("cents_ahead + cents + cents_behind"))
    abc_class = when(col("cents") == 0, "none")
    for name, percent in ABC_THRESHOLDS.items():
        abc_class = abc_class.when(
            100 * col("cents_ahead") < percent * col("all_cents"), name
        )
    return ranked.select(
        "product_id",
        "n_lines",
        "revenue",
        expr("n_ahead + 1").alias("rank_no"),
        expr(
            "IF(cents > 0, double(cents_ahead + cents) / double(all_cents), NULL)"
        ).alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )


def product_repurchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's repeat buyer count and median days between purchases."""
    return compute_repurchase_intervals(
        *read_tables(spark, data_dir, "ticket_lines", "tickets")
    )


def compute_repurchase_intervals(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Compute buyer counts and the median repurchase interval per product.

    Purchases are deduplicated by product, customer and date, so the date range bounds both the window size and
    the input to the median.
    """
    ticket_products = (
        lines.filter("product_id IS NOT NULL AND quantity > 0")
        .select("ticket_id", "product_id")
        .distinct()
    )
    purchases = (
        lookup_join(
            ticket_products,
            distinct_non_null_tickets(tickets, "customer_id", "sold_at"),
            "ticket_id",
            "inner",
        )
        .select("product_id", "customer_id", day_of("sold_at").alias("day"))
        .distinct()
    )
    purchase_window = Window.partitionBy("product_id", "customer_id").orderBy("day")
    gaps = purchases.withColumns(
        {
            "nth": row_number().over(purchase_window),
            "gap": datediff("day", lag("day").over(purchase_window)),
        }
    )
    histogram = gaps.groupBy("product_id", "gap").agg(
        count("*").alias("n"), count_if(col("nth") == 2).alias("n_second")
    )
    return histogram.groupBy("product_id").agg(
        expr("sum(IF(gap IS NULL, n, 0))").alias("n_buyers"),
        F.sum("n_second").alias("n_repeat_buyers"),
        expr("sum(IF(gap IS NULL, 0, n))").alias("n_gaps"),
        percentile("gap", 0.5, col("n")).alias("median_gap_days"),
    )
