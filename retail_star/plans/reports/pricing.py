"""Revenue bridge and discount reports, derived from the prices charged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    expr,
    unix_date,
)

from retail_star.functions.clock import day_of, week_start_of
from retail_star.functions.numbers import line_amount, sum_money
from retail_star.operators.joins import lookup_join
from retail_star.operators.ordering import median_bounds
from retail_star.operators.receipts import distinct_lines, distinct_non_null_tickets
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import materialize, materialize_with_metrics

# A day is discounted if its price is at most this percentage of the median over the prior REGULAR_PRICE_DAYS days.
DISCOUNTED_PERCENT = 95
REGULAR_PRICE_DAYS = 28


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's week-over-week revenue change into volume, price, and products gained or lost."""
    return compute_weekly_revenue_bridge(
        *read_tables(spark, data_dir, "ticket_lines", "tickets", "products")
    )


def compute_weekly_revenue_bridge(
    lines: DataFrame, tickets: DataFrame, products: DataFrame
) -> DataFrame:
    """Decompose the weekly revenue change into ``volume_effect + price_effect + gained - lost``.

    For products sold in both weeks, ``volume_effect`` is the change in units valued at the previous week's mean
    price, and ``price_effect`` is the remainder of their revenue change.
    """
    weekly, week_bounds = materialize_with_metrics(
        _get_paid_sales(lines, tickets)
        .groupBy("product_id", week_start_of("sold_at").alias("week_start"))
        .agg(F.sum("quantity").alias("units"), F.sum(line_amount()).alias("revenue")),
        "weekly-sales",
        first=F.min("week_start"),
        last=F.max("week_start"),
    )
    previous = weekly.selectExpr(
        "product_id",
        "week_start + 7 week_start",
        "units old_units",
        "revenue old_revenue",
    )
    week_over_week = weekly.join(previous, ["product_id", "week_start"], "full").filter(
        (col("week_start") > week_bounds["first"])
        & (col("week_start") <= week_bounds["last"])
    )
    old_price = "double(old_revenue) / old_units"
    with_category = lookup_join(
        week_over_week, products.select("product_id", "category"), "product_id"
    )
    return with_category.groupBy("week_start", "category").agg(
        sum_money("old_revenue").alias("previous_revenue"),
        sum_money("revenue").alias("revenue"),
        expr(f"zeroifnull(sum((units - old_units) * {old_price})) AS volume_effect"),
        expr(f"zeroifnull(sum(revenue - units * {old_price})) AS price_effect"),
        sum_money(expr("IF(old_units IS NULL, revenue, NULL)")).alias("gained"),
        sum_money(expr("IF(units IS NULL, old_revenue, NULL)")).alias("lost"),
    )


def discount_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each product's discount periods from the prices charged, with discount depth and sales lift."""
    return find_discounts(*read_tables(spark, data_dir, "ticket_lines", "tickets"))


def find_discounts(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Find periods of consecutive discounted selling days. A date without sales does not end a period.

    The daily price is the lower median of that day's line prices. ``depth`` is the mean discount as a fraction of
    the regular price, and ``lift`` is the ratio of mean daily units in the period to those on non-discounted days.
    The windows process one row per product and date, regardless of sales volume.
    """
    daily_key = ["product_id", "day"]
    price_counts = materialize(
        _get_paid_sales(lines, tickets)
        .groupBy("product_id", day_of("sold_at").alias("day"), "price")
        .agg(count("*").alias("n_lines"), F.sum("quantity").alias("units")),
        "charged-prices",
    )
    prices = median_bounds(
        price_counts, daily_key, "price", weight="n_lines"
    ).selectExpr(*daily_key, "lower_middle AS price")
    product_window = Window.partitionBy("product_id")
    date_window = product_window.orderBy(unix_date("day"))
    flagged_days = (
        prices.join(
            price_counts.groupBy(*daily_key).agg(F.sum("units").alias("units")),
            daily_key,
        )
        .withColumn(
            "recent",
            collect_list("price").over(
                date_window.rangeBetween(-REGULAR_PRICE_DAYS, -1)
            ),
        )
        .withColumn(
            "regular", expr("get(sort_array(recent), int((size(recent) - 1) DIV 2))")
        )
        .withColumn(
            "ordinary",
            expr(f"regular IS NULL OR 100 * price > {DISCOUNTED_PERCENT} * regular"),
        )
        .withColumn("period", count_if("ordinary").over(date_window))
        .withColumn(
            "usual_units", expr("avg(IF(ordinary, units, NULL))").over(product_window)
        )
    )
    periods = flagged_days.filter("NOT ordinary").groupBy("product_id", "period")
    return periods.agg(
        F.min("day").alias("start_date"),
        F.max("day").alias("end_date"),
        count("*").alias("n_days"),
        F.sum("units").alias("units"),
        expr("avg(1 - double(price) / double(regular)) AS depth"),
        (avg("units") / F.max("usual_units")).alias("lift"),
    ).drop("period")


def _get_paid_sales(lines: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return deduplicated lines that have a product, a sale timestamp, and a positive price and quantity."""
    paid_lines = lines.filter("product_id IS NOT NULL AND price > 0 AND quantity > 0")
    deduped_lines = distinct_lines(paid_lines, "product_id", "quantity", "price")
    return lookup_join(
        deduped_lines,
        distinct_non_null_tickets(tickets, "sold_at"),
        "ticket_id",
        "inner",
    )
