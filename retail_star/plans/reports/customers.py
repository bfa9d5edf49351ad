"""Customer RFM scoring and cohort retention reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    expr,
    lit,
    unix_date,
    when,
)

from retail_star.functions.clock import day_of, week_start_of
from retail_star.functions.numbers import TOTAL_TYPE, sum_money
from retail_star.operators.ordering import with_running_aggregates, total_before
from retail_star.operators.receipts import distinct_non_null_tickets, with_totals
from retail_star.sources.tables import read_table, read_tables
from retail_star.sources.workspace import materialize_with_metrics

SCORE_LEVELS = 5


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value."""
    return score_customers(*read_tables(spark, data_dir, "tickets", "ticket_lines"))


def score_customers(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Assign exact RFM quintiles from the count of customers with a strictly lower value, so ties share a score.

    Only distinct values are ranked. This yields the lower bound of each score, at most fifteen thresholds in
    total, and customers are scored against those thresholds.
    """
    per_customer = (
        with_totals(
            distinct_non_null_tickets(tickets, "customer_id", "sold_at"), lines, "left"
        )
        .groupBy("customer_id")
        .agg(
            unix_date(F.max(day_of("sold_at"))).alias("last_day"),
            count("*").alias("frequency"),
            sum_money("total_paid").alias("monetary"),
        )
    )
    customers, metrics = materialize_with_metrics(
        per_customer, "customers", n=count("*"), last_day=F.max("last_day")
    )
    measures = {"r_score": "last_day", "f_score": "frequency", "m_score": "monetary"}
    values = customers.select(
        *(col(measure).cast(TOTAL_TYPE) for measure in measures.values())
    )
    histogram = (
        values.unpivot([], None, "measure", "value").groupBy("measure", "value").count()
    )
    level = expr(f"{SCORE_LEVELS} * n_worse DIV {max(metrics['n'], 1)}").alias("level")
    ranked = with_running_aggregates(
        histogram, ["measure"], ["value"], n_worse=total_before("count")
    )
    thresholds = (
        ranked.groupBy("measure", level).agg(F.min("value").alias("lowest")).collect()
    )

    def score_measure(measure: str) -> Column:
        scores = [
            when(col(measure) >= row.lowest, row.level + 1)
            for row in thresholds
            if row.measure == measure
        ]
        return array_max(array(lit(1), *scores))

    return customers.select(
        "customer_id",
        (lit(metrics["last_day"]) - col("last_day")).alias("recency_days"),
        "frequency",
        "monetary",
        *(score_measure(measure).alias(name) for name, measure in measures.items()),
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each weekly cohort of new customers that buys again in later weeks."""
    return compute_cohort_retention(read_table(spark, data_dir, "tickets"))


def compute_cohort_retention(tickets: DataFrame) -> DataFrame:
    """Compute weekly retention, deduplicating first so both windows hold at most one row per week per partition."""
    active_weeks = (
        tickets.select("customer_id", week_start_of("sold_at").alias("week"))
        .dropna()
        .distinct()
    )
    counts = (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            expr("int(datediff(week, cohort_week) DIV 7)").alias("weeks_since"),
        )
        .agg(count("*").alias("n_active"))
    )
    with_cohort_size = counts.withColumn(
        "cohort_size", F.max("n_active").over(Window.partitionBy("cohort_week"))
    )
    return with_cohort_size.selectExpr(
        "cohort_week",
        "weeks_since",
        "cohort_size",
        "n_active",
        "n_active / cohort_size AS retention",
    )
