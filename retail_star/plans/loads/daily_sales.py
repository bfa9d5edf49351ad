"""Incremental refresh of daily sales per store, recomputing only dates affected by new or late-arriving rows."""

from __future__ import annotations

from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, when

from retail_star.functions.clock import day_of
from retail_star.functions.numbers import sum_money
from retail_star.operators.arrivals import (
    changed_dates,
    count_by_date,
    prefilter_by_keys,
)
from retail_star.operators.joins import semi_join
from retail_star.operators.periods import Period
from retail_star.operators.receipts import distinct_tickets, totals_per_ticket
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import read_tables
from retail_star.sources.workspace import materialize, output_folder

DAILY_SALES_SCHEMA = (
    "store_id string, sale_date date, n_tickets bigint, n_lines bigint, revenue decimal(38,2), "
    "first_arrival timestamp_ntz, last_arrival timestamp_ntz"
)
DEFAULT_CUTOFF = datetime(2024, 3, 15)


def refresh_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = DEFAULT_CUTOFF,
) -> DataFrame:
    """Merge rows loaded since ``cutoff`` into the daily sales table and return it with a ``change_type`` column.

    If the table does not exist, it is first built from the rows loaded before ``cutoff``. Row counts for each
    later load date are checkpointed, and the next run starts from the earliest date whose count has changed.
    """
    tickets, lines = read_tables(spark, data_dir, "tickets", "ticket_lines")
    table = daily_sales_table(spark, output_folder(spark, output_dir))
    before_cutoff = Period(end=cutoff)
    since_cutoff = Period(start=cutoff)
    if not table.exists():
        merge_arrivals(table, tickets, lines, before_cutoff)
    arrivals = tickets.select("loaded_at").union(lines.select("loaded_at"))
    arrival_counts = count_by_date(
        arrivals.filter(since_cutoff.holds("loaded_at")), "loaded_at"
    )
    if changed_load_dates := changed_dates(
        arrival_counts, table.progress().get("arrivals", {})
    ):
        merge_arrivals(
            table,
            tickets,
            lines,
            Period(start=changed_load_dates[0]),
            arrivals=arrival_counts,
        )
    change_type = (
        when(before_cutoff.holds("last_arrival"), "kept")
        .when(since_cutoff.holds("first_arrival"), "new")
        .otherwise("restated")
    )
    return (
        table.read()
        .withColumn("change_type", change_type)
        .drop("first_arrival", "last_arrival")
    )


def daily_sales_table(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(
        spark, f"{folder}/daily_sales", DAILY_SALES_SCHEMA, by_date="sale_date"
    )


def merge_arrivals(
    table: StoredTable,
    tickets: DataFrame,
    lines: DataFrame,
    period: Period,
    **progress: Any,
) -> None:
    """Overwrite the sale date partitions that received a ticket header or line during ``period``.

    Each partition is fully recomputed from all rows loaded by the end of the period. This makes the merge
    idempotent and counts a ticket once even if its lines span several loads.
    """
    is_loaded = Period(end=period.end).holds("loaded_at")
    is_new = period.holds("loaded_at")
    dated_tickets = tickets.filter(is_loaded & isnotnull("sold_at")).withColumn(
        "sale_date", day_of("sold_at")
    )
    affected_dates = dated_tickets.filter(is_new).select("sale_date")
    if period.start is not None:
        tickets_with_new_lines = distinct_tickets(lines.filter(is_new))
        existing_tickets = distinct_tickets(
            prefilter_by_keys(
                dated_tickets.filter(~is_new), tickets_with_new_lines, "ticket_id"
            ),
            "sale_date",
        )
        affected_dates = affected_dates.union(
            semi_join(existing_tickets, tickets_with_new_lines, "ticket_id").select(
                "sale_date"
            )
        )
    partitions = table.partitions_of(affected_dates)
    sale_dates = [date.fromisoformat(partition) for partition in partitions]
    affected_tickets = dated_tickets.filter(
        Period(start=min(sale_dates, default=None)).holds("sold_at")
        & col("sale_date").isin(sale_dates)
    )
    headers = materialize(
        distinct_tickets(affected_tickets, "store_id", "sale_date", "loaded_at"),
        "touched-tickets",
    )
    candidate_lines = prefilter_by_keys(lines.filter(is_loaded), headers, "ticket_id")
    totals = totals_per_ticket(
        candidate_lines.selectExpr(
            "*", "loaded_at AS first_line", "loaded_at AS last_line"
        ),
        F.min("first_line").alias("first_line"),
        F.max("last_line").alias("last_line"),
    )
    daily_sales = (
        headers.join(totals, "ticket_id")
        .groupBy("store_id", "sale_date")
        .agg(
            count("*").alias("n_tickets"),
            F.sum("num_products").alias("n_lines"),
            sum_money("total_paid").alias("revenue"),
            F.min(greatest("loaded_at", "first_line")).alias("first_arrival"),
            F.max(greatest("loaded_at", "last_line")).alias("last_arrival"),
        )
    )
    table.replace(daily_sales, partitions, **progress)
