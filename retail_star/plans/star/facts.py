"""Header and line fact tables built from recorded tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from retail_star.functions.clock import format_timestamp
from retail_star.functions.numbers import line_amount, sum_money, sum_integers
from retail_star.operators import receipts
from retail_star.operators.ordering import number_rows
from retail_star.sources.tables import read_table, read_tables, write_table
from retail_star.sources.workspace import output_folder


def build_recorded_header_fact(
    tickets: DataFrame, lines: DataFrame, stores: DataFrame
) -> DataFrame:
    return receipts.build_header_fact(
        tickets, receipts.totals_per_ticket(lines), stores
    )


def fact_tickets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the header fact table with each ticket's total, customer and store."""
    fact = build_recorded_header_fact(
        *read_tables(spark, data_dir, "tickets", "ticket_lines", "stores")
    )
    return write_table(fact, output_folder(spark, output_dir), "fact_tickets")


def fact_ticket_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the line fact table with denormalized header fields, line amounts and consecutive line ids."""
    fact = receipts.build_line_fact(
        *read_tables(spark, data_dir, "tickets", "ticket_lines")
    )
    return write_table(fact, output_folder(spark, output_dir), "fact_ticket_items")


def ticket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count and total of every ticket, whether or not its header has arrived."""
    return receipts.totals_per_ticket(read_table(spark, data_dir, "ticket_lines"))


def control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the ticket count, line count and total paid, for reconciling a copy of the fact tables."""
    tickets, lines = read_tables(spark, data_dir, "tickets", "ticket_lines")
    return receipts.with_totals(receipts.distinct_tickets(tickets), lines).agg(
        count("*").alias("n_tickets"),
        sum_integers("num_products").alias("total_items"),
        sum_money("total_paid").alias("total_paid"),
    )


def line_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount of every line, whether or not its header has arrived."""
    lines = receipts.distinct_lines(
        read_table(spark, data_dir, "ticket_lines"), "quantity", "price"
    )
    return lines.withColumn("line_amount", line_amount())


def line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a consecutive surrogate key to every line, in ticket order, whether or not its header has arrived."""
    lines = receipts.distinct_lines(read_table(spark, data_dir, "ticket_lines"))
    return number_rows(lines, receipts.LINE_KEY, "ticket_item_id", start=1)[0]


def sale_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticket's sale timestamp and the formatted string used in exports."""
    tickets = receipts.distinct_tickets(
        read_table(spark, data_dir, "tickets"), "sold_at"
    )
    return tickets.withColumn("sold_at_text", format_timestamp("sold_at"))
