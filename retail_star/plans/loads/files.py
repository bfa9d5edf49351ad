"""Ingestion of landed files into tables. Invalid lines and records are quarantined without failing the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_star.operators.feeds import PAGE_KEY
from retail_star.operators.joins import lookup_join, semi_join, anti_join
from retail_star.operators.ranking import keep_first
from retail_star.session import run_concurrently
from retail_star.sources import ticket_files
from retail_star.sources.page_files import read_page_files, save_page_files
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import append_new_rows, read_table
from retail_star.sources.workspace import materialize, output_folder, scratch_path


def ingest_landed_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the landed responses as JSON Lines, load those files into the page table, and return that table."""
    staging_path = scratch_path(spark, "responses")
    save_page_files(read_table(spark, data_dir, "landed_pages"), staging_path)
    return load_page_files(spark, staging_path, output_folder(spark, output_dir))


def load_page_files(spark: SparkSession, input_path: str, folder: str) -> DataFrame:
    """Append new pages from ``input_path`` to ``folder/pages``, partitioned by feed, and return that table.

    Malformed lines are quarantined in ``folder/unreadable_lines``.
    """
    lines = materialize(read_page_files(spark, input_path), "page-lines")
    malformed_lines = lines.filter("unreadable IS NOT NULL").select(
        "source_file", "unreadable"
    )
    responses = lines.filter("unreadable IS NULL").drop(*malformed_lines.columns)
    pages, _ = run_concurrently(
        spark,
        lambda: append_new_rows(
            responses, folder, "pages", PAGE_KEY, partition_by="feed"
        ),
        lambda: append_new_rows(
            malformed_lines, folder, "unreadable_lines", malformed_lines.columns
        ),
    )
    return pages


def import_ticket_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load exported ticket CSV files into a typed table, quarantining invalid records."""
    return load_ticket_files(
        read_table(spark, data_dir, "ticket_files"), output_folder(spark, output_dir)
    )


def load_ticket_files(files: DataFrame, folder: str) -> DataFrame:
    """Write the first valid record per file and ticket to ``imported_tickets`` and return that table.

    Invalid records go to ``rejected_ticket_records`` with a rejection reason. Reloading a file replaces all its
    rows in both tables; only the affected landing date partitions are rewritten.
    """
    spark = files.sparkSession
    file_metadata = files.select("file_name", "landed_at")
    # Each file arrives as a single column value, so rebalance its records before the expensive validation.
    records = lookup_join(
        ticket_files.split_records(files).hint("rebalance"), file_metadata, "file_name"
    )
    parsed_records = materialize(ticket_files.parse_records(records), "ticket-records")
    valid_records = keep_first(
        parsed_records.filter("reason IS NULL"),
        ["file_name", "ticket_id"],
        ["record_no"],
    )
    rejected_records = parsed_records.filter("reason IS NOT NULL")

    def replace_file_rows(table_name: str, new_rows: DataFrame) -> DataFrame:
        table = StoredTable(
            spark,
            f"{folder}/{table_name}",
            new_rows.schema.toDDL(),
            by_date="landed_at",
        )
        partitions = table.partitions_of(
            semi_join(table.read(), file_metadata, "file_name")
        )
        table.replace(
            anti_join(table.read(partitions), file_metadata, "file_name").unionByName(
                new_rows
            ),
            partitions,
        )
        return table.read()

    imported_tickets, _ = run_concurrently(
        spark,
        lambda: replace_file_rows(
            "imported_tickets",
            valid_records.select(*file_metadata.columns, *ticket_files.FIELD_PARSERS),
        ),
        lambda: replace_file_rows(
            "rejected_ticket_records",
            rejected_records.select(
                *file_metadata.columns, "record_no", "reason", "record"
            ),
        ),
    )
    return imported_tickets.drop("landed_at")
