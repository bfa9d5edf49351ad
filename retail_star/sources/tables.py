"""Schemas and readers for the warehouse's input tables, and writers for plain Parquet output."""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from retail_star.operators.joins import anti_join
from retail_star.sources.editions import get_current_version, new_edition
from retail_star.sources.folders import Folder

SCHEMAS = {
    "categories": "category string, list_pos int",
    "crawls": "crawl_id bigint, site_id bigint, started_at timestamp_ntz, lat double, lon double, page_size int",
    "landed_pages": "crawl_id bigint, feed string, page int, status int, body string, fetched_at timestamp_ntz",
    "stores": "store_id string, store_name string, lat double, lon double, vendor_type string",
    "products": "product_id string, product_name string, price decimal(18,2), category string",
    "tickets": "ticket_id bigint, customer_id bigint, store_id string, sold_at timestamp_ntz, loaded_at timestamp_ntz",
    "ticket_lines": (
        "ticket_id bigint, line_no int, product_id string, quantity int, price decimal(18,2), loaded_at timestamp_ntz"
    ),
    "line_edits": (
        "edit_id bigint, ticket_id bigint, line_no int, op string, product_id string, quantity int, "
        "price decimal(18,2), edited_at timestamp_ntz"
    ),
    "ticket_files": "file_name string, landed_at timestamp_ntz, body string",
    "stockouts": (
        "stockout_id bigint, ticket_id bigint, line_no int, product_id string, accepted_id string, "
        "reported_at timestamp_ntz"
    ),
    "ticket_audits": "ticket_id bigint, audited_at timestamp_ntz, finding string",
}

# The category list is hand-written crawl configuration and the only table that jobs collect to the driver.
MAX_CATEGORIES = 10_000


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL string formatted like those in ``SCHEMAS``."""
    return [column.split()[0] for column in schema.split(", ")]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table (a Parquet file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_validated_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but fail on a missing column or type mismatch instead of reading nulls."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    expected_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS[name])
    }
    mismatches = [
        f"{column} should be {expected_type} but is {actual_types.get(column, 'missing')}"
        for column, expected_type in expected_types.items()
        if actual_types.get(column) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{name}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, name)


def get_category_order(categories: DataFrame) -> dict[str, int]:
    """Map each category to its ``list_pos``, in ascending order of position."""
    rows = (
        categories.select("category", "list_pos")
        .orderBy("list_pos")
        .take(MAX_CATEGORIES + 1)
    )
    if len(rows) > MAX_CATEGORIES:
        raise ValueError(
            f"More than {MAX_CATEGORIES} categories are listed; this is not a request list."
        )
    return dict(rows)


def write_table(
    df: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    prepartitioned: bool = False,
    **options: str,
) -> DataFrame:
    """Write ``df`` as a new version that replaces the Parquet table ``folder/name``, and read it back.

    Set ``prepartitioned`` to skip the shuffle when ``df`` is already range-partitioned by ``partition_by``.
    ``options`` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    with new_edition(spark, f"{folder}/{name}") as path:
        writer = (
            df.write.partitionBy(partition_by)
            if prepartitioned
            else _build_writer(df, partition_by)
        )
        writer.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def read_current_version(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the current version of a table written by :func:`write_table`."""
    return spark.read.parquet(get_current_version(spark, f"{folder}/{name}"))


def append_new_rows(
    df: DataFrame,
    folder: str,
    name: str,
    key: list[str],
    partition_by: str | None = None,
) -> DataFrame:
    """Append the distinct rows with new keys to the Parquet table ``folder/name``, and read it back.

    The append is idempotent: rerunning a partially committed load adds only the missing rows.
    ``partition_by`` must be a non-null string column.
    """
    spark, path = df.sparkSession, f"{folder}/{name}"

    def read_target() -> DataFrame:
        table = spark.read.schema(df.schema).parquet(path).select(*df.columns)
        # Partition directory names do not distinguish an empty string from null.
        return table.fillna("", [partition_by]) if partition_by else table

    new_rows = (
        anti_join(df.distinct(), read_target(), key)
        if Folder(spark, path).names()
        else df.distinct()
    )
    _build_writer(new_rows, partition_by).parquet(path, mode="append")
    return read_target()


def _build_writer(df: DataFrame, partition_by: str | None) -> DataFrameWriter:
    # Rebalancing writes a small partition as one file and splits a large one across several tasks.
    return (
        df.hint("rebalance", partition_by).write.partitionBy(partition_by)
        if partition_by
        else df.write
    )
