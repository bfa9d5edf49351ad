"""Data quality checks on tickets and lines before they are loaded into the warehouse."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode_outer,
    expr,
    isnotnull,
    lit,
    rank,
    row_number,
    sequence,
    struct,
    zeroifnull,
)

from retail_star.operators.joins import flag_known
from retail_star.operators.receipts import (
    LINE_KEY,
    distinct_tickets,
    find_unmatched_products,
)
from retail_star.operators.spreading import spread, estimate_partition_count
from retail_star.session import run_concurrently
from retail_star.sources.tables import read_validated_table, read_tables, write_table
from retail_star.sources.workspace import (
    materialize,
    materialize_with_metrics,
    output_folder,
)

# Check name -> SQL failure condition, evaluated on deduplicated rows.
TICKET_CHECKS = {
    "ticket_without_lines": "NOT has_lines",
    "ticket_null_store": "store_id IS NULL",
    "ticket_unknown_store": "store_id IS NOT NULL AND NOT known_store",
    "ticket_null_time": "NOT dated",
}
LINE_CHECKS = {
    "line_without_ticket": "NOT has_ticket",
    "line_null_product": "product_id IS NULL",
    "line_unknown_product": "product_id IS NOT NULL AND NOT known_product",
    "line_after_gap": "after_gap",
}

# Tickets are split into blocks of this many consecutive line numbers to distribute very large tickets across tasks.
LINES_PER_BLOCK = 1024

# Larger blocks are mostly duplicates. Deduplicate them first, in a separate shuffle, so no task has to sort them.
MAX_ROWS_PER_BLOCK = 64 * LINES_PER_BLOCK


def validate_ticket_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Accept or quarantine every line, and return each line's verdict from the two written tables.

    Writes ``accepted_lines``, ``quarantined_lines`` and ``verdict_counts``. Fails before writing anything if an
    input's columns differ from its declared schema.
    """
    inputs = [
        read_validated_table(spark, data_dir, name)
        for name in ("ticket_lines", "tickets", "products", "stores")
    ]
    validated = materialize(validate_lines(*inputs), "line-verdicts")
    counts = validated.groupBy("verdict").agg(
        count("*").alias("n_lines"), F.sum("n_copies").alias("n_rows")
    )
    output_path = output_folder(spark, output_dir)
    accepted, quarantined, _ = run_concurrently(
        spark,
        lambda: write_table(
            validated.filter("verdict = 'accepted'"), output_path, "accepted_lines"
        ),
        lambda: write_table(
            validated.filter("verdict != 'accepted'"), output_path, "quarantined_lines"
        ),
        lambda: write_table(counts, output_path, "verdict_counts"),
    )
    return accepted.unionByName(quarantined).select(*LINE_KEY, "verdict", "n_copies")


def validate_lines(
    lines: DataFrame, tickets: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each distinct line with ``n_copies`` and a ``verdict``: the first failed check, or ``accepted``."""
    flagged_tickets = flag_known(
        distinct_tickets(tickets, "store_id", "sold_at"),
        stores,
        "store_id",
        "known_store",
    )
    headers = flagged_tickets.selectExpr(
        "ticket_id",
        "sold_at IS NOT NULL AS dated",
        "store_id IS NULL OR known_store AS placed",
    )
    deduped_lines = (
        spread(lines, "ticket_id")
        .groupBy(*lines.columns)
        .agg(count("*").alias("n_copies"))
    )
    verdict = expr("""
        CASE WHEN dated IS NULL THEN 'no_ticket'
             WHEN NOT dated THEN 'no_time'
             WHEN NOT placed THEN 'unknown_store'
             WHEN product_id IS NULL OR quantity IS NULL OR price IS NULL THEN 'incomplete'
             WHEN unlisted THEN 'unknown_product'
             WHEN quantity < 1 THEN 'bad_quantity'
             ELSE 'accepted' END
    """)
    lines_with_headers = deduped_lines.join(headers, "ticket_id", "left")
    flagged_lines = flag_known(
        lines_with_headers,
        find_unmatched_products(lines, products),
        "product_id",
        "unlisted",
    )
    return flagged_lines.select(*deduped_lines.columns, verdict.alias("verdict"))


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys, missing values and unmatched foreign keys across headers, lines and dimensions."""
    return check_integrity(
        *read_tables(spark, data_dir, "tickets", "ticket_lines", "stores", "products")
    )


def check_integrity(
    tickets: DataFrame, lines: DataFrame, stores: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per check with the number of rows checked and the number that failed.

    Lines are shuffled once, in blocks of consecutive line numbers. Only blocks are joined to the headers, and only
    per-store or per-product counts are joined to the dimensions.
    """
    copy_count = count("*").alias("n_copies")
    block_sizes = lines.groupBy(
        "ticket_id", _block_no("line_no").alias("block_no")
    ).count()
    blocks, metrics = materialize_with_metrics(
        block_sizes, "line-blocks", largest=zeroifnull(F.max("count"))
    )
    # Force a sort-merge join: the ids are so small on disk that Spark would broadcast far more than fit in memory.
    tickets_with_lines = distinct_tickets(blocks).hint("merge")
    header_counts = (
        tickets.groupBy("ticket_id", "store_id", "sold_at")
        .agg(copy_count)
        .withColumns({"is_first": lit(True), "dated": isnotnull("sold_at")})
        .transform(flag_known, tickets_with_lines, "ticket_id", "has_lines")
        .transform(_count_by_columns, "store_id", "dated", "has_lines")
        .transform(flag_known, stores, "store_id", "known_store")
    )
    if metrics["largest"] > MAX_ROWS_PER_BLOCK:
        weighted_lines = lines.groupBy(*LINE_KEY, "product_id").agg(copy_count)
    else:
        weighted_lines = lines.withColumn("n_copies", lit(1))
    orphan_blocks = flag_known(
        blocks, distinct_tickets(tickets), "ticket_id", "has_ticket"
    ).filter("NOT has_ticket")
    line_counts = (
        _flag_lines(weighted_lines, orphan_blocks)
        .transform(_count_by_columns, "product_id", "has_ticket", "after_gap")
        .transform(flag_known, products, "product_id", "known_product")
    )
    return _summarize_checks(
        header_counts, "ticket_repeats", TICKET_CHECKS
    ).unionByName(_summarize_checks(line_counts, "line_repeats", LINE_CHECKS))


def _block_no(line_no_expr: str) -> Column:
    return expr(f"({line_no_expr}) DIV {LINES_PER_BLOCK}")


def _flag_lines(lines: DataFrame, orphan_blocks: DataFrame) -> DataFrame:
    """Add ``is_first`` (among duplicates), ``after_gap`` and ``has_ticket`` flags using one shuffle and one sort."""
    # Wrap the join key in a struct to make a plain equi-join null-safe.
    block_key = struct("ticket_id", "block_no").alias("block")
    # Replicate each block's last line into the next block so gap detection works across block boundaries.
    target_blocks = sequence(_block_no("line_no"), _block_no("line_no + 1L"))
    block_window = Window.partitionBy("block").orderBy("line_no", "product_id")
    previous_line_window = (
        Window.partitionBy("block").orderBy("line_no").rangeBetween(-1, -1)
    )
    # Each task both sorts its lines and aggregates them by product, so halve the usual partition size.
    n_partitions = 2 * estimate_partition_count(lines)
    return (
        lines.withColumn("block_no", explode_outer(target_blocks))
        .select(block_key, col("line_no").cast("bigint"), "product_id", "n_copies")
        .repartition(n_partitions, "block")
        .withColumn(
            "is_first", row_number().over(block_window) == rank().over(block_window)
        )
        .withColumn(
            "after_gap",
            (col("line_no") > 1) & (count("*").over(previous_line_window) == 0),
        )
        .filter(_block_no("line_no").eqNullSafe(col("block.block_no")))
        .join(orphan_blocks.select(block_key, "has_ticket"), "block", "left")
        .fillna(True, "has_ticket")
    )


def _count_by_columns(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.groupBy(*columns).agg(
        count_if("is_first").alias("n_unique"), F.sum("n_copies").alias("n_copies")
    )


def _summarize_checks(
    counts: DataFrame, duplicate_check_name: str, checks: Mapping[str, str]
) -> DataFrame:
    total_count = "coalesce(sum(n_copies), 0)"
    distinct_count = "coalesce(sum(n_unique), 0)"
    results = [
        f"'{duplicate_check_name}', {total_count}, {total_count} - {distinct_count}"
    ]
    for name, failure_condition in checks.items():
        results.append(
            f"'{name}', {distinct_count}, coalesce(sum(n_unique) FILTER (WHERE {failure_condition}), 0)"
        )
    structs = ", ".join(f"struct({result})" for result in results)
    return counts.selectExpr(
        f"inline(array({structs})) AS (check_name, n_checked, n_failed)"
    )
