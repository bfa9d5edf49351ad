"""Ticket headers and lines, and the two fact tables built from them.

The order system has at-least-once delivery, and rows that share a key are exact duplicates. ``distinct`` over the
key and the columns a job needs is therefore enough: it reads only those columns and stays a hash aggregate. Lines
are too numerous, with too few duplicates, for map-side aggregation to help, so they are first repartitioned into
partitions of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    expr,
    struct,
    zeroifnull,
)

from retail_star.functions.numbers import line_amount, money_or_zero, sum_money
from retail_star.operators.joins import lookup_join, anti_join
from retail_star.operators.ordering import with_running_aggregates, total_before
from retail_star.operators.ranking import keep_first
from retail_star.operators.spreading import distinct_rows, estimate_partition_count
from retail_star.sources.tables import column_names
from retail_star.sources.workspace import materialize

LINE_KEY = ["ticket_id", "line_no"]
STORE_DETAILS = ["store_id", "store_name", "lat", "lon"]

HEADER_FACT_SCHEMA = (
    "ticket_id bigint, customer_id bigint, store_id string, store_name string, lat double, lon double, "
    "sold_at timestamp_ntz, num_products bigint, total_paid decimal(38,2)"
)
LINE_FACT_SCHEMA = (
    "ticket_item_id bigint, ticket_id bigint, customer_id bigint, sold_at timestamp_ntz, product_id string, "
    "quantity int, price decimal(18,2), line_amount decimal(29,2)"
)
HEADER_FACT_COLUMNS = column_names(HEADER_FACT_SCHEMA)
LINE_FACT_COLUMNS = column_names(LINE_FACT_SCHEMA)

# Enough for most tickets to fit into one packed row; wider rows cost more per line than they save.
_LINES_PER_PACK = 8

# A line block covers 64 consecutive line numbers of one ticket, one bit each. Large tickets span many blocks.
_LINE_BLOCK_SQL = "shiftright(line_no, 6) AS sheet_no"
_BIT_POSITION_SQL = "pmod(line_no, 64)"

_LINE_VALUES = ["product_id", "quantity", "price"]

KNOWN_OPS = ["upsert", "delete"]


def distinct_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate tickets, returning ``ticket_id`` and ``columns``."""
    return tickets.select("ticket_id", *columns).distinct()


def distinct_non_null_tickets(tickets: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_tickets`, but exclude tickets with a null in any of ``columns``."""
    return distinct_tickets(
        tickets.filter(" AND ".join(f"{column} IS NOT NULL" for column in columns)),
        *columns,
    )


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines, returning the line key and ``columns``."""
    return distinct_rows(lines.select(*LINE_KEY, *columns), *LINE_KEY)


def distinct_lines_by_ticket(lines: DataFrame, *columns: str) -> DataFrame:
    """Like :func:`distinct_lines`, but partition by ticket so per-ticket operations need no further shuffle."""
    return distinct_rows(lines.select(*LINE_KEY, *columns), "ticket_id")


def find_unmatched_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Return the product ids in ``lines`` that are missing from the catalog.

    The result is materialized so Spark knows its size: it can often be broadcast when the catalog cannot.
    """
    return materialize(
        anti_join(lines.select("product_id").distinct(), products, "product_id"),
        "unlisted-products",
    )


def sum_lines(unique_lines: DataFrame) -> DataFrame:
    """Return each ticket's line count, exact total and number of lines with a null price or quantity."""
    return unique_lines.groupBy("ticket_id").agg(
        count("*").alias("num_products"),
        sum_money(line_amount()).alias("total_paid"),
        expr("count_if(price IS NULL OR quantity IS NULL)").alias("n_unpriced"),
    )


def totals_per_ticket(lines: DataFrame, *min_max_aggs: Column) -> DataFrame:
    """Compute the same totals as :func:`sum_lines` from raw lines that may contain duplicates.

    ``distinct`` would shuffle every line and split tickets across partitions. Instead, consecutive line numbers are
    packed into one row with a slot each. Duplicates map to the same slot, only packed rows are shuffled, and a large
    ticket spans many of them. ``min_max_aggs`` are extra min or max aggregates, each aliased to its input column name.
    """
    slot = f"pmod(line_no, {_LINES_PER_PACK})"
    slots = range(_LINES_PER_PACK)
    amounts = [
        f"max(price) FILTER (WHERE {slot} = {n}) * max(quantity) FILTER (WHERE {slot} = {n})"
        for n in slots
    ]
    packed_lines = lines.groupBy("ticket_id", expr(f"line_no - {slot}")).agg(
        expr(f"bit_or(shiftleft(1, {slot})) AS filled"),
        expr(
            f"bit_or(shiftleft(int(price IS NULL OR quantity IS NULL), {slot})) AS unpriced"
        ),
        expr(" + ".join(f"coalesce({amount}, 0)" for amount in amounts)).alias(
            "amount"
        ),
        *min_max_aggs,
    )
    return packed_lines.groupBy("ticket_id").agg(
        F.sum(bit_count("filled")).alias("num_products"),
        sum_money("amount").alias("total_paid"),
        F.sum(bit_count("unpriced")).alias("n_unpriced"),
        *min_max_aggs,
    )


def with_totals(
    unique_tickets: DataFrame, lines: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``num_products`` and ``total_paid``. A left join keeps tickets without lines, with zero totals."""
    joined = unique_tickets.join(
        totals_per_ticket(lines).drop("n_unpriced"), "ticket_id", how
    )
    return joined.withColumns(
        {
            "num_products": zeroifnull("num_products"),
            "total_paid": money_or_zero("total_paid"),
        }
    )


def with_header(lines: DataFrame, tickets: DataFrame, *columns: str) -> DataFrame:
    """Add ``columns`` from the ticket header to each line, dropping lines whose header has not arrived."""
    return lookup_join(lines, distinct_tickets(tickets, *columns), "ticket_id", "inner")


def build_header_fact(
    tickets: DataFrame, totals: DataFrame, stores: DataFrame
) -> DataFrame:
    """Build the header fact table, with one row per ticket in ``totals``. Unmatched stores get null attributes."""
    joined = distinct_tickets(tickets, "customer_id", "store_id", "sold_at").join(
        totals, "ticket_id"
    )
    return lookup_join(joined, stores.select(*STORE_DETAILS), "store_id").select(
        *HEADER_FACT_COLUMNS
    )


def build_line_fact(tickets: DataFrame, lines: DataFrame) -> DataFrame:
    """Build the line fact table from the deduplicated lines that have a header.

    Each line gets its header fields, its amount and a surrogate key numbered from 1 in ticket and line order.
    """
    return assign_line_ids(tickets, lines).select(*LINE_FACT_COLUMNS)


def assign_line_ids(
    tickets: DataFrame,
    lines: DataFrame,
    existing_ids: DataFrame | None = None,
    start: int = 1,
) -> DataFrame:
    """Assign surrogate keys to lines, returning the :func:`build_line_fact` columns plus ``line_no``.

    Lines in ``existing_ids`` keep their ``ticket_item_id``; new lines are numbered from ``start``.

    The lines are shuffled once. Their line numbers are aggregated into one bitmask per block, and only the masks are
    sorted and counted. A new line's id is the running count before its block plus the set bits up to its own.
    """
    block_masks = with_header(
        _new_line_masks(lines, existing_ids), tickets, "customer_id", "sold_at"
    )
    block_offsets = with_running_aggregates(
        block_masks,
        [],
        ["ticket_id", "sheet_no"],
        n_before=total_before(bit_count("filled")),
    )
    n_partitions = _line_block_partition_count(lines)
    unique_lines = _repartition_by_line_block(
        lines.select(*LINE_KEY, *_LINE_VALUES), n_partitions
    ).distinct()
    joined = unique_lines.join(
        _repartition_by_line_block(block_offsets, n_partitions, "sheet_no").drop(
            "ticket_id"
        ),
        "sheet",
    )
    line_id = expr(
        f"n_before + bit_count(shiftleft(filled, 63 - {_BIT_POSITION_SQL}))"
    ) + (start - 1)
    if existing_ids is not None:
        id_entries = collect_list(struct("line_no", "ticket_item_id")).alias("given")
        # Force a sort-merge join: the ids are so small on disk that Spark would broadcast more than fit in memory.
        joined = joined.join(
            _repartition_by_line_block(existing_ids, n_partitions)
            .groupBy("sheet")
            .agg(id_entries)
            .hint("merge"),
            "sheet",
            "left",
        )
        existing_id = expr(
            "get(given.ticket_item_id, int(array_position(given.line_no, line_no)) - 1)"
        )
        line_id = coalesce(existing_id, line_id)
    derived_cols = {"ticket_item_id": line_id, "line_amount": line_amount()}
    return joined.withColumns(derived_cols).select(*LINE_FACT_COLUMNS, "line_no")


def _new_line_masks(lines: DataFrame, existing_ids: DataFrame | None) -> DataFrame:
    """Return one bitmask per line block, marking the lines that are not in ``existing_ids``."""
    bit_sql = f"shiftleft(1L, {_BIT_POSITION_SQL})"
    bits = lines.selectExpr(
        "ticket_id", _LINE_BLOCK_SQL, f"{bit_sql} AS present", "0L AS known"
    )
    if existing_ids is not None:
        bits = bits.union(
            existing_ids.selectExpr(
                "ticket_id", _LINE_BLOCK_SQL, "0L AS present", f"{bit_sql} AS known"
            )
        )
    return bits.groupBy("ticket_id", "sheet_no").agg(
        expr("bit_or(present) & ~bit_or(known) AS filled")
    )


def _line_block_partition_count(lines: DataFrame) -> int:
    """Double the usual partition count, because each task buffers its lines twice: to deduplicate and to sort."""
    return 2 * estimate_partition_count(lines)


def _repartition_by_line_block(
    df: DataFrame, n_partitions: int, block_sql: str = _LINE_BLOCK_SQL
) -> DataFrame:
    """Repartition by line block and add its key as ``sheet``. The key is a struct, so equi-joins are null-safe."""
    block_key = expr(f"struct(ticket_id, {block_sql})")
    return df.repartition(n_partitions, block_key).withColumn("sheet", block_key)


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest upsert or delete for each line, breaking ties by the highest ``edit_id``."""
    return keep_first(
        edits.filter(col("op").isin(KNOWN_OPS)),
        LINE_KEY,
        [desc("edited_at"), desc("edit_id")],
    )


def apply_line_edits(lines: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply the latest upsert or delete to each line and drop ``loaded_at``. Unedited lines may still have duplicates.

    The result is partitioned by line block, so :func:`assign_line_ids` deduplicates it without a further shuffle.
    """
    columns = [*LINE_KEY, *_LINE_VALUES]
    unioned = lines.select(*columns).unionByName(
        get_latest_edits(edits).select(*columns, "op"), allowMissingColumns=True
    )
    latest_op = F.max("op").over(Window.partitionBy("ticket_id", "sheet", "line_no"))
    flagged = _repartition_by_line_block(
        unioned, _line_block_partition_count(unioned)
    ).withColumn("verdict", latest_op)
    return flagged.filter("verdict IS NULL OR op = 'upsert'").select(*columns)
