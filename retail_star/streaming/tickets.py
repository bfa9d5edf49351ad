"""Streaming jobs for ticket headers and lines, which the order system delivers at least once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    when,
)

from retail_star.functions.clock import (
    day_of,
    minute_interval,
    time_slot_index,
    time_slot_start,
)
from retail_star.functions.numbers import line_amount
from retail_star.operators.joins import lookup_join
from retail_star.operators.receipts import (
    HEADER_FACT_COLUMNS,
    HEADER_FACT_SCHEMA,
    LINE_KEY,
    STORE_DETAILS,
    sum_lines,
)
from retail_star.session import run_concurrently
from retail_star.sources.stored import StoredTable
from retail_star.sources.tables import SCHEMAS, read_table
from retail_star.sources.workspace import (
    cached,
    materialize_with_metrics,
    output_folder,
    release,
)
from retail_star.streaming.runner import DEFAULT_BATCHES, StreamJob
from retail_star.streaming.totals import WindowTotals

LATE_AFTER_MINUTES = 60
# Arrival times are bucketed into slots of this length, which must divide a day evenly so that no slot spans midnight.
JOIN_WITHIN_MINUTES = 60
WINDOW_MINUTES = 60
SLIDE_MINUTES = 15


def stream_ticket_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest a ticket stream exactly once, flagging late tickets and storing undated ones separately."""
    return TicketIngestStream(spark, output_folder(spark, output_dir)).replay(
        data_dir, num_batches
    )


class TicketIngestStream(StreamJob):
    """Deduplicates incoming tickets. Duplicates share a sale date, so only that date partition is checked."""

    inputs = ("tickets",)

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        schema = f"{SCHEMAS['tickets']}, sale_date date, arrival string"
        self.dated = StoredTable(
            spark, f"{output_dir}/dated_tickets", schema, by_date="sale_date"
        )
        self.undated = StoredTable(
            spark,
            f"{output_dir}/undated_tickets",
            schema,
            by_date="trunc(date(loaded_at), 'month')",
        )

    def prepare(self, tickets: DataFrame) -> DataFrame:
        is_late = col("loaded_at") - col("sold_at") > minute_interval(
            LATE_AFTER_MINUTES
        )
        arrival_status = (
            when(isnull("sold_at"), "undated")
            .when(is_late, "late")
            .otherwise("on_time")
        )
        return tickets.withColumns(
            {"sale_date": day_of("sold_at"), "arrival": arrival_status}
        )

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self.dated.append_unseen(
                batch_df.filter("sold_at IS NOT NULL"), ["ticket_id"]
            ),
            lambda: self.undated.append_unseen(
                batch_df.filter("sold_at IS NULL"), ["ticket_id"]
            ),
        )

    def result(self) -> DataFrame:
        return self.dated.read().unionByName(self.undated.read())


def stream_fact_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Build the header fact table incrementally from separate header and line streams."""
    job = HeaderFactStream(
        spark, output_folder(spark, output_dir), read_table(spark, data_dir, "stores")
    )
    return job.replay(data_dir, num_batches)


class HeaderFactStream(StreamJob):
    """Joins each header to the lines that arrived within an hour before or after it.

    Headers and lines are stored partitioned by arrival date, and each micro-batch recomputes the totals of the
    tickets it affects. One stream may therefore lag behind the other by any amount.
    """

    inputs = ("tickets", "ticket_lines")

    def __init__(self, spark: SparkSession, output_dir: str, stores: DataFrame):
        super().__init__(spark, output_dir)
        self.stores = stores.select(*STORE_DETAILS)
        line_schema = "ticket_id bigint, line_no int, quantity int, price decimal(18,2), loaded_at timestamp_ntz"
        self.headers = StoredTable(
            spark,
            f"{output_dir}/arrived_headers",
            SCHEMAS["tickets"],
            by_date="loaded_at",
        )
        self.lines = StoredTable(
            spark, f"{output_dir}/arrived_lines", line_schema, by_date="loaded_at"
        )
        self.fact = StoredTable(
            spark,
            f"{output_dir}/live_fact_tickets",
            f"{HEADER_FACT_SCHEMA}, loaded_at timestamp_ntz",
            by_date="loaded_at",
        )

    def prepare(self, tickets: DataFrame, lines: DataFrame) -> DataFrame:
        return tickets.unionByName(lines.drop("product_id"), allowMissingColumns=True)

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_tickets, dates = _get_affected_tickets_and_dates(batch_df)
        run_concurrently(
            self.spark,
            lambda: self.headers.append_unseen(
                batch_df.filter("line_no IS NULL"), ["ticket_id"], dates["of_headers"]
            ),
            lambda: self.lines.append_unseen(
                batch_df.filter("line_no IS NOT NULL"), LINE_KEY, dates["of_lines"]
            ),
        )
        # Force a sort-merge join: stored IDs are so compact that Spark would broadcast far more than fit in memory.
        affected_headers = self.headers.read(dates["in_reach"]).join(
            affected_tickets.hint("merge"), "ticket_id", "left_semi"
        )
        with cached(affected_headers) as headers:
            lines = self.lines.read(self._dates_in_reach(headers))
            joined = lookup_join(
                lines,
                headers.selectExpr("ticket_id", "loaded_at AS headed_at"),
                "ticket_id",
                "inner",
            )
            in_window = joined.filter(
                F.abs(col("loaded_at") - col("headed_at"))
                <= minute_interval(JOIN_WITHIN_MINUTES)
            )
            with cached(
                lookup_join(
                    headers.join(sum_lines(in_window), "ticket_id"),
                    self.stores,
                    "store_id",
                )
            ) as updates:
                self.fact.upsert(updates, ["ticket_id"])
        release(affected_tickets)

    def result(self) -> DataFrame:
        return self.fact.read().select(*HEADER_FACT_COLUMNS)

    def _dates_in_reach(self, df: DataFrame) -> list[str]:
        """Return the arrival date partitions that overlap the join window of any row in ``df``."""
        tolerance = minute_interval(JOIN_WITHIN_MINUTES)
        bounds = array(col("loaded_at") - tolerance, col("loaded_at") + tolerance)
        return self.headers.partitions_of(df.select(explode(bounds).alias("loaded_at")))


def _get_affected_tickets_and_dates(
    batch_df: DataFrame,
) -> tuple[DataFrame, dict[str, list[str]]]:
    """Return the tickets in a micro-batch and the date partitions it affects.

    ``of_headers`` and ``of_lines`` hold the arrival dates, and ``in_reach`` covers the join windows of both.
    Every action on a batch rereads all columns of both sources, so everything is computed in a single pass.
    """
    affected_tickets = batch_df.groupBy(
        "ticket_id", time_slot_index("loaded_at", JOIN_WITHIN_MINUTES).alias("slot")
    ).agg(
        bool_or(isnull("line_no")).alias("has_header"),
        bool_or(isnotnull("line_no")).alias("has_lines"),
    )
    prev_slot_date, slot_date, next_slot_date = (
        coalesce(
            time_slot_start(col("slot") + offset, JOIN_WITHIN_MINUTES)
            .cast("date")
            .cast("string"),
            lit("none"),
        )
        for offset in (-1, 0, 1)
    )
    return materialize_with_metrics(
        affected_tickets,
        "mentions",
        of_headers=collect_set(when(col("has_header"), slot_date)),
        of_lines=collect_set(when(col("has_lines"), slot_date)),
        in_reach=array_union(collect_set(prev_slot_date), collect_set(next_slot_date)),
    )


def stream_category_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Aggregate sales per category over a one-hour window that slides every 15 minutes."""
    job = CategorySalesStream(
        spark, output_folder(spark, output_dir), read_table(spark, data_dir, "products")
    )
    return job.replay(data_dir, num_batches)


class CategorySalesStream(StreamJob):
    """Pre-aggregates lines per 15-minute slot, so only the partial sums are expanded into the four sliding windows."""

    inputs = ("ticket_lines",)

    def __init__(self, spark: SparkSession, output_dir: str, products: DataFrame):
        super().__init__(spark, output_dir)
        self.categories = products.select("product_id", "category")
        processed_keys = StoredTable(
            spark,
            f"{output_dir}/counted_lines",
            "ticket_id bigint, line_no int, step timestamp_ntz",
            by_date="step",
        )
        measure_schema = "n_lines bigint, units bigint, revenue decimal(38,2)"
        self.totals = WindowTotals(
            f"{output_dir}/category_sales",
            "category string",
            measure_schema,
            processed_keys,
            LINE_KEY,
        )

    def prepare(self, lines: DataFrame) -> DataFrame:
        return lines.withColumn(
            "step",
            time_slot_start(time_slot_index("loaded_at", SLIDE_MINUTES), SLIDE_MINUTES),
        ).drop("loaded_at")

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self.totals.add(batch_df, self._summarize)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _summarize(self, lines: DataFrame) -> DataFrame:
        grouped = lookup_join(lines, self.categories, "product_id").groupBy(
            "step", "category"
        )
        slot_totals = grouped.agg(
            count("*").alias("n_lines"),
            F.sum("quantity").alias("units"),
            F.sum(line_amount()).alias("revenue"),
        )
        window = F.window(
            "step", f"{WINDOW_MINUTES} minutes", f"{SLIDE_MINUTES} minutes"
        )
        return slot_totals.withColumn("window", window).drop("step")
